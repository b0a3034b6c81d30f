"""Byte-level BPE encoding and decoding with a two-tier lookup.

A regex splits each text into pre-tokens. A minimal perfect hash resolves those that are already in
the vocabulary. Only the rest go through BPE merging, which uses a heap over a linked list.
"""

import base64
from array import array
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import AnyStr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from shoptrail.llm import arrays
from shoptrail.llm.batches import sanitize_text, with_arrow_columns
from shoptrail.llm.perfect_hash import PerfectHash
from shoptrail.llm.words import split_before_spaces

# Pre-tokenization pattern used by the public 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Limits of the per-task merge cache: number of entries, and pre-token length in bytes.
_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHED_LENGTH = 64
_ID_BYTES = 4


def merge_by_heap(piece: AnyStr, ranks: Mapping[AnyStr, int]) -> list[AnyStr]:
    """Merge the lowest-ranked pair of adjacent parts, leftmost first, until no pair has a rank.

    Starts from the individual bytes or characters of ``piece``. Runs in O(n log n) steps.
    """
    size, get_rank = len(piece), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = next_start[start]
        if next_start[middle] != end:
            continue  # Stale entry: one of the two parts was merged after this pair was queued.
        next_start[start], next_start[middle], prev_start[end] = end, size, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(piece[start : next_start[end]])) is not None
        ):
            heappush(heap, (rank, start, next_start[end]))
    parts, start = [], 0
    while start < size:
        parts.append(piece[start : next_start[start]])
        start = next_start[start]
    return parts


class ByteBpe:
    """Byte-level BPE tokenizer whose merge ranks are also its token ids.

    No match of ``pattern`` may run from a visible ASCII character into a space, and the pattern
    must have no capturing groups. Standard byte-level tokenizer patterns meet both conditions.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        self._ids = np.array(list(ranks.values()), np.int32)
        self._whole_tokens = PerfectHash(arrays.hash_strings(pa.array(list(ranks))))
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )
        self._remembered: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Read a ``.tiktoken`` file, which has a Base64 token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        parts, part_offsets = split_before_spaces(texts)
        parts, part_codes = arrays.distinct(parts)
        pre_tokenize = self._pattern.findall
        matches = pa.array(
            map(pre_tokenize, parts.to_pylist()), pa.large_list(pa.large_string())
        )
        pre_tokens, pre_token_codes = arrays.distinct(
            matches.values.view(pa.large_binary())
        )
        ids, offsets = self._encode_pre_tokens(pre_tokens)
        ids, offsets = arrays.take_segments(ids, offsets, pre_token_codes)
        ids, offsets = arrays.take_segments(
            ids, offsets[matches.offsets.to_numpy()], part_codes
        )
        return ids, offsets[part_offsets]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each id sequence to bytes. Raises ``ValueError`` on an out-of-vocabulary id."""
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        data, token_offsets = arrays.to_byte_buffers(tokens)
        return arrays.to_binary_array(data, token_offsets[offsets])

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        candidate_ids = self._ids[
            self._whole_tokens.find(arrays.hash_strings(pre_tokens))
        ]
        in_vocab = pc.equal(self._tokens.take(candidate_ids), pre_tokens).to_numpy(
            False
        )
        merged = pa.array(
            map(self._merged, pre_tokens.filter(~in_vocab).to_pylist()), pa.binary()
        )
        merged_bytes, merged_offsets = arrays.to_byte_buffers(merged)
        lengths = np.ones(len(pre_tokens), np.int64)
        lengths[~in_vocab] = np.diff(merged_offsets) // _ID_BYTES
        ids = np.repeat(candidate_ids, lengths)
        ids[np.repeat(~in_vocab, lengths)] = merged_bytes.view(np.int32)
        return ids, arrays.lengths_to_offsets(lengths)

    def _merged(self, pre_token: bytes) -> bytes:
        """Return the packed ids of an out-of-vocabulary pre-token, using the merge cache."""
        packed = self._remembered.get(pre_token)
        if packed is None:
            parts = merge_by_heap(pre_token, self._ranks)
            packed = array("i", map(self._ranks.get, parts)).tobytes()
            if len(self._remembered) >= _MAX_CACHE_ENTRIES:
                self._remembered.clear()
            if len(pre_token) <= _MAX_CACHED_LENGTH:
                self._remembered[pre_token] = packed
        return packed


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text_col: str = "text",
    packed: bool = False,
    verify: bool = False,
) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids`` and ``n_tokens`` without a shuffle.

    The ids are an array or, if ``packed``, one binary value of little-endian 32-bit integers that a
    training loader can memory-map. With ``verify``, they are decoded in the same pass, and
    ``round_trips`` indicates whether the result matches the input.

    Null and empty texts have no tokens. Strings that look like special tokens are treated as plain
    text. Rank ties merge leftmost first. Duplicate rows get identical ids, and there are no
    restrictions on other columns.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = tokenizer.encode(texts)
        columns = [pa.LargeListArray.from_arrays(offsets, ids), np.diff(offsets)]
        if packed:
            columns[0] = arrays.to_binary_array(ids.astype("<u4"), offsets * _ID_BYTES)
        if verify:
            columns.append(
                pc.equal(tokenizer.decode(ids, offsets), texts.cast(pa.large_binary()))
            )
        return columns

    output_schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint"
    output_schema += ", round_trips boolean" if verify else ""
    return with_arrow_columns(
        docs, [sanitize_text(text_col)], encode_batch, output_schema
    )


def decode_tokens(
    docs: DataFrame, tokenizer: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode array or packed token ids into a binary ``decoded`` column, empty for null input."""

    def decode_batch(column: pa.Array) -> list:
        if pa.types.is_list(column.type):
            offsets = arrays.lengths_to_offsets(
                column.value_lengths().fill_null(0).to_numpy()
            )
            return [
                tokenizer.decode(column.flatten().fill_null(-1).to_numpy(), offsets)
            ]
        data, offsets = arrays.to_byte_buffers(column)
        return [tokenizer.decode(data.view("<i4"), offsets // _ID_BYTES)]

    return with_arrow_columns(docs, [ids_col], decode_batch, "decoded binary")
