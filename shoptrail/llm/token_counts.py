"""Token counting for SentencePiece BPE models using vectorised merges.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. Each iteration merges
the lowest-ranked pair of every sequence at once. A sequence with no mergeable pair is removed from
the array and its remaining symbols are counted. Token lists are never materialised.
"""

from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shoptrail.llm import arrays
from shoptrail.llm.batches import sanitize_text, with_arrow_columns
from shoptrail.llm.byte_bpe import merge_by_heap
from shoptrail.llm.perfect_hash import PerfectHash
from shoptrail.llm.words import pad_texts, split_before_spaces

SPACE_MARK = "▁"

# Vectorised merging takes one iteration per merge, so its cost is quadratic in sequence length.
# The rare sequences longer than this are merged with a heap instead.
MAX_VECTORIZED_LENGTH = 2048

_SLICE_BYTES = 8 * 2**20
_NO_RANK = 2**30
# The first code points that take two, three and four bytes in UTF-8.
_UTF8_WIDTH_BOUNDARIES = (0x80, 0x800, 0x10000)


def read_piece_scores(path: str | Path) -> dict[str, float]:
    """Read the non-reserved pieces and their scores from a ``.model`` file.

    The model must use byte fallback, prepend a space, and apply no other normalisation.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    probe = " A  ﬁ\t "
    if model.normalize(probe) != f" {probe}".replace(" ", SPACE_MARK):
        raise ValueError("only models that leave the text as it is are supported")
    if not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError("only models with byte fallback are supported")
    reserved_checks = model.is_byte, model.is_control, model.is_unknown, model.is_unused
    return {
        model.id_to_piece(piece_id): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }


class PieceCounter:
    """BPE token counter that merges pieces in descending score order.

    Symbol 0 terminates a sequence. Symbols 1 to 4 represent unknown characters of that many bytes.
    """

    def __init__(self, scores: Mapping[str, float]):
        pieces = [piece.replace(SPACE_MARK, " ") for piece in scores]
        if any(" " in piece.lstrip(" ") for piece in pieces):
            raise ValueError("pieces that span several words are not supported")
        _, ranks = np.unique(-np.array(list(scores.values())), return_inverse=True)
        self._ranks = dict(zip(pieces, ranks.tolist()))
        characters = sorted(set("".join(pieces)))
        symbols = {
            text: idx for idx, text in enumerate(dict.fromkeys(characters + pieces), 5)
        }
        self._characters = np.array(
            [ord(character) for character in characters], np.uint32
        )
        self._costs = np.array([*range(5), *map(self._cost, symbols)], np.int32)
        merges = [
            (
                symbols[piece[:split]] << 32 | symbols[piece[split:]],
                rank,
                symbols[piece],
            )
            for piece, rank in self._ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        ]
        # The last entry is a sentinel for unknown pairs, whose lookup returns index -1.
        pairs, self._merge_ranks, self._merged = np.array(
            [*merges, (0, _NO_RANK, 0)]
        ).T.copy()
        self._pairs = PerfectHash(pairs.view(np.uint64))

    def _cost(self, symbol: str) -> int:
        return 1 if symbol in self._ranks else len(symbol.encode())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        padded = pad_texts(pc.replace_substring(texts, SPACE_MARK, " "), " ", "")
        pre_tokens, offsets = split_before_spaces(padded)
        pre_tokens, codes = arrays.distinct(pre_tokens)
        is_long = pc.utf8_length(pre_tokens).to_numpy() > MAX_VECTORIZED_LENGTH
        counts = np.zeros(len(pre_tokens), np.int64)
        counts[~is_long] = self._count_in_step(
            *self._symbols(pre_tokens.filter(~is_long))
        )
        counts[is_long] = [
            sum(map(self._cost, merge_by_heap(pre_token, self._ranks)))
            for pre_token in pre_tokens.filter(is_long).to_pylist()
        ]
        is_non_empty = pc.binary_length(padded).to_numpy() > 1
        return arrays.segment_sums(counts[codes], offsets) * is_non_empty

    def _symbols(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pre-tokens as zero-terminated character symbols. Return symbols and lengths."""
        code_points, offsets = arrays.code_points(pre_tokens)
        symbols = arrays.lookup_indices(self._characters, code_points) + 5
        unknown = np.flatnonzero(symbols < 5)
        symbols[unknown] = 1 + np.searchsorted(
            _UTF8_WIDTH_BOUNDARIES, code_points[unknown], "right"
        )
        return np.insert(symbols, offsets[1:], 0), np.diff(offsets) + 1

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.find((left.astype(np.int64) << 32 | right).view(np.uint64))

    def _count_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(lengths), np.int64)
        active_ids = np.arange(len(lengths))
        merges = self._merges_of(symbols, np.roll(symbols, -1))
        while len(active_ids):
            starts = arrays.lengths_to_offsets(lengths)[:-1]
            rank_position_keys = self._merge_ranks[merges] << 32 | np.arange(
                len(merges)
            )
            min_keys = np.minimum.reduceat(rank_position_keys, starts)
            can_merge = min_keys >> 32 < _NO_RANK
            counts[active_ids] = np.add.reduceat(self._costs[symbols], starts)
            positions = min_keys[can_merge] & 0xFFFFFFFF
            symbols[positions] = self._merged[merges[positions]]
            merges[positions - 1] = self._merges_of(
                symbols[positions - 1], symbols[positions]
            )
            merges[positions] = self._merges_of(
                symbols[positions], symbols[positions + 2]
            )
            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[positions + 1] = False
            symbols = symbols[keep_mask]
            merges = merges[keep_mask]
            active_ids = active_ids[can_merge]
            lengths = lengths[can_merge] - 1
        return counts


def count_tokens(
    docs: DataFrame, counter: PieceCounter, text: str = "text", limit: int = 4096
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for each full text, without a shuffle.

    BOS and EOS tokens are not counted, and strings such as ``<s>`` are treated as plain text. Null
    and empty texts count as 0. Among pairs with equal scores, the leftmost merges first. Duplicate
    rows get the same counts, and there are no restrictions on other columns.
    """

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts), counter.count(texts)]

    schema = "n_bytes bigint, n_tokens bigint"
    counts = with_arrow_columns(
        docs, [sanitize_text(text)], count_batch, schema, _SLICE_BYTES
    )
    return counts.withColumn("over_limit", col("n_tokens") > limit)
