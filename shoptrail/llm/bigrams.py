"""Partitioning of corpus bigrams into shards, serialized as compressed packets of arrays.

Most bigrams in a corpus are distinct, so one Spark row per bigram would be several times the size
of the text. Instead, each task sends one row per shard, containing all its bigrams for that shard.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shoptrail.llm import arrays
from shoptrail.llm.batches import flat_map_arrow
from shoptrail.llm.words import WHITE_SPACE, split_words

PACKET_SCHEMA = "shard int, data binary"
SLICE_BYTES = 8 * 2**20

# Key of the end-of-text token, which also serves as the context for a text's first word.
END_TOKEN = np.uint64(0)
# Flag bit set on hashes to distinguish them from the small rank keys of common words.
RARE = np.uint64(2**63)

_SAMPLE_BYTES = 64 * 2**20
_SPLIT_BYTES = 2**20


def pack(*columns: np.ndarray) -> bytes:
    """Split unsigned integer arrays into byte planes and compress them with Zstandard."""
    header, planes = [len(columns)], []
    for column in columns:
        column = column.astype("<u8")
        width = (int(column.max(initial=0)).bit_length() + 7) // 8
        header += len(column), width
        planes += map(bytes, column.view(np.uint8).reshape(-1, 8).T[:width].copy())
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    blocks = [np.array(header, "<u8").tobytes(), *planes]
    packed = [
        stream.compress(b) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for b in blocks
    ]
    return b"".join([*packed, stream.flush()])


def unpack(packet: bytes) -> list[np.ndarray]:
    """Decompress a packet created by ``pack`` into uint64 arrays."""
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(packet), np.uint8
    )
    header, data = np.split(data, [8 + 16 * int(data[0])])
    columns = []
    for length, width in header.view("<u8")[1:].reshape(-1, 2).tolist():
        column = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            column[:, plane], data = data[:length], data[length:]
        columns.append(column.view("<u8").ravel())
    return columns


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the word count of each text."""
    hashes, counts = [], []
    # Split in small chunks because peak memory usage far exceeds the size of the result.
    for row_slice in arrays.bounded_slices(
        pc.binary_length(texts).to_numpy(), _SPLIT_BYTES
    ):
        words = split_words(texts[row_slice], WHITE_SPACE)
        hashes.append(words.hashes() | RARE)
        counts.append(words.counts)
    return np.concatenate(hashes), np.concatenate(counts)


@dataclass(frozen=True)
class Layout:
    """Key encoding and partitioning scheme for words and bigrams.

    Words in ``common`` are keyed by rank and all others by hash. A bigram is co-located with its
    rarer word. If both words are common, it is partitioned by its own hash to avoid skew from
    frequent words. The layout affects only data size and placement, never results.
    """

    common: np.ndarray
    shards: int

    @classmethod
    def of(
        cls, texts: DataFrame, n_bytes: int, n_shards: int, n_common_words: int
    ) -> "Layout":
        """Build a layout from the top words in a sample of ``texts``, which total ``n_bytes``."""

        def count_words(batch: pa.Array) -> tuple:
            return np.unique(_hash_words(batch)[0].view(np.int64), return_counts=True)

        sample = texts.sample(min(_SAMPLE_BYTES / max(n_bytes, 1), 1.0), seed=0)
        counts = flat_map_arrow(
            sample, count_words, "hash bigint, n bigint", SLICE_BYTES
        ).groupBy("hash")
        top_words = (
            counts.agg(F.sum("n").alias("n")).orderBy(desc("n")).limit(n_common_words)
        )
        return cls(
            np.append(
                END_TOKEN | RARE, top_words.toArrow()["hash"].to_numpy().view(np.uint64)
            ),
            n_shards,
        )

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize ``texts`` into sorted unique keys, per-token key indices and per-text offsets."""
        hashes, counts = _hash_words(texts)
        hashes, codes = arrays.distinct(
            np.insert(hashes, np.cumsum(counts), self.common[END_TOKEN])
        )
        ranks = arrays.lookup_indices(self.common, hashes)
        keys = np.where(ranks < 0, hashes.to_numpy(), ranks.astype(np.uint64))
        keys, key_indices = np.unique(keys, return_inverse=True)
        return keys, key_indices[codes], arrays.lengths_to_offsets(counts + 1)

    def hashes(self, keys: np.ndarray) -> np.ndarray:
        """Map word keys back to their layout-independent hashes."""
        return np.where(
            keys < RARE, self.common.take(keys.view(np.int64), mode="clip"), keys
        )

    def word_shards(self, keys: np.ndarray) -> np.ndarray:
        """Return the id of the shard that stores each word's totals."""
        return arrays.mix64(keys) % np.uint64(self.shards)

    def pair_shards(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the shard id for each bigram."""
        rarer_keys = np.maximum(contexts, words)
        return self.word_shards(
            np.where(rarer_keys < RARE, contexts << 32 | words, rarer_keys)
        )
