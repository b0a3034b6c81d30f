"""Shingling, MinHash signatures and LSH forest candidate generation (Bawa et al., 2005).

Each tree is represented by sorting the documents on one band of their signatures, called the path.
Documents whose paths share a long prefix are likely to be similar, and are close in sort order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, substring

from shoptrail.llm import arrays
from shoptrail.llm.words import WHITE_SPACE, split_words

SIGNATURE_SCHEMA = "n_shingles bigint, fingerprint binary, paths binary, sketch binary"

_SHINGLES_IN_CACHE = 2**16
_ROWS_PER_SCAN = 2**17
_SKETCH_MISS_RATE = 1e-7


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit hashes of each text's word shingles, and per-text offsets."""
    words = split_words(texts, WHITE_SPACE)
    # Zero-pad each text so that one with too few words still produces a single shingle.
    hashes = rolling = np.insert(
        words.hashes(), np.repeat(words.offsets[1:], shingle_words - 1), 0
    )
    for shift in range(1, shingle_words):
        rolling = rolling * arrays.GOLDEN_RATIO_64 + np.roll(hashes, -shift)
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = words.offsets[:-1] + (shingle_words - 1) * np.arange(len(texts))
    shingles = rolling[arrays.concat_ranges(starts, counts)]
    offsets = arrays.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = arrays.run_starts(shingles)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets]


def _matrix_to_binary(rows: np.ndarray) -> pa.Array:
    row_bytes = rows.shape[1] * rows.itemsize
    return arrays.to_binary_array(rows.ravel(), row_bytes * np.arange(len(rows) + 1))


def _binary_to_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return arrays.to_byte_buffers(column)[0].view(dtype).reshape(len(column), -1)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches so that few LSH buckets span a batch boundary."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_SCAN:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters.

    A bucket holds the documents whose paths share the first ``min_depth`` hashes. It is split on
    further hashes, down to ``max_depth``, until its leaves have at most ``leaf_size`` documents.
    Two sets of similarity J share no bucket with probability ``(1 - J ** min_depth) ** trees``,
    which by default is 3e-6 at J = 0.8 and 8e-12 at J = 0.9.
    """

    trees: int = 24
    min_depth: int = 4
    max_depth: int = 8
    leaf_size: int = 16

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> list:
        """Return each set's size, 128-bit fingerprint, 16-bit MinHashes and 1-bit MinHash sketch."""
        sizes = np.diff(offsets)
        hashes = arrays.mix64(shingles)
        sums = [
            arrays.segment_sums(values, offsets)
            for values in (hashes, arrays.mix64(hashes))
        ]
        seeds = np.arange(self.trees * self.max_depth, dtype=np.uint64)
        multipliers = arrays.mix64(seeds).astype(np.uint32) | 1
        values = hashes.astype(np.uint32)
        minhashes = np.zeros((len(sizes), len(seeds)), np.uint64)
        nonempty_idx = np.flatnonzero(sizes)
        for chunk in arrays.bounded_slices(sizes[nonempty_idx], _SHINGLES_IN_CACHE):
            set_idx = nonempty_idx[chunk]
            block, starts = (
                values[offsets[set_idx[0]] : offsets[set_idx[-1] + 1]],
                offsets[set_idx],
            )
            starts -= starts[0]
            block_minhashes = [
                np.minimum.reduceat(block * factor, starts) for factor in multipliers
            ]
            minhashes[set_idx] = np.transpose(block_minhashes)
        mixed = arrays.mix64(minhashes)
        matrices = (
            np.column_stack(sums),
            mixed.astype(np.uint16),
            np.packbits(mixed >> 63, axis=1),
        )
        return [sizes, *map(_matrix_to_binary, matrices)]

    def candidates(self, signatures: DataFrame, threshold: float) -> DataFrame:
        """Return pairs of ``doc`` and a smaller ``partner`` id, with sketch Hamming ``distance``.

        Each document is compared with its two neighbours in each bucket and the rest of its leaf.
        If that may not cover its whole bucket, a self-pair flags it as crowded. Range partitioning
        includes the id, so a bucket of any size is spread evenly across tasks.
        """
        path_bytes = 2 * self.max_depth
        paths = [
            substring("paths", 1 + tree * path_bytes, path_bytes)
            for tree in range(self.trees)
        ]
        max_distance = self._distance_limit(threshold)

        def scan_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                self._scan(rows, max_distance) for rows in _coalesce_batches(batches)
            )

        # Each tree uses its own hash functions, so one sort covers all trees without mixing them.
        return (
            signatures.select(explode(array(paths)).alias("path"), "doc", "sketch")
            .repartitionByRange("path", "doc")
            .sortWithinPartitions("path", "doc")
            .mapInArrow(scan_partition, "doc bigint, partner bigint, distance bigint")
            .distinct()
        )

    def _distance_limit(self, threshold: float) -> int:
        """Return the largest Hamming distance expected between the sketches of two similar sets."""
        n_bits = self.trees * self.max_depth
        flip_prob = (1 - threshold) / 2
        pmf = (
            math.comb(n_bits, n) * flip_prob**n * (1 - flip_prob) ** (n_bits - n)
            for n in range(n_bits + 1)
        )
        return sum(cdf < 1 - _SKETCH_MISS_RATE for cdf in accumulate(pmf))

    def _scan(self, rows: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
        doc_ids = rows["doc"].to_numpy()
        paths = _binary_to_matrix(rows["path"], np.uint16)
        prefix_lengths = np.append(
            np.logical_and.accumulate(paths[1:] == paths[:-1], 1).sum(1), 0
        )
        depths = np.full(len(doc_ids), self.min_depth)
        for depth in range(self.min_depth, self.max_depth + 1):
            nodes = np.cumsum(np.roll(prefix_lengths, 1) < depth)
            depths += np.bincount(nodes)[nodes] > self.leaf_size
        # The first and last buckets may continue in another batch.
        buckets = np.cumsum(np.roll(prefix_lengths, 1) < self.min_depth)
        crowded_ids = np.unique(
            doc_ids[(depths > self.min_depth) | np.isin(buckets, buckets[[0, -1]])]
        )

        left = np.flatnonzero(prefix_lengths >= self.min_depth)
        pairs = [[left, left + 1]]
        for gap in range(2, self.leaf_size):
            left = left[
                np.minimum(prefix_lengths[left], prefix_lengths[left + gap - 1])
                >= depths[left]
            ]
            pairs.append([left, left + gap])
        left, right = np.concatenate(pairs, axis=1)
        sketches = _binary_to_matrix(rows["sketch"], np.uint8)
        distances = np.bitwise_count(sketches[left] ^ sketches[right]).sum(1, np.int64)
        max_ids = np.maximum(doc_ids[left], doc_ids[right])
        min_ids = np.minimum(doc_ids[left], doc_ids[right])
        candidates = np.stack([max_ids, min_ids, distances])[
            :, distances <= max_distance
        ]
        columns = np.concatenate(
            [candidates, [crowded_ids, crowded_ids, np.zeros_like(crowded_ids)]], axis=1
        )
        return pa.record_batch(list(columns), ["doc", "partner", "distance"])
