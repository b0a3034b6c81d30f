"""NumPy helpers for ragged arrays, stored as flat values and segment ``offsets`` starting at 0."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment id of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_segments(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the segments at ``indices``, in that order."""
    selected = pa.LargeListArray.from_arrays(offsets, values).take(indices)
    return selected.values.to_numpy(), selected.offsets.to_numpy()


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    non_empty_sums = np.add.reduceat(values, offsets[non_empty], dtype=dtype)
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal rows."""
    return np.append(np.flatnonzero(run_starts(*columns)), len(columns[0]))


def iter_group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be below 2**31."""
    packed = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    keys, indices = packed >> 32, packed & 0xFFFFFFFF
    for start, end in pairwise(run_offsets(keys).tolist()):
        yield int(keys[start]), indices[start:end]


def sorted_union(parts: Iterable[np.ndarray]) -> np.ndarray:
    """Return the distinct values across all ``parts`` in ascending order."""
    values = np.concatenate(list(parts))
    values.sort()
    return values[run_starts(values)]


def sorted_places(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or -1 if it is not found."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_keys, values)
    return np.where(sorted_keys.take(indices, mode="clip") == values, indices, -1)


def lookup_indices(unique_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``unique_keys``, or -1 if it is not found."""
    indices = pc.index_in(
        values, pa.array(unique_keys), memory_pool=pa.system_memory_pool()
    )
    return indices.fill_null(-1).to_numpy()


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. Oversized items get their own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of ``data`` in an Arrow binary array without copying."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def distinct(values: pa.Array | np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the dictionary in first-seen order and the indices."""
    # Arrow's default pool would retain the hash table's memory, preventing NumPy from reusing it.
    encoded = pc.dictionary_encode(values, memory_pool=pa.system_memory_pool())
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        block = uint64_windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(mix64(block) + remaining.astype(np.uint64))

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_blocks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_blocks)
    offsets = 8 * concat_ranges(np.ones_like(n_blocks), n_blocks)
    tail_hashes = hash_blocks(starts[span_ids] + offsets, lengths[span_ids] - offsets)
    hashes[long_spans] += segment_sums(tail_hashes, lengths_to_offsets(n_blocks))
    return hashes


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each value in an Arrow string or binary array."""
    data, offsets = to_byte_buffers(strings)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 strings into a flat array of code points and per-string offsets."""
    data, offsets = to_byte_buffers(strings)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets((data & 0xC0) != 0x80)[offsets]
