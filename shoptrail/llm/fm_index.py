"""An FM-index over integer symbols (Ferragina and Manzini, 2000) with vectorized queries."""

import numpy as np

from shoptrail.llm.arrays import lengths_to_offsets, run_starts


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``text`` by prefix doubling.

    The last symbol must be the only 0, and no symbol may exceed the length of the text. Each round
    sorts only the suffixes that are still tied.
    """
    size, bits = len(text), len(text).bit_length()
    order = np.arange(size)
    tied = np.arange(size)
    rank = text.astype(np.int64)
    step = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << bits | rank.take(suffixes + step, mode="clip")
        if 3 * bits < 64:
            # Sorting packed values is several times faster than argsort.
            packed = np.sort(keys << bits | suffixes)
            keys = packed >> bits
            suffixes = packed & 2**bits - 1
        else:
            key_order = np.argsort(keys)
            keys = keys[key_order]
            suffixes = suffixes[key_order]
        is_run_start = run_starts(keys)
        order[tied], rank[suffixes] = suffixes, np.maximum.accumulate(
            tied * is_run_start
        )
        tied = tied.compress(~(is_run_start & np.roll(is_run_start, -1)))
        step = 2 * step
    return order


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def bit_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and the number of set bits before it."""
        words = self._words[positions >> 6]
        mask = np.uint64(1) << (positions & 63).view(np.uint64)
        return words & mask != 0, self._ones_before[positions >> 6] + np.bitwise_count(
            words & mask - 1
        )


class WaveletTree:
    """Wavelet tree stored as one bit vector per level (the pointerless wavelet matrix layout).

    Levels split on the least significant bit first, so the leaves are sorted. A traversal for
    symbol ``c`` from position ``i`` thus ends at the count of smaller symbols plus ``rank(c, i)``.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self._levels = []
        for level in range(depth):
            is_set = symbols & 1 << level != 0
            self._levels.append(BitVector(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_places(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to leaf positions, following ``symbols`` (default: the stored ones)."""
        for level, bit_vector in enumerate(self._levels):
            stored_bits, ranks = bit_vector.bit_and_rank(positions)
            goes_right = stored_bits if symbols is None else symbols & 1 << level
            positions = np.where(
                goes_right, bit_vector.zeros + ranks, positions - ranks
            )
        return positions


class FmIndex:
    """A text's Burrows-Wheeler transform, with a suffix array sampled every ``spacing`` positions.

    The symbols of ``text`` must be between 1 and its length.
    """

    def __init__(self, text: np.ndarray, spacing: int = 16):
        text = np.append(text, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._size = len(text)
        self.absent_symbol = int(text.max()) + 1
        self._transform = WaveletTree(
            text[suffixes - 1], self.absent_symbol.bit_length()
        )
        is_sampled = suffixes % spacing == 0
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[end - length:end]``.

        Returns the first matching suffix array row and the match count for each phrase.
        """
        bounds = np.tile([[0], [self._size]], len(ends))
        active, n_matched = np.flatnonzero(lengths), 0
        while len(active):
            n_matched += 1
            query_symbols = symbols[ends[active] - n_matched]
            bounds[:, active] = low, high = self._transform.sorted_places(
                bounds[:, active], query_symbols
            )
            active = active[(low < high) & (lengths[active] > n_matched)]
        return bounds[0], bounds[1] - bounds[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled, sample_idx = self._is_sampled.bit_and_rank(rows)
            positions[active[is_sampled]] = (
                self._samples[sample_idx[is_sampled]] + steps
            )
            rows = self._transform.sorted_places(rows[~is_sampled])
            active, steps = active[~is_sampled], steps + 1
        return positions
