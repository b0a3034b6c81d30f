"""Minimal perfect hashing with the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from itertools import count

import numpy as np

from shoptrail.llm.arrays import GOLDEN_RATIO_64, mix64


class PerfectHash:
    """Maps ``n`` distinct 64-bit keys to the slots ``0 .. n - 1`` without collisions.

    A first-level hash assigns keys to buckets. A multi-key bucket stores a positive seed for which
    the second-level hash maps all its keys to free slots. A single-key bucket stores one of the
    remaining slots directly, encoded as a negative number.
    """

    def __init__(self, keys: np.ndarray):
        if not len(keys) or len(np.unique(keys)) != len(keys):
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._size = len(keys)
        self._seeds = np.zeros(self._size, np.int64)
        buckets = self._scaled(mix64(keys))
        bucket_sizes = np.bincount(buckets)[buckets]
        is_free = np.ones(self._size, bool)
        for size in range(bucket_sizes.max(), 1, -1):
            key_idx = np.flatnonzero(bucket_sizes == size)
            key_idx = key_idx[np.argsort(buckets[key_idx])].reshape(-1, size)
            self._displace(keys[key_idx], buckets[key_idx[:, 0]], is_free)
        self._seeds[buckets[bucket_sizes == 1]] = ~np.flatnonzero(is_free)
        self._key_numbers = np.argsort(self.slots(keys))
        self._keys = keys[self._key_numbers]

    def _scaled(self, hashes: np.ndarray) -> np.ndarray:
        return (((hashes >> 32) * np.uint64(self._size)) >> 32).view(np.int64)

    def _seeded(self, keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return self._scaled(mix64(keys + seeds.view(np.uint64) * GOLDEN_RATIO_64))

    def _displace(
        self, keys: np.ndarray, buckets: np.ndarray, is_free: np.ndarray
    ) -> None:
        """Find a collision-free seed for each bucket. ``keys`` has one row per bucket."""
        for seed in count(1):
            if not len(buckets):
                return
            slots = self._seeded(keys, np.array([seed]))
            has_collision = np.bincount(slots.ravel())[slots] > 1
            can_place = (is_free[slots] & ~has_collision).all(axis=1)
            self._seeds[buckets[can_place]] = seed
            is_free[slots[can_place]] = False
            keys = keys[~can_place]
            buckets = buckets[~can_place]

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to an arbitrary known key's slot."""
        seeds = self._seeds[self._scaled(mix64(keys))]
        return np.where(seeds < 0, ~seeds, self._seeded(keys, seeds))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index in the original key array, or -1 if it is not present."""
        slots = self.slots(keys)
        return np.where(self._keys[slots] == keys, self._key_numbers[slots], -1)
