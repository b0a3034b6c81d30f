"""Gibbs sampling of table counts in the Chinese restaurant representation of a Pitman-Yor process.

Prediction depends on a seating arrangement only through the table count of each dish. Given one
auxiliary gamma variable per restaurant, these counts are conditionally independent: c customers
occupy t tables with probability proportional to ``S(c, t) * rate ** t``, where S is a generalised
Stirling number (Teh, 2006). All dishes can therefore be resampled in parallel across executors.

Sampling is deterministic given a 64-bit key, so task retries and partitioning do not affect it.
"""

from dataclasses import dataclass

import numpy as np

from shoptrail.llm.arrays import mix64, run_offsets

# Sampling is exact up to this many customers. Larger counts use a normal approximation.
MAX_EXACT_CUSTOMERS = 512

_BISECTION_STEPS = 50
_MIN_LOG_VALUE = -200.0


def sample_uniform(keys: np.ndarray) -> np.ndarray:
    """Return a uniform sample from the open interval (0, 1) for each key."""
    return ((mix64(keys) >> 12) + 0.5) / 2**52


def normal(keys: np.ndarray) -> np.ndarray:
    """Return a standard normal sample for each key, using the Box-Muller transform."""
    return np.sqrt(-2 * np.log(sample_uniform(keys))) * np.cos(
        2 * np.pi * sample_uniform(~keys)
    )


def sample_gamma(shapes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return a gamma sample for each positive shape, using Marsaglia and Tsang's method (2000)."""
    # The method needs a shape of at least 1, so sample with shape + 1 and scale by this factor.
    samples = sample_uniform(keys) ** (1 / shapes)
    pending = np.arange(len(keys))
    while len(pending):
        keys, mode = mix64(keys), shapes[pending] + 2 / 3
        z = normal(keys)
        cube = np.maximum(1 + z / np.sqrt(9 * mode), 1e-100) ** 3
        is_accepted = np.log(sample_uniform(keys + 1)) < z**2 / 2 + mode * (
            1 - cube + np.log(cube)
        )
        samples[pending[is_accepted]] *= (mode * cube)[is_accepted]
        pending = pending[~is_accepted]
        keys = keys[~is_accepted]
    return samples


@dataclass(frozen=True)
class PitmanYor:
    """Pitman-Yor prior shared by all restaurants at one level of the hierarchy."""

    discount: float
    strength: float

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )

    def parent_weight(self, tables):
        """Return a new table's weight. Existing tables total ``customers - discount * tables``."""
        return self.strength + self.discount * tables

    def draw_openness(self, tables: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sample the auxiliary gamma variable of each restaurant.

        A dish's rate is this variable times the dish's probability in the parent distribution.
        """
        return self.discount * sample_gamma(
            self.strength / self.discount + tables, keys
        )

    def log_stirling(self, size: int) -> np.ndarray:
        """Compute ``log S(c, t)`` for up to ``size`` customers and tables."""
        log_s = np.full((size + 1, size + 1), -np.inf)
        log_s[0, 0] = 0
        for customers in range(size):
            tables = np.arange(1, customers + 1)
            log_s[customers + 1, 1:] = log_s[customers, :-1]
            log_existing = log_s[customers, tables] + np.log(
                customers - self.discount * tables
            )
            log_s[customers + 1, tables] = np.logaddexp(
                log_s[customers + 1, tables], log_existing
            )
        return log_s

    def draw_tables(
        self, customers: np.ndarray, rates: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Resample the table count of each dish given its number of ``customers``."""
        tables = np.minimum(customers, 1)
        log_rates = np.log(np.maximum(rates, 1e-300))
        exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
        exact_idx = exact_idx[
            np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
        ]
        log_s = self.log_stirling(customers[exact_idx].max(initial=0))
        for dishes in np.split(exact_idx, run_offsets(customers[exact_idx]))[1:-1]:
            num_customers = customers[dishes[0]]
            candidates = np.arange(1, num_customers + 1)[:, None]
            log_weights = (
                log_s[num_customers, candidates] + candidates * log_rates[dishes]
            )
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (
                cumulative < sample_uniform(keys[dishes]) * cumulative[-1]
            ).sum(axis=0)
        approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
        mean, variance = self.table_moments(
            customers[approx_idx], log_rates[approx_idx]
        )
        samples = np.round(mean + np.sqrt(variance) * normal(keys[approx_idx]))
        tables[approx_idx] = np.clip(samples, 1, customers[approx_idx])
        return tables

    def table_moments(
        self, customers: np.ndarray, log_rates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Approximate the table count's mean and variance from the saddle point ``1 - gap``."""
        complement = 1 - self.discount
        low = _MIN_LOG_VALUE
        high = 0.0
        for _ in range(_BISECTION_STEPS):
            log_gap = (low + high) / 2
            exceeds_count = log_rates + np.log(
                -np.expm1(log_gap)
            ) - complement * log_gap > np.log(customers)
            low = np.where(exceeds_count, log_gap, low)
            high = np.where(exceeds_count, high, log_gap)
        mean = np.exp(log_rates) / self.discount * -np.expm1(self.discount * low)
        return mean, np.maximum(mean - customers / (1 + complement * np.expm1(-low)), 0)
