"""K-Means for multiple cluster counts and initializations at once.

Choosing K takes ninety fits, and with MLlib each would scan the data dozens of times. Here all fits
share their scans. Every fit is initialized from the full dataset and iterated on it to convergence
before the best fit for each K is selected. Each pass returns only a few aggregates per centre.
"""

import logging
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import zip_longest

import numpy as np

from shoptrail.operators.points import (
    PointBatch,
    WeightedPoints,
    nearest_centre,
    squared_distances,
)

logger = logging.getLogger(__name__)

NUM_INITIALIZATIONS = 10
MAX_ITERATIONS = 300

# A fit has converged when neither its last nor its next iteration shifts a centre by more than this
# many standard deviations, and the last iteration reassigned at most this fraction of the rows.
CENTRE_SHIFT_TOLERANCE = 0.01
REASSIGNMENT_TOLERANCE = 0.003

# Over-relaxation factor: scales the update of a centre that keeps moving in the same direction,
# which reduces the number of passes. Any factor below 2 still lowers the inertia.
_DRIFT_STRIDE = 1.9


@dataclass(frozen=True)
class Clustering:
    """Cluster centres with the size, inertia and mean of each cluster.

    ``arrivals`` counts the rows reassigned to each cluster by the last iteration. It is tracked
    only after a small centre shift; otherwise every row counts as reassigned.
    """

    centres: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray
    arrivals: np.ndarray
    means: np.ndarray

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each row to its assigned centre."""
        return float(self.inertias.sum())

    @property
    def is_at_rest(self) -> bool:
        """Whether every cluster is non-empty and its centre is within tolerance of its mean."""
        shifts = np.linalg.norm(self.means - self.centres, axis=1)
        return self.sizes.all() and shifts.max() <= CENTRE_SHIFT_TOLERANCE

    @property
    def has_settled(self) -> bool:
        """Whether the fit has converged: centre shifts and reassignments are within tolerance."""
        return (
            self.is_at_rest
            and self.arrivals.sum() <= REASSIGNMENT_TOLERANCE * self.sizes.sum()
        )


def _cluster_sums(
    batch: PointBatch, centres: np.ndarray, previous_centres: np.ndarray | None
) -> np.ndarray:
    """Return per-cluster sums of weights, squared distances, reassignments and coordinates."""
    coordinates, weights, _ = batch
    labels = nearest_centre(coordinates, centres)
    previous_labels = (
        -1
        if previous_centres is None
        else nearest_centre(coordinates, previous_centres)
    )
    sq_distances = np.square(coordinates.T - centres.T[:, labels]).sum(axis=0)
    membership = (labels == np.arange(len(centres))[:, None]) * weights
    sums = (
        membership @ values
        for values in (sq_distances, labels != previous_labels, coordinates)
    )
    return np.column_stack([membership.sum(axis=1), *sums])


def _cluster_means(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster, or its current centre if the cluster is empty."""
    return np.divide(
        sums[:, 3:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
    )


def evaluate(
    points: WeightedPoints,
    centre_sets: Sequence[np.ndarray],
    previous_sets: Sequence[np.ndarray | None] = (),
) -> list[Clustering]:
    """Assign each point to its nearest centre in every centre set, in a single pass.

    If a set has no previous centres, every row counts as reassigned.
    """
    end_offsets = np.cumsum([len(centres) for centres in centre_sets])
    centre_pairs = list(zip_longest(centre_sets, previous_sets))
    sums = np.zeros((end_offsets[-1], points.dimensions + 3))
    if points.count:
        sums = points.total(
            lambda batch: np.vstack(
                [_cluster_sums(batch, *pair) for pair in centre_pairs]
            )
        ).reshape(sums.shape)
    return [
        Clustering(
            centres,
            stats[:, 0].astype(int),
            stats[:, 1],
            stats[:, 2],
            _cluster_means(stats, centres),
        )
        for centres, stats in zip(centre_sets, np.split(sums, end_offsets[:-1]))
    ]


def refine_centres(
    points: WeightedPoints, centres: np.ndarray, iterations: int
) -> Clustering:
    """Run up to ``iterations`` Lloyd iterations. The result's means are the refined centres."""
    [clustering] = evaluate(points, [centres])
    for _ in range(iterations - 1):
        if np.array_equal(clustering.means, clustering.centres):
            break
        [clustering] = evaluate(points, [clustering.means])
    return clustering


def fit(
    points: WeightedPoints,
    cluster_counts: Iterable[int],
    n_init: int = NUM_INITIALIZATIONS,
) -> list[Clustering]:
    """Return the best of ``n_init`` fits for each cluster count, with the largest clusters first.

    Cluster counts are capped at the number of distinct points so that no cluster is empty.
    """
    counts = sorted({min(count, points.count) for count in cluster_counts} - {0})
    if not counts:
        return []
    origins = _starting_centres(points, counts, n_init)
    active_runs, converged_runs = evaluate(points, origins), []
    for _ in range(MAX_ITERATIONS):
        converged_runs += [run for run in active_runs if run.has_settled]
        origins = [
            origin for origin, run in zip(origins, active_runs) if not run.has_settled
        ]
        active_runs = [run for run in active_runs if not run.has_settled]
        if not active_runs:
            break
        centre_sets = _next_centres(points, active_runs, origins)
        origins = [run.centres for run in active_runs]
        previous_sets = [run.centres if run.is_at_rest else None for run in active_runs]
        active_runs = evaluate(points, centre_sets, previous_sets)
    else:
        logger.warning(
            "%d fits had not settled after %d passes", len(active_runs), MAX_ITERATIONS
        )
    ranked_runs = sorted(converged_runs + active_runs, key=_rounded_inertia)
    best_runs = (
        next(run for run in ranked_runs if len(run.centres) == count)
        for count in counts
    )
    return [_sort_clusters_by_size(clustering) for clustering in best_runs]


def _rounded_inertia(clustering: Clustering) -> float:
    """Round the inertia to remove floating-point noise that depends on row order."""
    return float(f"{clustering.inertia:.9g}")


def _extrapolate_centres(clustering: Clustering, origin: np.ndarray) -> np.ndarray:
    """Return the means, over-relaxed for centres that keep their direction from ``origin``."""
    shifts = clustering.means - clustering.centres
    same_direction = (shifts * (clustering.centres - origin)).sum(
        axis=1, keepdims=True
    ) > 0
    return clustering.means + (_DRIFT_STRIDE - 1) * shifts * (
        same_direction & (not clustering.is_at_rest)
    )


def _next_centres(
    points: WeightedPoints, runs: Sequence[Clustering], origins: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Compute each run's next centres, relocating one empty cluster to the farthest point."""
    centre_sets = list(map(_extrapolate_centres, runs, origins))
    to_relocate = [
        (centres, run.sizes)
        for centres, run in zip(centre_sets, runs)
        if 0 in run.sizes
    ]

    def find_farthest_points(batch: PointBatch) -> np.ndarray:
        sq_distances = [
            _min_squared_distances(batch, centres[sizes > 0])
            for centres, sizes in to_relocate
        ]
        return _select_batch_candidates(
            batch, np.array(sq_distances), np.zeros(len(sq_distances))
        )

    if to_relocate:
        for (centres, sizes), candidate in zip(
            to_relocate, _select_global_candidates(points, find_farthest_points)
        ):
            centres[sizes.argmin()] = candidate[2:]
    return centre_sets


def _sort_clusters_by_size(clustering: Clustering) -> Clustering:
    order = np.lexsort((*clustering.centres.T[::-1], -clustering.sizes))
    return Clustering(*(values[order] for values in vars(clustering).values()))


def _min_squared_distances(batch: PointBatch, centres: np.ndarray) -> np.ndarray:
    return squared_distances(batch.coordinates, centres).min(axis=0, initial=np.inf)


def _select_batch_candidates(
    batch: PointBatch, scores: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Return the cost, maximum score and top-scoring point for each row of ``scores``."""
    return np.column_stack(
        [costs, scores.max(axis=1), batch.coordinates[scores.argmax(axis=1)]]
    )


def _merge_candidates(width: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = left.reshape(-1, width)
    right = right.reshape(-1, width)
    merged = np.where(left[:, 1:2] >= right[:, 1:2], left, right)
    merged[:, 0] = left[:, 0] + right[:, 0]
    return merged.ravel()


def _select_global_candidates(
    points: WeightedPoints, select_fn: Callable[[PointBatch], np.ndarray]
) -> np.ndarray:
    """Apply ``select_fn`` to every batch, keeping the top-scoring candidates and summing costs."""
    width = points.dimensions + 2
    return points.total(select_fn, partial(_merge_candidates, width)).reshape(-1, width)


def _weighted_sampling_keys(batch: PointBatch, salts: np.ndarray) -> np.ndarray:
    """Return keys for each salt whose argmax samples a point in proportion to its weight.

    Keys depend only on the point and salt, so sampling is stable across partitionings and retries.
    """
    bits = (batch.draws * 2**53).astype(np.uint64) * salts[:, None]
    return batch.weights / -np.log(((bits >> 12) + 0.5) / 2**52)


def _starting_centres(
    points: WeightedPoints, counts: Sequence[int], n_init: int
) -> list[np.ndarray]:
    """Initialize ``n_init`` centre sets per cluster count with greedy k-means++ over all points.

    Each centre is the best of a few candidates (Arthur and Vassilvitskii, 2007). A single pass
    scores the candidates of all initializations and samples the next candidates for each, so there
    is one pass per centre. Smaller cluster counts reuse a prefix of each initialization.
    """
    rng = np.random.default_rng(points.seed)
    n_trials = 2 + int(math.log(max(counts)))
    salts = (
        rng.integers(2**64, size=(max(counts) + 1, n_init, n_trials), dtype=np.uint64)
        | 1
    )

    def sample_first_centres(batch: PointBatch) -> np.ndarray:
        return _select_batch_candidates(
            batch, _weighted_sampling_keys(batch, salts[0, :, 0]), np.zeros(n_init)
        )

    def score_candidates(batch: PointBatch) -> np.ndarray:
        rows = []
        for centres, run_candidates, run_salts in zip(
            selected, candidates, salts[selected.shape[1] + 1]
        ):
            keys = _weighted_sampling_keys(batch, run_salts)
            sq_dists = squared_distances(batch.coordinates, run_candidates)
            for min_sq_dists in np.minimum(
                _min_squared_distances(batch, centres), sq_dists
            ):
                rows.append(
                    _select_batch_candidates(
                        batch,
                        keys * min_sq_dists,
                        np.full(n_trials, min_sq_dists @ batch.weights),
                    )
                )
        return np.vstack(rows)

    selected, run_indices = np.empty((n_init, 0, points.dimensions)), np.arange(n_init)
    candidates = _select_global_candidates(points, sample_first_centres)[:, None, 2:]
    while selected.shape[1] < max(counts):
        results = _select_global_candidates(points, score_candidates).reshape(
            *candidates.shape[:2], n_trials, -1
        )
        # Compare costs in single precision to ignore floating-point noise caused by row order.
        best_indices = results[:, :, 0, 0].astype(np.float32).argmin(axis=1)
        selected = np.concatenate(
            [selected, candidates[run_indices, best_indices, None]], axis=1
        )
        candidates = results[run_indices, best_indices, :, 2:]
    return [centres[:count] for count in counts for centres in selected]
