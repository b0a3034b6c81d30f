"""Silhouette scores for measuring cluster separation without computing all pairwise distances.

A row's silhouette (Rousseeuw, 1987) is ``(b - a) / max(a, b)``, where ``a`` is its mean
intra-cluster distance and ``b`` its mean nearest-cluster distance. Singleton clusters score 0.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    try_divide,
    var_pop,
    when,
)

from shoptrail.functions.numbers import INFINITY, ratio_or_zero
from shoptrail.operators.points import PointBatch, WeightedPoints, nearest_centre
from shoptrail.operators.segments import squared_distance
from shoptrail.session import materialize

TOLERANCE = 0.02

# Number of standard errors the tolerance covers, assuming worst-case score variance.
_STANDARD_ERRORS = 3

# The point-to-sample distance matrix is computed in square tiles of this size to fit the CPU cache.
_TILE_SIZE = 384


def squared_silhouettes(scaled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact mean silhouette using squared distances, per cluster and ``overall``.

    The mean squared distance from a row to a cluster is its squared distance to the cluster's mean
    plus the cluster's variance, so two scans of the materialized, labelled rows suffice.
    """
    cluster_stats = (
        scaled_df.groupBy("cluster_id")
        .agg(
            count("*").alias("size"),
            array(*(avg(name) for name in features)).alias("mean"),
            sum((var_pop(name) for name in features), lit(0.0)).alias("variance"),
        )
        .collect()
    )
    score = lit(None).cast("double")
    if len(cluster_stats) > 1:
        ids, sizes, means, variances = map(list, zip(*cluster_stats))
        distances = [
            squared_distance(features, mean) + var
            for mean, var in zip(means, variances)
        ]
        cluster_index = array_position(lit(ids), col("cluster_id")).cast("int") - 1
        size = get(lit(sizes), cluster_index)
        intra_dist = try_divide(get(array(*distances), cluster_index) * size, size - 1)
        inter_dists = (
            distance + when(col("cluster_id") == cluster, INFINITY).otherwise(0.0)
            for cluster, distance in zip(ids, distances)
        )
        scaled_df = scaled_df.withColumns({"_a": intra_dist, "_b": least(*inter_dists)})
        score = ratio_or_zero(col("_b") - col("_a"), greatest("_a", "_b"))

    scores_df = materialize(
        scaled_df.groupBy("cluster_id").agg(
            count("*").alias("sessions"), avg(score).alias("silhouette")
        )
    )
    overall_df = scores_df.agg(
        F.sum(col("silhouette") * col("sessions")) / F.sum("sessions")
    )
    return scores_df.withColumn("overall", overall_df.scalar())


def euclidean_silhouettes(
    points: WeightedPoints,
    centroid_sets: Sequence[np.ndarray],
    tolerance: float = TOLERANCE,
) -> list[float | None]:
    """Estimate the mean Euclidean silhouette for each set of centroids to within ``tolerance``.

    About ``(3 / tolerance) ** 2`` rows are sampled. One pass over all points computes the exact
    score of every sampled row under every clustering, so the only error is sampling error. A
    clustering with fewer than two non-empty clusters yields ``None``.
    """
    if not points.count or not centroid_sets:
        return [None] * len(centroid_sets)
    samples, sample_weights, _ = points.sample(
        math.ceil((_STANDARD_ERRORS / tolerance) ** 2)
    )
    offsets = np.cumsum([len(centroids) for centroids in centroid_sets])
    sums = points.total(lambda batch: _distance_sums(batch, samples, centroid_sets))
    return [
        _mean_score(
            stats[:, :-1],
            stats[:, -1],
            nearest_centre(samples, centroids),
            sample_weights,
        )
        for centroids, stats in zip(
            centroid_sets, np.split(sums.reshape(offsets[-1], -1), offsets[:-1])
        )
    ]


def _distance_sums(
    batch: PointBatch, samples: np.ndarray, centroid_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return a row per cluster: the weighted distance sum to each sample, then the total weight."""
    coordinates, weights, _ = batch
    membership = weights * np.vstack(
        [
            nearest_centre(coordinates, centroids) == np.arange(len(centroids))[:, None]
            for centroids in centroid_sets
        ]
    )
    # Augment both matrices so that a single matrix product gives |x|^2 - 2 x.y + |y|^2.
    left = np.column_stack(
        [coordinates, np.square(coordinates).sum(1), np.ones(len(coordinates))]
    )
    right = np.column_stack(
        [-2 * samples, np.ones(len(samples)), np.square(samples).sum(1)]
    )
    sums = np.zeros((len(membership), len(samples)))
    for rows in _tile_slices(len(left)):
        for columns in _tile_slices(len(right)):
            sq_distances = left[rows] @ right[columns].T
            distances = np.sqrt(
                np.abs(sq_distances, out=sq_distances), out=sq_distances
            )
            sums[:, columns] += membership[:, rows] @ distances
    return np.column_stack([sums, membership.sum(axis=1)])


def _tile_slices(length: int) -> list[slice]:
    return [slice(start, start + _TILE_SIZE) for start in range(0, length, _TILE_SIZE)]


def _mean_score(
    sums: np.ndarray, sizes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float | None:
    if np.count_nonzero(sizes) < 2:
        return None
    intra_index = labels, np.arange(len(labels))
    is_non_empty = sizes[:, None] > 0
    means = np.divide(
        sums, sizes[:, None], out=np.full_like(sums, np.inf), where=is_non_empty
    )
    means[intra_index] = np.inf
    intra_dist = sums[intra_index] / np.maximum(sizes[labels] - 1, 1)
    inter_dist = means.min(axis=0)
    max_dist = np.maximum(intra_dist, inter_dist)
    is_defined = (sizes[labels] > 1) & (max_dist > 0)
    scores = np.divide(
        inter_dist - intra_dist, max_dist, out=np.zeros_like(max_dist), where=is_defined
    )
    return float(np.average(scores, weights=weights))
