"""Weighted feature vectors and distributed aggregations over them using NumPy on executors."""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, least, lit

from shoptrail.functions.numbers import finite_or_zero, deterministic_uniform
from shoptrail.operators.scaling import Scaler
from shoptrail.session import materialize

SEED = 42

# Number of partial results merged at each node of the tree aggregation.
_FAN_IN = 16
_PARTIAL_SCHEMA = "task long, total binary"

MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


class PointBatch(NamedTuple):
    """A batch of points with ``coordinates``, ``weights`` and deterministic uniform ``draws``."""

    coordinates: np.ndarray
    weights: np.ndarray
    draws: np.ndarray


def squared_distances(coordinates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance from every centre (rows) to every point (columns)."""
    distances = np.zeros((len(centres), len(coordinates)))
    for axis in range(coordinates.shape[1]):
        deltas = coordinates[:, axis] - centres[:, axis, None]
        distances += np.square(deltas, out=deltas)
    return distances


def nearest_centre(coordinates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre, breaking ties by lowest index."""
    # A matrix product assigns nearly all points. Only near-ties need the exact distances.
    squared_norms = np.square(centres).sum(axis=1, keepdims=True)
    scores = centres @ coordinates.T - squared_norms / 2
    max_scores = scores.max(axis=0)
    is_candidate = scores >= max_scores - 1e-9 * (
        np.abs(max_scores) + squared_norms.max()
    )
    candidate_counts, labels = (
        np.stack([np.ones(len(centres)), np.arange(len(centres))]) @ is_candidate
    )
    labels[candidate_counts != 1] = squared_distances(
        coordinates[candidate_counts != 1], centres
    ).argmin(axis=0)
    return labels.astype(int)


def _to_point_batch(points: pa.RecordBatch | pa.Table) -> PointBatch:
    *features, weights, draws = (column.to_numpy() for column in points.columns)
    return PointBatch(np.stack(features).T, weights.astype(float), draws)


def _serialize_partial(task_id: int, total: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"task": [task_id], "total": [total.tobytes()]})


def _reduce_partials(merge_fn: MergeFunction, partials: pa.Table) -> np.ndarray:
    return reduce(
        merge_fn, map(np.frombuffer, partials.sort_by("task")["total"].to_pylist())
    )


def _merge_partial_group(merge_fn: MergeFunction, partials: pa.Table) -> pa.Table:
    group_id = partials["task"][0].as_py() // _FAN_IN
    return pa.Table.from_batches(
        [_serialize_partial(group_id, _reduce_partials(merge_fn, partials))]
    )


class WeightedPoints:
    """The distinct standardised feature vectors of a table, each weighted by its row count.

    Most sessions share a feature vector, so deduplication greatly shrinks the table and reduces the
    most frequent vector to one row. The points are materialized because they are read many times.
    """

    def __init__(self, df: DataFrame, scaler: Scaler, seed: int = SEED):
        features = [col(name) for name in scaler.features]
        features_df = df.select(*map(finite_or_zero, features)).toDF(*scaler.features)
        distinct_df = features_df.groupBy(*features).agg(count("*").alias("weight"))
        points_df = distinct_df.withColumn(
            "draw", deterministic_uniform(seed, *features)
        )
        self.seed = seed
        self.frame = materialize(scaler.transform(points_df))
        self.dimensions = len(features)
        self.count, self.rows = self.frame.agg(
            count("*"), coalesce(F.sum("weight"), lit(0))
        ).first()
        self._partitions = self.frame.rdd.getNumPartitions()

    def sample(self, num_rows: int) -> PointBatch:
        """Sample the points of about ``num_rows`` rows, with inverse probability weighting."""
        probability = least(col("weight") / self.rows * num_rows, lit(1.0))
        sampled_df = self.frame.filter(col("draw") < probability)
        weighted_df = sampled_df.withColumn("weight", col("weight") / probability)
        return _to_point_batch(weighted_df.toArrow().sort_by("draw"))

    def total(
        self,
        map_fn: Callable[[PointBatch], np.ndarray],
        merge_fn: MergeFunction = np.add,
    ) -> np.ndarray:
        """Apply ``map_fn`` to each batch and reduce the flattened results, summing by default.

        Each task yields one array. These are merged by tree aggregation, so no task or client
        receives more than a few of them, regardless of the number of partitions.
        """

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = (
                map_fn(_to_point_batch(batch)).ravel()
                for batch in batches
                if batch.num_rows
            )
            if (first := next(results, None)) is not None:
                yield _serialize_partial(
                    TaskContext.get().partitionId(), reduce(merge_fn, results, first)
                )

        partials = self.frame.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)
        num_partials = self._partitions
        while num_partials > _FAN_IN:
            group_id = floor(col("task") / _FAN_IN)
            grouped = partials.withColumn("group", group_id).groupBy("group")
            partials = grouped.applyInArrow(
                lambda table: _merge_partial_group(merge_fn, table), _PARTIAL_SCHEMA
            )
            num_partials = math.ceil(num_partials / _FAN_IN)
        return _reduce_partials(merge_fn, partials.toArrow())
