"""Approximate maximum inner product search by collision counting (Huang et al., 2015).

Each shard of vectors is sorted along many random projections. A query centres a window on its own
position in each projection and widens all windows iteratively, which acts like rehashing with wider
buckets (virtual rehashing). Vectors that fall into enough windows are scored exactly.

Each combination of vector shard and query block is processed in its own task, so neither side is
broadcast or collected, and both may be of any size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from shoptrail.llm import arrays
from shoptrail.operators.ranking import top_per_group
from shoptrail.session import materialize

# Window half-width as a multiple of the radius. This best separates distances near the radius.
_HALF_WIDTH = 1.4
# Distances on the unit sphere lie between 0 and 2.
_SMALLEST_RADIUS, _DIAMETER = 0.05, 2.0
# Each sorted projection is quantized into this many bins, so that a position fits in one byte.
_STEPS = 255
_PILOT_QUERIES = 8
_CELLS_IN_CACHE = 2**18
_SCORING_BATCH_SIZE = 2**10


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Configuration for collision-counting search.

    The radius grows by the factor ``growth``. A vector at that distance misses the collision
    threshold with probability at most about ``miss_rate``, and a closer one far less often. A task
    holds about ``shard_rows`` vectors and at most about ``block_rows`` queries.
    """

    projections: int = 128
    growth: float = 1.3
    miss_rate: float = 0.05
    shard_rows: int = 32_768
    block_rows: int = 16_384
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to be scored."""
        collision_prob = 2 * NormalDist().cdf(_HALF_WIDTH) - 1
        mean = self.projections * collision_prob
        return int(
            NormalDist(mean, math.sqrt(mean * (1 - collision_prob))).inv_cdf(
                self.miss_rate
            )
        )


def _directions(n_dims: int, n_projections: int, seed: int) -> np.ndarray:
    """Draw random directions in orthogonal sets, scaled so unit vectors project to variance 1."""
    rng = np.random.default_rng(seed)
    size = min(n_dims, n_projections)
    bases = [
        np.linalg.qr(rng.normal(size=(n_dims, size))).Q
        for _ in range(0, n_projections, size)
    ]
    return np.hstack(bases).T[:n_projections] * math.sqrt(n_dims)


class CollisionIndex:
    """An index over one shard of vectors and their ids, with a sorted array per projection.

    Vectors are scaled into the unit ball and mapped onto the unit sphere with an extra coordinate,
    which is 0 for queries. The nearest neighbour is then the vector with the largest inner product.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        search: CollisionSearchConfig,
    ):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._search = search
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._scale = norms.max()
        augmented = np.column_stack(
            [vectors / self._scale, np.sqrt(1 - (norms / self._scale) ** 2)]
        )
        self._directions = _directions(
            augmented.shape[1], search.projections, search.seed
        )
        projected = self._directions @ augmented.T
        order = np.argsort(projected, axis=1)
        # Only the first and last sorted value of each bin are needed to locate a window.
        bins = np.arange(len(ids)) * min(_STEPS, len(ids)) // len(ids)
        bin_offsets = arrays.run_offsets(bins)
        self._firsts = np.take_along_axis(projected, order[:, bin_offsets[:-1]], axis=1)
        self._lasts = np.take_along_axis(
            projected, order[:, bin_offsets[1:] - 1], axis=1
        )
        self._places = np.empty(order.shape, np.uint8)
        np.put_along_axis(self._places, order, bins, axis=1)
        self.verified = 0
        # Start searches just below the median radius needed by a sample of the shard's vectors.
        sample_idx = np.argsort(ids)[:_PILOT_QUERIES]
        _, radii = self._widen(ids[sample_idx], vectors[sample_idx], _SMALLEST_RADIUS)
        self._first_radius = np.median(radii) / math.sqrt(search.growth)

    def _collisions(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Count how many of each query's windows contain each vector.

        A window often covers much of its array, so testing every vector's bin is faster than a
        range scan. Bins before the window wrap around to large unsigned values.
        """
        low, high = (
            centres[..., None] + sign * _HALF_WIDTH * radii[:, None] for sign in (-1, 1)
        )
        starts = (self._lasts[:, None] < low).sum(axis=2, dtype=np.uint8, keepdims=True)
        ends = (self._firsts[:, None] <= high).sum(
            axis=2, dtype=np.uint8, keepdims=True
        )
        counts = np.zeros(
            (len(radii), len(self._ids)), np.min_scalar_type(len(centres))
        )
        in_window = np.empty(counts.shape, np.uint8)
        for bins, start, width in zip(self._places, starts, ends - starts):
            np.less(
                np.subtract(bins, start, out=in_window), width, out=in_window.view(bool)
            )
            counts += in_window
        return counts

    def _scores(
        self, queries: np.ndarray, query_idx: np.ndarray, vector_idx: np.ndarray
    ) -> np.ndarray:
        self.verified += len(vector_idx)
        split_points = range(_SCORING_BATCH_SIZE, len(vector_idx), _SCORING_BATCH_SIZE)
        batches = zip(
            np.split(query_idx, split_points), np.split(vector_idx, split_points)
        )
        return np.concatenate(
            [(queries[q] * self._vectors[v]).sum(axis=1) for q, v in batches]
        )

    def _widen(
        self, ids: np.ndarray, queries: np.ndarray, initial_radius: float
    ) -> tuple[list[np.ndarray], np.ndarray]:
        """Widen each query's windows until its top-k vectors lie within the radius.

        Returns the top-k results and each query's final radius.
        """
        norms = np.hypot.reduce(queries, axis=1, initial=0)
        centres = self._directions[:, :-1] @ (queries / norms[:, None]).T
        is_visited = self._ids == ids[:, None]
        active = np.arange(len(ids))
        radii = np.full(len(ids), initial_radius)
        k = self._k
        top_k = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        while len(active):
            is_candidate = (
                self._collisions(centres[:, active], radii[active])
                >= self._search.threshold
            )
            is_candidate[radii[active] >= _DIAMETER] = True
            rows, candidates = np.divmod(
                np.flatnonzero(is_candidate & ~is_visited[active]), len(self._ids)
            )
            is_visited[active] |= is_candidate
            new_results = (
                active[rows],
                self._ids[candidates],
                self._scores(queries, active[rows], candidates),
            )
            query_idx, candidates, scores = map(np.concatenate, zip(top_k, new_results))
            order = np.lexsort((candidates, -scores, query_idx))
            ranks = np.arange(len(order)) - np.searchsorted(
                query_idx[order], query_idx[order]
            )
            top_k = [
                column[order[ranks < k]] for column in (query_idx, candidates, scores)
            ]

            kth_idx = order[ranks == k - 1]
            required_radii = np.full(len(ids), _DIAMETER)
            cosines = scores[kth_idx] / norms[query_idx[kth_idx]] / self._scale
            required_radii[query_idx[kth_idx]] = np.sqrt(
                np.clip(2 - 2 * cosines, 0, _DIAMETER**2)
            )
            active = np.flatnonzero(required_radii > radii)
            radii[active] = np.minimum(
                radii[active] * self._search.growth, required_radii[active]
            )
        return [ids[top_k[0]], *top_k[1:]], radii

    def search(
        self, ids: np.ndarray, queries: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Yield batches of top-k (query id, vector id, score) results, excluding self-matches."""
        batch_size = max(_CELLS_IN_CACHE // len(self._ids), 1)
        for batch in (
            slice(start, start + batch_size) for start in range(0, len(ids), batch_size)
        ):
            yield self._widen(ids[batch], queries[batch], self._first_radius)[0]


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(col(id_col).cast("bigint"), vector_col).toDF("id", "vector")
    is_finite = forall(
        "vector", lambda value: isnotnull(value) & (F.abs(value) < math.inf)
    )
    is_nonzero = exists("vector", lambda value: value != 0)
    return materialize(
        vectors.filter(isnotnull("id") & is_finite & is_nonzero).distinct()
    )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return the approximate top ``k`` per ``query_id``: ``rank``, ``vec_id`` and exact ``score``.

    The score is the double-precision inner product, with ties broken by the smaller id. A query
    never matches its own id or a vector of a different dimension; if fewer than ``k`` remain, all
    are returned. Rows with a null id are dropped, as are vectors that are null, empty or zero or
    contain a null or non-finite value. Rows are deduplicated, other columns are ignored, and the
    result is empty if either input is empty.
    """
    vectors, queries = (
        _filter_valid_vectors(df, vec_id, vector) for df in (vectors, queries)
    )
    n_shards = vectors.count() // search.shard_rows + 1
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(queries.count() // search.block_rows + 1, parallelism // n_shards)

    def hash_partition(n_partitions: int) -> Column:
        return pmod(F.hash("id"), lit(n_partitions))

    def replicate(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    def group_by_tile(df: DataFrame, shard: Column, block: Column) -> GroupedData:
        tile_keys = {"length": F.size("vector"), "shard": shard, "block": block}
        return df.withColumns(tile_keys).groupBy(*tile_keys)

    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return schema.empty_table()
        results = CollisionIndex(*_as_matrix(shard), k, search).search(
            *_as_matrix(block)
        )
        return pa.Table.from_batches(
            pa.record_batch(columns, schema) for columns in results
        )

    tiles = group_by_tile(
        vectors, hash_partition(n_shards), replicate(n_blocks)
    ).cogroup(group_by_tile(queries, replicate(n_shards), hash_partition(n_blocks)))
    candidates = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    top_k = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k.select("query_id", col("position").alias("rank"), "vec_id", "score")
