"""Connected components over integer ids, for skewed graphs where one node may have most edges.

Each round of star contraction (Kiveris et al., 2014) points nodes at progressively smaller ids.
Each task also contracts its own partition, which shortens paths and reduces the degree of hub
nodes before the shuffle.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from shoptrail.llm.workspace import Workspace
from shoptrail.operators.joins import join_lookup


def _build_star_edges(src: np.ndarray, dst: np.ndarray) -> list[np.ndarray]:
    """Return an edge from each node to the smallest node in its component, omitting self-loops."""
    nodes, codes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = codes.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[parents] != nodes
    return [nodes[is_leaf], nodes[parents[is_leaf]]]


def find_connected_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Label each ``doc`` with the smallest id in its ``component``, omitting that root itself.

    ``edges`` must be a materialized table with two id columns.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Contracting the whole partition at once is order-independent, so retries are deterministic.
        if all_batches := list(batches):
            star_edges = _build_star_edges(
                *(
                    column.to_numpy()
                    for column in pa.concat_batches(all_batches).columns
                )
            )
            yield pa.record_batch(star_edges, ["doc", "component"])

    n_partitions = edges.count() // edges_per_task + 1
    schema = "doc bigint, component bigint"
    while True:
        local_stars = edges.repartition(n_partitions).mapInArrow(
            contract_partition, schema
        )
        contracted = workspace.store(
            local_stars.repartition(n_partitions, "doc").mapInArrow(
                contract_partition, schema
            )
        )
        if _is_star_forest(contracted):
            return contracted
        parents = (
            contracted.groupBy("doc")
            .agg(F.min("component"))
            .toDF("component", "parent")
        )
        with_parents = join_lookup(
            contracted, workspace.store(parents), ["component"], "left"
        )
        edges = with_parents.select("doc", coalesce("parent", "component"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("doc", "component")).alias("side", "node")
    )
    is_non_leaf_source = (count("*") > 1) & (F.min("side") == 0)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_source.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )
