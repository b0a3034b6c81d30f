"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration rewires edges towards smaller nodes until every component is a star rooted at its
minimum node. Even long chains converge quickly: the iteration count is logarithmic in their length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from shoptrail.session import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a ``neighbour`` besides itself with its component's minimum node."""
    edge_cols = "node", "neighbour"
    edges = input_edges.select(greatest(*edge_cols), least(*edge_cols)).toDF(*edge_cols)
    edges = edges.filter(col("node") != col("neighbour"))
    while True:
        edges = materialize(edges.distinct())
        symmetric_edges = edges.union(edges.select("neighbour", "node"))
        if _is_star_forest(symmetric_edges):
            roots = edges.select("neighbour", "neighbour").toDF(*edge_cols).distinct()
            return edges.union(roots).toDF("node", "component")
        edges = _small_star(_large_star(symmetric_edges))


def _is_star_forest(symmetric_edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    is_unconverged = (count("*") > 1) & (F.min("neighbour") < col("node"))
    return (
        symmetric_edges.groupBy("node")
        .agg(is_unconverged.alias("tangled"))
        .filter("tangled")
        .count()
        == 0
    )


def _min_in_neighbourhood() -> Column:
    return least("node", F.min("neighbour").over(Window.partitionBy("node"))).alias(
        "smallest"
    )


def _large_star(symmetric_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    edges_to_larger = symmetric_edges.select("*", _min_in_neighbourhood()).filter(
        col("neighbour") > col("node")
    )
    return edges_to_larger.select("neighbour", "smallest").toDF("node", "neighbour")


def _small_star(edges_to_smaller: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    neighbour = col("neighbour")
    source_node = when(neighbour == col("smallest"), col("node")).otherwise(neighbour)
    rewired = edges_to_smaller.select("*", _min_in_neighbourhood()).select(
        source_node, "smallest"
    )
    return rewired.toDF("node", "neighbour")
