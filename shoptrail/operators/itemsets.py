"""Frequent itemset mining by level-wise prefix projection.

Implements tree projection (Agarwal, Aggarwal and Prasad, 2001) with joins and aggregations. Each
level scans the distinct baskets once and shuffles only partial counts. MLlib's FP-growth finds the
same itemsets, but builds one in-memory tree per item from all baskets that contain it, and those
trees grow with the data.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    desc,
    explode,
    inline,
    lit,
    posexplode,
    struct,
)

from shoptrail.functions.numbers import ratio_at_least
from shoptrail.operators.joins import (
    get_broadcast_threshold,
    join_lookup,
    measure_size_bytes,
)
from shoptrail.operators.ranking import top_rows
from shoptrail.session import materialize

MIN_SUPPORT = 0.01

# Early-level projections are larger than the baskets and cheaper to recompute than to store.
# Checkpointing every third level means no level recomputes more than two earlier ones.
_CHECKPOINT_INTERVAL = 3


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = MIN_SUPPORT,
    max_size: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Find all category itemsets with a support of at least ``min_support``.

    Returns the sorted ``itemset``, the number of ``baskets`` containing it, ``total_baskets`` and
    ``support``. With ``by``, each group of baskets is mined independently within the same scans.
    """
    # A projection pairs a frequent prefix in a basket with the basket's items that sort after it.
    projections = _deduplicate_baskets(baskets, by).select(
        *by,
        "total_baskets",
        "copies",
        array().cast("array<string>").alias("prefix"),
        col("categories").alias("rest"),
    )
    levels = []
    for size in count(1):
        level = materialize(_find_frequent_extensions(projections, min_support, by))
        levels.append(level)
        if size == max_size:
            break
        # A larger itemset requires two frequent extensions of the same prefix.
        extendable = level.filter(F.size("extensions") > 1).select(
            *by, "prefix", col("extensions.item").alias("frequent_items")
        )
        lookup_bytes = measure_size_bytes(extendable)
        if lookup_bytes == 0:
            break
        is_small = lookup_bytes <= get_broadcast_threshold(extendable)
        projections = _extend_prefixes(
            join_lookup(projections, extendable, [*by, "prefix"], is_small=is_small)
        )
        if size % _CHECKPOINT_INTERVAL == 0:
            projections = materialize(projections)

    return (
        reduce(DataFrame.unionByName, levels)
        .select("*", inline("extensions"))
        .select(
            *by,
            concat("prefix", array("item")).alias("itemset"),
            "baskets",
            "total_baskets",
            (col("baskets") / col("total_baskets")).alias("support"),
        )
    )


def _deduplicate_baskets(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate baskets, adding their frequency as ``copies`` and the group's ``total_baskets``."""
    basket_counts = materialize(
        baskets.groupBy(*by, "categories").agg(F.count("*").alias("copies"))
    )
    totals = basket_counts.groupBy(*by).agg(F.sum("copies").alias("total_baskets"))
    if by:
        return join_lookup(basket_counts, materialize(totals), list(by))
    return basket_counts.withColumn(
        "total_baskets", lit(totals.first()[0]).cast("long")
    )


def _find_frequent_extensions(
    projections: DataFrame, min_support: float, by: Sequence[str]
) -> DataFrame:
    """Find the items that extend each prefix to a frequent itemset, with its basket count."""
    return (
        projections.withColumn("item", explode("rest"))
        .groupBy(*by, "total_baskets", "prefix", "item")
        .agg(F.sum("copies").alias("baskets"))
        .filter(ratio_at_least(col("baskets"), col("total_baskets"), min_support))
        .groupBy(*by, "total_baskets", "prefix")
        .agg(collect_list(struct("item", "baskets")).alias("extensions"))
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend each prefix by each of its frequent items, pruning other items from later levels."""
    frequent_suffix = col("kept")
    index = col("place")
    return (
        projections.withColumn("kept", array_intersect("rest", "frequent_items"))
        .select("*", posexplode(frequent_suffix).alias("place", "item"))
        .filter(index + 1 < F.size(frequent_suffix))
        .withColumn("prefix", concat("prefix", array("item")))
        .withColumn(
            "rest", F.slice(frequent_suffix, index + 2, F.size(frequent_suffix))
        )
        .drop("frequent_items", "kept", "place", "item")
    )


def sort_by_support_desc(itemsets: DataFrame) -> DataFrame:
    """Sort itemsets by descending frequency."""
    return itemsets.orderBy(desc("baskets"), "itemset")


def top_itemsets(itemsets: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequent itemsets with their rank."""
    return top_rows(itemsets, [desc("baskets"), "itemset"], top_n)
