"""Baskets: one row per session or order with its sorted, distinct ``categories``.

Basket size is bounded by the number of shop categories, regardless of key skew, and each task
partially aggregates its rows into sets before the shuffle.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    transform,
)

from shoptrail.functions.numbers import deterministic_uniform
from shoptrail.functions.text import is_list_literal, parse_list_literal
from shoptrail.operators.joins import fits_broadcast, join_lookup
from shoptrail.operators.ranking import with_position
from shoptrail.session import materialize

# Support error margin in standard errors, wide enough to cover millions of itemsets at once.
_STANDARD_ERRORS = 6


def collect_category_sets(df: DataFrame, key: str, category_col: str) -> DataFrame:
    """Collect the sorted, distinct, non-empty categories for each non-null ``key``."""
    valid = df.filter(col(key).isNotNull() & (col(category_col) != ""))
    return valid.groupBy(key).agg(
        sort_array(collect_set(category_col)).alias("categories")
    )


def filter_multi_category_sets(category_sets: DataFrame) -> DataFrame:
    """Keep sets with at least two categories, the minimum needed for an association."""
    return category_sets.filter(F.size("categories") > 1)


def session_baskets(events: DataFrame) -> DataFrame:
    """Build baskets by session. Accepts raw events, since only session and category are read."""
    return filter_multi_category_sets(
        collect_category_sets(events, "user_session", "category_code")
    )


def order_baskets(order_lines: DataFrame) -> DataFrame:
    """Build baskets by order."""
    return filter_multi_category_sets(
        collect_category_sets(order_lines, "order_id", "product_category")
    )


def required_sample_size(absolute_error: float, relative_error: float) -> int:
    """Return the basket count needed to estimate every support within the larger error bound."""
    worst_case_support = min(absolute_error / relative_error, 0.5)
    return math.ceil(
        worst_case_support
        * (1 - worst_case_support)
        * (_STANDARD_ERRORS / absolute_error) ** 2
    )


def sample_session_baskets(events: DataFrame, size: int, seed: int = 42) -> DataFrame:
    """Uniformly sample at least ``size`` session baskets, or return all if there are fewer.

    Whole sessions are sampled during the scan, so unsampled events are never shuffled. The initial
    fraction assumes two events per basket and is scaled up in proportion to any shortfall.
    """
    fraction = 2 * size / max(events.count(), 1)
    while True:
        sampled = events.filter(
            deterministic_uniform(seed, col("user_session")) < fraction
        )
        baskets = materialize(session_baskets(sampled))
        basket_count = baskets.count()
        if basket_count >= size or fraction >= 1:
            return baskets
        fraction *= 1.1 * size / max(basket_count, 1)


def parse_saved_baskets(saved_baskets: DataFrame) -> DataFrame:
    """Parse baskets of any size from rows whose ``items_text`` is a valid list literal."""
    categories = sort_array(array_distinct(parse_list_literal(col("items_text"))))
    valid = saved_baskets.filter(is_list_literal(col("items_text")))
    return valid.select("user_session", categories.alias("categories"))


def get_malformed_saved_baskets(saved_baskets: DataFrame) -> DataFrame:
    """Return the malformed rows that ``parse_saved_baskets`` drops."""
    return saved_baskets.filter(~is_list_literal(col("items_text")))


def item_vocabulary(baskets: DataFrame) -> DataFrame:
    """Return the distinct categories, indexed from 0 in sorted order, with basket counts."""
    counts = (
        baskets.select(explode("categories").alias("category_code"))
        .groupBy("category_code")
        .agg(count("*").alias("baskets"))
    )
    return with_position(counts, ["category_code"], start=0).select(
        "category_code", col("position").cast("int").alias("item_index"), "baskets"
    )


def basket_matrix(
    baskets: DataFrame, vocabulary: DataFrame, key: str = "user_session"
) -> DataFrame:
    """Build the sparse basket-by-category matrix: its width and each row's non-zero indices.

    If the vocabulary is small enough to broadcast, every task gets it as one array, which avoids
    shuffling the baskets.
    """
    if fits_broadcast(vocabulary):
        codes = vocabulary.agg(sort_array(collect_list("category_code"))).scalar()
        indices = transform(
            "categories", lambda code: array_position("_codes", code) - 1
        )
        return baskets.withColumn("_codes", codes).select(
            key,
            F.size("_codes").alias("width"),
            indices.cast("array<int>").alias("item_indexes"),
        )
    indexed_items = join_lookup(
        baskets.select(key, explode("categories").alias("category_code")),
        vocabulary.select("category_code", "item_index"),
        ["category_code"],
    )
    return indexed_items.groupBy(key).agg(
        lit(vocabulary.count()).cast("int").alias("width"),
        sort_array(collect_list("item_index")).alias("item_indexes"),
    )
