"""Session and user features.

Each event is mapped to metrics (counts, an amount and timestamps) that aggregate with sum, min and
max. Cart and purchase order is derived from their earliest timestamps, and distinct values are
counted by grouping, so a session's events are never collected into a list or sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    when,
)

from shoptrail.functions import times
from shoptrail.functions.numbers import money_sum
from shoptrail.operators.events import CART, PURCHASE, is_event_type, purchase_price

# Session features used for segmentation, in centroid coordinate order.
CLUSTERING_FEATURES = (
    "event_count",
    "unique_products",
    "cart_count",
    "purchase_count",
    "session_duration_min",
    "purchase_amount",
    "unique_categories",
)

# Maps each facet (a column whose distinct values are counted per session) to its count column.
FACET_COUNTS = {"product_id": "unique_products", "category_code": "unique_categories"}
SESSION_FACETS = tuple(FACET_COUNTS)


def with_event_metrics(events: DataFrame) -> DataFrame:
    """Add per-event metric columns. Rows with a null ``event_type`` do not contribute to counts."""
    event_time = col("event_time")
    return events.withColumns(
        {
            "event_count": isnotnull("event_type").cast("int"),
            "cart_count": is_event_type(CART).cast("int"),
            "purchase_count": is_event_type(PURCHASE).cast("int"),
            "purchase_amount": purchase_price(),
            "first_seen": event_time,
            "last_seen": event_time,
            "first_cart": when(is_event_type(CART), event_time),
            "first_purchase": when(is_event_type(PURCHASE), event_time),
        }
    )


def metric_aggregates() -> list[Column]:
    """Return the aggregate expression for each metric column, preserving its name."""
    agg_funcs = {
        "event_count": F.sum,
        "cart_count": F.sum,
        "purchase_count": F.sum,
        "purchase_amount": money_sum,
        "first_seen": F.min,
        "last_seen": F.max,
        "first_cart": F.min,
        "first_purchase": F.min,
    }
    return [agg_func(col(name)).alias(name) for name, agg_func in agg_funcs.items()]


def _distinct_counts() -> list[Column]:
    return [count(facet).alias(name) for facet, name in FACET_COUNTS.items()]


def _cart_before_purchase() -> Column:
    return coalesce(col("first_cart") < col("first_purchase"), lit(False))


def _aggregate_by_facet(
    events: DataFrame, key: str, facets: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per ``key`` and facet value, with the other facets set to null.

    Events are counted under the first facet only. Grouping sets would produce similar rows, but
    Spark then loses track of the input partitioning and adds another shuffle.
    """
    facet = col("facet")
    exploded_df = events.withColumn("facet", explode(lit(list(facets)))).withColumns(
        {
            "event_type": when(facet == facets[0], col("event_type")),
            **{name: when(facet == name, col(name)) for name in facets},
        }
    )
    return (
        with_event_metrics(exploded_df).groupBy(key, *facets).agg(*metric_aggregates())
    )


def _aggregate_session_totals(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.groupBy("user_session").agg(
        *metric_aggregates(), *_distinct_counts()
    )


def session_totals(events: DataFrame) -> DataFrame:
    """Aggregate clean ``events`` into metrics and distinct counts per session."""
    return _aggregate_session_totals(
        _aggregate_by_facet(events, "user_session", SESSION_FACETS)
    )


def feature_columns() -> list[Column | str]:
    """Return the columns that derive session features from session totals."""
    duration = times.minutes_between(col("first_seen"), col("last_seen"))
    return [
        "user_session",
        "event_count",
        "unique_products",
        (col("purchase_count") > 0).alias("has_purchase"),
        "cart_count",
        "purchase_count",
        duration.alias("session_duration_min"),
        "purchase_amount",
        _cart_before_purchase().alias("cart_to_purchase"),
        "unique_categories",
    ]


def features_from_metrics(metrics_df: DataFrame) -> DataFrame:
    """Compute session features from metrics listing each product and category once per session."""
    return _aggregate_session_totals(metrics_df).select(feature_columns())


def session_features(events: DataFrame) -> DataFrame:
    """Compute one feature row per session from clean ``events``."""
    return session_totals(events).select(feature_columns())


def aggregate_session_metrics(events: DataFrame) -> DataFrame:
    """Aggregate clean ``events`` into metrics per session."""
    return with_event_metrics(events).groupBy("user_session").agg(*metric_aggregates())


def daily_session_funnel(sessions: DataFrame) -> DataFrame:
    """Aggregate session metrics into funnel counts, abandoned carts and revenue by start date."""
    has_cart = col("cart_count") > 0
    has_purchase = col("purchase_count") > 0
    return sessions.groupBy(times.utc_date(col("first_seen")).alias("start_date")).agg(
        count("*").alias("sessions"),
        count_if(has_cart).alias("with_cart"),
        count_if(has_purchase).alias("with_purchase"),
        count_if(_cart_before_purchase()).alias("cart_to_purchase"),
        count_if(has_cart & ~has_purchase).alias("abandoned"),
        money_sum(col("purchase_amount")).alias("revenue"),
    )


def user_features(events: DataFrame) -> DataFrame:
    """Compute one feature row per user from clean ``events``, across all of the user's sessions.

    Events are pre-aggregated by user and session, product or category. This avoids skew from a
    shared guest id and leaves only sums and counts for the final per-user aggregation.
    """
    metrics_df = _aggregate_by_facet(
        events, "user_id", ["user_session", *SESSION_FACETS]
    )
    users_df = metrics_df.groupBy("user_id").agg(
        *metric_aggregates(),
        *_distinct_counts(),
        count("user_session").alias("sessions"),
        count_if(_cart_before_purchase()).alias("cart_to_purchase_sessions"),
    )
    return users_df.select(
        "user_id",
        "sessions",
        "event_count",
        "unique_products",
        "unique_categories",
        "cart_count",
        "purchase_count",
        "purchase_amount",
        "first_seen",
        "last_seen",
        "cart_to_purchase_sessions",
    )
