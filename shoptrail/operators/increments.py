"""Detect new events in a delivery and compute incremental updates to the derived tables.

The event history is never rescanned. Sums and timestamps are merged into the stored aggregates.
New events, session facets and daily users are found by an anti join against the 128-bit
fingerprints in ``seen``. If the stored tables are bucketed by their keys, only the delivery is
shuffled. In ``added`` events, ``run`` is the increasing sequence number of the run that wrote them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from shoptrail.operators import behavior, sessions
from shoptrail.operators.events import (
    FINGERPRINT_COLUMNS,
    get_valid_events,
    with_fingerprint,
    with_time_columns,
)
from shoptrail.operators.skew import summarize_by
from shoptrail.session import materialize
from shoptrail.sources.schemas import EVENT_COLUMNS

SESSION_FACET = ("user_session", "facet", "value")
DAILY_USER = ("event_date", "user_id")

_TIMES = ("first_seen", "last_seen", "first_cart", "first_purchase")


def distinct_fingerprints(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct fingerprints of ``columns``."""
    return with_fingerprint(df, columns).select(FINGERPRINT_COLUMNS).distinct()


def find_new_keys(
    df: DataFrame, columns: Sequence[str], seen: DataFrame, order_col: str = "run"
) -> DataFrame:
    """Return each ``columns`` key not in ``seen``, with its fingerprint and minimum ``order_col``."""
    first_occurrences = df.groupBy(*columns).agg(F.min(order_col).alias(order_col))
    return with_fingerprint(first_occurrences, columns).join(
        seen, FINGERPRINT_COLUMNS, "anti"
    )


def find_new_events(delivered: DataFrame, seen: DataFrame) -> DataFrame:
    """Return valid ``delivered`` events not in ``seen``, each with its earliest delivery date."""
    valid = get_valid_events(delivered)
    return with_time_columns(find_new_keys(valid, EVENT_COLUMNS, seen, "delivery_date"))


def explode_session_facets(events: DataFrame) -> DataFrame:
    """Unpivot each event's product and category into (``facet``, ``value``) rows."""
    facet_cols = [
        col(name).cast("string").alias(name) for name in sessions.SESSION_FACETS
    ]
    return events.unpivot(["run", "user_session"], facet_cols, "facet", "value")


def _select_mergeable_features(totals: DataFrame, *leading_cols: str) -> DataFrame:
    times = struct(*_TIMES).alias("times")
    return totals.select(*leading_cols, *sessions.feature_columns(), "outcome", times)


def build_initial_sessions(events: DataFrame) -> DataFrame:
    """Build features for all sessions, marked ``unchanged``, with the ``times`` they derive from."""
    totals = summarize_by(events, "user_session", sessions.session_totals)
    return _select_mergeable_features(totals.withColumn("outcome", lit("unchanged")))


def _group_cumulative_rows(
    stored: DataFrame, deltas: DataFrame, key: str
) -> GroupedData:
    """Group each affected key's stored row with its deltas up to and including each ``as_of`` run.

    Both inputs have at most one row per key and run, regardless of event volume.
    """
    affected_keys = deltas.select(key, col("run").alias("as_of"))
    baseline = stored.join(affected_keys, key, "semi").withColumn("run", lit(0))
    combined = deltas.unionByName(baseline, allowMissingColumns=True)
    return (
        combined.join(affected_keys, key)
        .filter(col("run") <= col("as_of"))
        .groupBy("as_of", key)
    )


def compute_session_upserts(
    stored: DataFrame, added: DataFrame, new_facets: DataFrame
) -> DataFrame:
    """Compute the upsert rows for the sessions affected by each ``as_of`` run.

    ``outcome`` is ``updated`` for sessions present in the initial load and ``inserted`` otherwise.
    """
    key = ["user_session", "run"]
    facet_count_cols = sessions.FACET_COUNTS.items()
    metrics = (
        sessions.with_event_metrics(added)
        .groupBy(key)
        .agg(*sessions.metric_aggregates())
    )
    new_facet_counts = (
        count_if(col("facet") == facet).alias(name) for facet, name in facet_count_cols
    )
    deltas = materialize(
        metrics.join(new_facets.groupBy(key).agg(*new_facet_counts), key, "left")
    )
    in_initial_load = bool_or(col("outcome") != "inserted")
    totals = _group_cumulative_rows(
        stored.select("*", "times.*"), deltas, "user_session"
    ).agg(
        *sessions.metric_aggregates(),
        *(F.sum(name).alias(name) for _, name in facet_count_cols),
        when(in_initial_load, "updated").otherwise("inserted").alias("outcome"),
    )
    return _select_mergeable_features(totals, "as_of")


def build_initial_daily_funnel(events: DataFrame) -> DataFrame:
    """Build the initial daily counts, revenue and distinct users, with a null ``last_revised``."""
    return (
        behavior.with_activity_metrics(events)
        .groupBy("event_date")
        .agg(
            *behavior.totals(),
            count_distinct("user_id").alias("users"),
            lit(None).cast("date").alias("last_revised"),
        )
    )


def compute_daily_upserts(
    stored: DataFrame, added: DataFrame, new_users: DataFrame
) -> DataFrame:
    """Compute the upsert rows for the dates affected by each ``as_of`` run."""
    key = ["event_date", "run"]
    last_revised = F.max("delivery_date").alias("last_revised")
    metrics = (
        behavior.with_activity_metrics(added)
        .groupBy(key)
        .agg(*behavior.totals(), last_revised)
    )
    user_counts = new_users.groupBy(key).agg(count("*").alias("users"))
    return _group_cumulative_rows(
        stored, materialize(metrics.join(user_counts, key, "left")), "event_date"
    ).agg(
        *behavior.totals(),
        F.sum("users").alias("users"),
        F.max("last_revised").alias("last_revised"),
    )
