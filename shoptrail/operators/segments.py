"""The segmentation model and segment summary tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    get,
    least,
    lit,
    min_by,
    sqrt,
    struct,
    when,
)

from shoptrail.functions.numbers import INFINITY, finite_or_zero, money_sum, percentage
from shoptrail.operators import behavior
from shoptrail.operators.events import purchase_price
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.scaling import Scaler
from shoptrail.operators.sessions import session_features
from shoptrail.session import materialize, create_small_dataframe
from shoptrail.sources.schemas import SEGMENT_MODEL_SCHEMA

# Models are embedded in the query plan, so those with more coordinates than this are rejected.
MAX_MODEL_ROWS = 10_000

# A buying segment averages at least this many purchases per session. It is high-value if its mean
# spend per session exceeds HIGH_VALUE_FACTOR times the mean over all sessions in buying segments.
BUYING_SEGMENT_THRESHOLD = 0.5
HIGH_VALUE_FACTOR = 1.5


class InvalidModelError(ValueError):
    """Raised when a stored model is incomplete or incompatible with the input features."""


@dataclass(frozen=True, eq=False)
class SegmentModel:
    """A scaler with its feature list, and one centroid in scaled units for each cluster id."""

    scaler: Scaler
    cluster_ids: tuple[int, ...]
    centres: np.ndarray

    @classmethod
    def from_frame(cls, df: DataFrame, known_features: Sequence[str]) -> "SegmentModel":
        """Load and validate a model from a DataFrame with one row per cluster and feature."""
        rows = df.limit(MAX_MODEL_ROWS + 1).collect()
        if len(rows) > MAX_MODEL_ROWS:
            raise InvalidModelError(
                f"the model has more than {MAX_MODEL_ROWS} coordinates"
            )
        scaler_params = {
            row.feature: (row.feature_mean, row.feature_scale) for row in rows
        }
        unknown = sorted(set(scaler_params) - set(known_features))
        if unknown:
            raise InvalidModelError(
                f"the model names unknown features: {', '.join(unknown)}"
            )
        if not all(row.feature_scale > 0 for row in rows):
            raise InvalidModelError("every feature_scale of the model must be positive")

        features = tuple(name for name in known_features if name in scaler_params)
        ids = tuple(sorted({row.cluster_id for row in rows}))
        coordinates = {(row.cluster_id, row.feature): row.centre for row in rows}
        if not len(rows) == len(coordinates) == len(ids) * len(features):
            raise InvalidModelError(
                "every cluster of the model must have every feature exactly once"
            )
        means, scales = (
            tuple(scaler_params[name][i] for name in features) for i in (0, 1)
        )
        centroids = np.array(
            [[coordinates[cluster, name] for name in features] for cluster in ids]
        )
        return cls(Scaler(features, means, scales), ids, centroids)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per cluster and feature."""
        scaler_params = list(
            zip(self.scaler.features, self.scaler.means, self.scaler.scales)
        )
        rows = [
            (cluster, *feature_params, coordinate)
            for cluster, centroid in zip(self.cluster_ids, self.centres.tolist())
            for feature_params, coordinate in zip(scaler_params, centroid)
        ]
        return create_small_dataframe(spark, rows, SEGMENT_MODEL_SCHEMA)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's nearest ``cluster_id`` and ``distance``, breaking ties by smallest id."""
        scaled_cols = {
            f"_scaled_{name}": value for name, value in self.scaler.columns().items()
        }
        distances = [
            squared_distance(scaled_cols, centroid)
            for centroid in self.centres.tolist()
        ]
        # Each distance is used twice, so Spark's codegen extracts it into its own method. A single
        # method for all clusters would quickly become too large for the JVM to optimise.
        min_distance = reduce(least, distances, lit(INFINITY))
        nearest_index = array_position(array(*distances), min_distance).cast("int") - 1
        ids = lit(list(self.cluster_ids)).cast("array<bigint>")
        output_cols = {
            "cluster_id": get(ids, nearest_index),
            "distance": sqrt(min_distance),
        }
        return df.withColumns(scaled_cols).withColumns(output_cols).drop(*scaled_cols)


def squared_distance(columns: Sequence[str], point: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from the values in ``columns`` to a fixed point."""
    return expr(
        " + ".join(f"pow(`{name}` - ({x!r}D), 2)" for name, x in zip(columns, point))
    )


def build_cluster_profiles(
    labelled_df: DataFrame, features: Sequence[str], count_col: str = "sessions"
) -> DataFrame:
    """Compute the size, share and unscaled feature means of each non-empty cluster."""
    means = [avg(finite_or_zero(col(name))).alias(name) for name in features]
    size = count("*").alias(count_col)
    clusters_df = materialize(labelled_df.groupBy("cluster_id").agg(size, *means))
    share = percentage(col(count_col), clusters_df.agg(F.sum(count_col)).scalar())
    return clusters_df.select(
        "cluster_id", count_col, share.alias("share_pct"), *features
    )


def unpivot_profiles(profiles: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot profiles to (cluster_id, feature, mean) rows for comparison charts."""
    return profiles.unpivot("cluster_id", list(features), "feature", "mean")


def funnel(sessions: DataFrame) -> DataFrame:
    """Aggregate events, purchases, revenue and purchases per 100 events by session cluster."""
    return sessions.groupBy("cluster_id").agg(
        F.sum("event_count").alias("events"),
        F.sum("purchase_count").alias("purchases"),
        money_sum(col("purchase_amount")).alias("revenue"),
        percentage(F.sum("purchase_count"), F.sum("event_count")).alias(
            "conversion_pct"
        ),
    )


def with_segment_names(profiles: DataFrame) -> DataFrame:
    """Add a ``segment_name`` to each session profile.

    Buying segments are ``high-value`` or ``buying``. The others are ``browsing`` if their mean
    event count is above 1 and at least the mean over all sessions in non-buying segments, otherwise
    ``low-activity``. The baselines are derived from the profiles, so they adapt to each shop.
    """
    is_buying = col("purchase_count") >= BUYING_SEGMENT_THRESHOLD

    def weighted_mean(feature: str, condition: Column) -> Column:
        mean_expr = F.sum(col(feature) * col("sessions")) / F.sum("sessions")
        return profiles.filter(condition).agg(mean_expr).scalar()

    is_high_value = col("purchase_amount") > HIGH_VALUE_FACTOR * weighted_mean(
        "purchase_amount", is_buying
    )
    is_active = (col("event_count") > 1) & (
        col("event_count") >= weighted_mean("event_count", ~is_buying)
    )
    name = (
        when(is_buying & is_high_value, "high-value")
        .when(is_buying, "buying")
        .when(is_active, "browsing")
        .otherwise("low-activity")
    )
    return profiles.select(
        "cluster_id", name.alias("segment_name"), *profiles.columns[1:]
    )


def summarize_sessions_and_users(events: DataFrame, model: SegmentModel) -> DataFrame:
    """Aggregate clean ``events`` to a row per session with its cluster, plus one per session user."""
    labelled_df = model.assign(session_features(events))
    amount = money_sum(purchase_price()).alias("purchase_amount")
    return labelled_df.select(
        "user_session", "cluster_id", "purchase_amount"
    ).unionByName(
        events.groupBy("user_session", "user_id").agg(amount), allowMissingColumns=True
    )


def top_spending_audience(summary: DataFrame) -> DataFrame:
    """Return per-user sessions and spend within the cluster with the highest mean purchase amount.

    ``summary`` is the materialized result of ``summarize_sessions_and_users``.
    """
    sessions_df = summary.dropna(subset="cluster_id")
    session_users_df = summary.dropna(subset="user_id")
    amount = money_sum(col("purchase_amount"))
    clusters_df = sessions_df.groupBy("cluster_id").agg(
        (amount / count("*")).alias("mean")
    )
    [top_cluster_id] = clusters_df.agg(
        min_by("cluster_id", struct(-col("mean"), "cluster_id"))
    ).first()
    cluster_sessions_df = sessions_df.filter(
        col("cluster_id") == lit(top_cluster_id)
    ).select("user_session")
    by_user = join_lookup(
        session_users_df, cluster_sessions_df, ["user_session"], "semi"
    ).groupBy("user_id")
    return by_user.agg(
        lit(top_cluster_id).cast("long").alias("cluster_id"),
        count("*").alias("sessions"),
        amount.alias("purchase_amount"),
    )


def summarize_category_activity(events: DataFrame, model: SegmentModel) -> DataFrame:
    """Aggregate clean ``events`` by session and category, and add each session's cluster.

    Events are aggregated before the join, so each session contributes at most one row per category
    to the join.
    """
    clusters_df = model.assign(session_features(events)).select(
        "user_session", "cluster_id"
    )
    activity_df = behavior.roll_up(
        behavior.with_activity_metrics(events), "user_session", "category_code"
    )
    return activity_df.join(clusters_df.hint("merge"), "user_session")


def top_categories(activity_df: DataFrame, n: int) -> DataFrame:
    """Return each cluster's ``n`` most viewed categories from ``summarize_category_activity``."""
    # Materialize so the ranking filter is not pushed down into one side of the join, which would
    # stop the two sides from reusing the same scan and shuffle.
    totals_df = materialize(
        behavior.roll_up(activity_df, "cluster_id", "category_code")
    )
    return behavior.top_categories_by_views(totals_df, "cluster_id", n)
