"""Jobs that apply the stored segmentation model: scoring, profiles, audiences and evaluation."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import events, kmeans, segments, sessions, silhouette
from shoptrail.operators.joins import prefilter_by_keys
from shoptrail.operators.points import WeightedPoints
from shoptrail.operators.sessions import CLUSTERING_FEATURES
from shoptrail.plans.common import (
    STORED_MODEL_PROFILES,
    load_raw_events,
    load_session_features,
    load_segment_model,
    summarize_events,
)
from shoptrail.session import materialize, create_small_dataframe
from shoptrail.sources.outputs import OutputFolder, store_result
from shoptrail.sources.tables import read_table

__all__ = [
    "score_new_sessions",
    "segment_profiles",
    "segment_feature_means",
    "name_segments",
    "segment_funnel",
    "target_segment_users",
    "segment_top_categories",
    "silhouette_squared",
    "silhouette_euclidean",
]


def _load_labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_segment_model(spark, data_dir).assign(
        load_session_features(spark, data_dir)
    )


def _build_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.build_cluster_profiles(
        _load_labelled_sessions(spark, data_dir), CLUSTERING_FEATURES
    )


def score_new_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Write segment assignments for sessions in ``event_deliveries`` but not in the main event log.

    ``model_path`` overrides the input folder's model with one saved by a training job.
    Raises ``InvalidModelError`` if the model references a feature that sessions do not have.
    """
    model = load_segment_model(spark, data_dir, model_path)
    incoming_events = read_table(spark, data_dir, "event_deliveries")
    features = materialize(
        events.summarize_clean_events(
            incoming_events, "user_session", sessions.session_features
        )
    )
    existing_events = prefilter_by_keys(
        load_raw_events(spark, data_dir), features, ["user_session"]
    )
    new_sessions = features.join(
        existing_events.select("user_session").distinct(), "user_session", "anti"
    )
    scored = model.assign(new_sessions).select("user_session", "cluster_id", "distance")
    return store_result("score_new_sessions", "scored_sessions", scored, output_dir)


def segment_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each segment's size, share and feature means as a table, as CSV and in long format."""
    profiles = _build_segment_profiles(spark, data_dir)
    feature_means = segments.unpivot_profiles(profiles, CLUSTERING_FEATURES)
    with OutputFolder(spark, output_dir).run("segment_profiles", data_dir) as run:
        run.write_all(
            {STORED_MODEL_PROFILES: profiles, "segment_feature_means": feature_means}
        )
        run.export_csv("segment_profiles_csv", profiles.orderBy("cluster_id"))
    return run.read(STORED_MODEL_PROFILES)


def segment_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per segment and feature with its mean, for radar and comparison charts."""
    return segments.unpivot_profiles(
        _build_segment_profiles(spark, data_dir), CLUSTERING_FEATURES
    )


def name_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each segment's profile, named low-activity, browsing, buying or high-value for campaigns."""
    return segments.with_segment_names(_build_segment_profiles(spark, data_dir))


def segment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's event count, purchase count, revenue and purchases per 100 events."""
    return segments.funnel(_load_labelled_sessions(spark, data_dir))


def target_segment_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a marketing audience of the users in the segment with the highest spend per session."""
    summarize = partial(
        segments.summarize_sessions_and_users, model=load_segment_model(spark, data_dir)
    )
    summary = materialize(summarize_events(spark, data_dir, "user_session", summarize))
    audience = segments.top_spending_audience(summary)
    return store_result("target_segment_users", "target_audience", audience, output_dir)


def segment_top_categories(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each segment's most viewed categories, with their purchases and revenue."""
    summarize = partial(
        segments.summarize_category_activity, model=load_segment_model(spark, data_dir)
    )
    category_activity = summarize_events(spark, data_dir, "user_session", summarize)
    return segments.top_categories(category_activity, count)


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the model's exact silhouette over all sessions using squared Euclidean distance."""
    model = load_segment_model(spark, data_dir)
    scaled = model.scaler.transform(
        model.assign(load_session_features(spark, data_dir))
    )
    features = model.scaler.features
    labelled = materialize(scaled.select("cluster_id", *features))
    return silhouette.squared_silhouettes(labelled, features)


def silhouette_euclidean(
    spark: SparkSession, data_dir: str, tolerance: float = silhouette.TOLERANCE
) -> DataFrame:
    """Estimate the mean Euclidean silhouette over all sessions, to within 0.02 by default."""
    model = load_segment_model(spark, data_dir)
    points = WeightedPoints(load_session_features(spark, data_dir), model.scaler)
    [clustering] = kmeans.evaluate(points, [model.centres])
    [score] = silhouette.euclidean_silhouettes(points, [model.centres], tolerance)
    row = points.rows, int(np.count_nonzero(clustering.sizes)), score
    return create_small_dataframe(
        spark, [row], "sessions bigint, clusters int, silhouette double"
    )
