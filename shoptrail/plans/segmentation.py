"""Segmentation training jobs: feature scaling, K-Means, selection of K and PCA."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, map_from_arrays

from shoptrail.operators import kmeans, profiling, segments
from shoptrail.operators.orders import CUSTOMER_FEATURES
from shoptrail.operators.pca import Components
from shoptrail.operators.points import WeightedPoints
from shoptrail.operators.scaling import Scaler
from shoptrail.operators.segments import InvalidModelError, SegmentModel
from shoptrail.operators.sessions import CLUSTERING_FEATURES
from shoptrail.operators.sweep import MAX_K, MIN_K, Sweep, fit_model
from shoptrail.plans.common import (
    FITTED_MODEL,
    FITTED_PROFILES,
    SESSION_FEATURES,
    SESSION_SEGMENTS,
    ensure_session_features,
    load_session_features,
    load_segment_model,
)
from shoptrail.plans.orders import load_customer_features
from shoptrail.session import materialize, create_small_dataframe
from shoptrail.sources.outputs import OutputFolder, store_result

__all__ = [
    "describe_session_features",
    "approx_feature_quartiles",
    "standardize_sessions",
    "scaler_check",
    "segment_sessions",
    "project_fitted_segments",
    "segment_customers",
    "k_sweep",
    "kmeans_session_model",
    "refine_segment_centres",
    "pca_components",
    "pca_projection",
    "segment_map",
]

FITTED_PLACES = "session_segment_places"
FITTED_COMPONENTS = "session_components"


def _load_clustering_features(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Load the session clustering features, materialized because they are read several times."""
    return materialize(
        load_session_features(spark, data_dir).select(*keys, *CLUSTERING_FEATURES)
    )


def describe_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles of the seven clustering features."""
    return profiling.describe(
        _load_clustering_features(spark, data_dir), CLUSTERING_FEATURES, "sessions"
    )


def approx_feature_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the clustering features' quartiles in one pass, with at most 0.05% rank error."""
    sessions = load_session_features(spark, data_dir)
    return profiling.approximate_quartiles(sessions, CLUSTERING_FEATURES, "sessions")


def standardize_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the standardised session features and the scaler's means and scales."""
    sessions = _load_clustering_features(spark, data_dir, ["user_session"])
    scaler = Scaler.fit(sessions, CLUSTERING_FEATURES)
    with OutputFolder(spark, output_dir).run("standardize_sessions") as run:
        run.write_all(
            {
                "standardized_sessions": scaler.transform(sessions),
                "session_scaler": scaler.to_frame(spark),
            }
        )
    return run.read("standardized_sessions")


def scaler_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted scaler parameters with the mean and stddev of the scaled features."""
    sessions = _load_clustering_features(spark, data_dir)
    return Scaler.fit(sessions, CLUSTERING_FEATURES).check(sessions)


def _select_cluster_assignments(
    labelled: DataFrame, key: str, model: SegmentModel, *extra_cols: str
) -> DataFrame:
    k = lit(len(model.cluster_ids)).alias("k")
    return labelled.select(key, k, col("cluster_id").cast("int"), *extra_cols)


def segment_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_k: int = MIN_K,
    max_k: int = MAX_K,
) -> DataFrame:
    """Cluster sessions using the K with the best silhouette score, and write the model and results.

    Reads the session features from the output folder, building them first if they are missing.
    The model, sweep results, labels, profiles and PCA projection are committed atomically.
    Returns the cluster assignments.
    """
    folder = OutputFolder(spark, output_dir)
    ensure_session_features(folder, data_dir)
    sessions = folder.read(SESSION_FEATURES)
    sweep = Sweep.run(sessions, CLUSTERING_FEATURES, min_k, max_k)
    labelled = sweep.model.assign(sessions)
    components = Components.fit(sessions, sweep.scaler)
    profiles = segments.build_cluster_profiles(labelled, CLUSTERING_FEATURES)
    projected = components.project(labelled)
    with folder.run("segment_sessions") as run:
        run.write_all(
            {
                "session_k_sweep": sweep.to_frame(spark),
                FITTED_MODEL: sweep.model.to_frame(spark),
                SESSION_SEGMENTS: _select_cluster_assignments(
                    labelled, "user_session", sweep.model
                ),
                FITTED_PROFILES: profiles,
                "session_segment_funnel": segments.funnel(labelled),
                FITTED_PLACES: _select_cluster_assignments(
                    projected, "user_session", sweep.model, "pc1", "pc2"
                ),
                FITTED_COMPONENTS: components.to_frame(spark),
            }
        )
        run.export_csv(f"{FITTED_PROFILES}_csv", profiles.orderBy("cluster_id"))
        run.report(k=len(sweep.model.cluster_ids))
    return run.read(SESSION_SEGMENTS)


def project_fitted_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each session's fitted segment and PCA coordinates, with explained variance ratios.

    Fits the segments first unless the output folder already has them for this input.
    """
    folder = OutputFolder(spark, output_dir)
    ensure_session_features(folder, data_dir)
    if not folder.has_run_since("segment_sessions", SESSION_FEATURES):
        segment_sessions(spark, data_dir, folder.path)
        folder = OutputFolder(spark, folder.path)
    ratios = dict(
        folder.read(FITTED_COMPONENTS).select("component", "explained_ratio").collect()
    )
    ratio_cols = {
        f"pc{component}_ratio": lit(ratio)
        for component, ratio in sorted(ratios.items())
    }
    return folder.read(FITTED_PLACES).withColumns(ratio_cols)


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_k: int = MIN_K,
    max_k: int = MAX_K,
) -> DataFrame:
    """Cluster customers by their order features, and write the model, labels and profiles."""
    customers = load_customer_features(spark, data_dir)
    sweep = Sweep.run(customers, CUSTOMER_FEATURES, min_k, max_k)
    labelled = sweep.model.assign(customers)
    profiles = segments.build_cluster_profiles(labelled, CUSTOMER_FEATURES, "customers")
    with OutputFolder(spark, output_dir).run("segment_customers") as run:
        run.write_all(
            {
                "customer_k_sweep": sweep.to_frame(spark),
                "customer_segment_model": sweep.model.to_frame(spark),
                "customer_segments": _select_cluster_assignments(
                    labelled, "customer_id", sweep.model
                ),
                "customer_segment_profiles": profiles,
            }
        )
        run.report(k=len(sweep.model.cluster_ids))
    return run.read("customer_segments")


def k_sweep(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_k: int = MIN_K,
    max_k: int = MAX_K,
) -> DataFrame:
    """Write the centres, inertia and silhouette score for each candidate K, and flag the best."""
    sweep = Sweep.run(
        _load_clustering_features(spark, data_dir), CLUSTERING_FEATURES, min_k, max_k
    )
    return store_result("k_sweep", "k_sweep", sweep.to_frame(spark), output_dir)


def kmeans_session_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 10,
) -> DataFrame:
    """Fit and save a session model with a fixed K, and return the reloaded model's cluster stats.

    The run is committed only if the reloaded and fitted models label every session identically.
    """
    sessions = _load_clustering_features(spark, data_dir)
    fitted = fit_model(sessions, CLUSTERING_FEATURES, clusters)
    with OutputFolder(spark, output_dir).run("kmeans_session_model") as run:
        run.write("kmeans_session_model", fitted.to_frame(spark))
        loaded = SegmentModel.from_frame(
            run.read("kmeans_session_model"), CLUSTERING_FEATURES
        )
        assignments = loaded.assign(
            fitted.assign(sessions).withColumnRenamed("cluster_id", "fitted_id")
        )
        cluster_stats = assignments.groupBy("cluster_id").agg(
            count("*").alias("sessions"),
            F.sum(col("distance") ** 2).alias("inertia"),
            count_if(col("cluster_id") != col("fitted_id")).alias("relabelled"),
        )
        cluster_stats = sorted(cluster_stats.collect())
        if any(cluster.relabelled for cluster in cluster_stats):
            raise InvalidModelError(
                "the stored model labels sessions differently from the fitted one"
            )
    rows = [
        (
            row.cluster_id,
            loaded.centres[row.cluster_id].tolist(),
            row.sessions,
            row.inertia,
        )
        for row in cluster_stats
    ]
    return create_small_dataframe(
        spark,
        rows,
        "cluster_id int, centre array<double>, sessions bigint, inertia double",
    )


def refine_segment_centres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    iterations: int = 20,
) -> DataFrame:
    """Refine the stored model's centres on current sessions, keeping its scaler and cluster ids.

    Saves the refined model and returns its centre coordinates with each cluster's size.
    """
    model = load_segment_model(spark, data_dir)
    points = WeightedPoints(load_session_features(spark, data_dir), model.scaler)
    clustering = kmeans.refine_centres(points, model.centres, iterations)
    refined = replace(model, centres=clustering.means).to_frame(spark)
    stored = store_result(
        "refine_segment_centres", "refined_segment_model", refined, output_dir
    )
    sizes = map_from_arrays(
        lit(list(model.cluster_ids)), lit(clustering.sizes.tolist())
    )
    session_count = sizes.cast("map<bigint, bigint>")[col("cluster_id")]
    return stored.select(
        "cluster_id", "feature", "centre", session_count.alias("sessions")
    )


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions' first two principal components and their explained variance ratios."""
    sessions = _load_clustering_features(spark, data_dir)
    return Components.fit(sessions, Scaler.fit(sessions, CLUSTERING_FEATURES)).to_frame(
        spark
    )


def _project_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = _load_clustering_features(spark, data_dir, ["user_session"])
    return Components.fit(sessions, Scaler.fit(sessions, CLUSTERING_FEATURES)).project(
        sessions
    )


def pca_projection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each session's projection onto the first two principal components."""
    projected = _project_sessions(spark, data_dir).select("user_session", "pc1", "pc2")
    return store_result("pca_projection", "pca_projection", projected, output_dir)


def segment_map(
    spark: SparkSession, data_dir: str, cell_size: float = 0.25
) -> DataFrame:
    """Count sessions per segment and PCA grid cell, for a binned scatter plot at any data volume.

    Each cell is identified by its midpoint.
    """
    labelled = load_segment_model(spark, data_dir).assign(
        _project_sessions(spark, data_dir)
    )
    axes = ("pc1", "pc2")
    midpoints = {
        axis: (floor(col(axis) / cell_size) + 0.5) * cell_size for axis in axes
    }
    cells = labelled.withColumns(midpoints).groupBy("cluster_id", *midpoints)
    return cells.agg(count("*").alias("sessions"))
