"""Streaming jobs for event preparation, the funnel, category rankings and session scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when, xxhash64

from shoptrail.functions.times import utc_hour_start
from shoptrail.operators import behavior, events
from shoptrail.operators.sessions import (
    SESSION_FACETS,
    features_from_metrics,
    with_event_metrics,
)
from shoptrail.plans.common import PREPARED_EVENTS, load_segment_model
from shoptrail.session import materialize
from shoptrail.sources.outputs import Run
from shoptrail.sources.schemas import EVENT_COLUMNS
from shoptrail.streaming.distinct import deduplicate_stream
from shoptrail.streaming.runner import TriggerConfig, StreamJob

__all__ = [
    "stream_prepare_events",
    "stream_hourly_funnel",
    "stream_top_categories",
    "stream_session_features",
    "stream_segment_scoring",
]

DAILY_TOP_CATEGORIES = 5


def _clean_events(raw_df: DataFrame) -> DataFrame:
    valid_df = events.get_valid_events(raw_df).select(*EVENT_COLUMNS)
    return events.with_time_columns(
        deduplicate_stream(_normalize_negative_zero(valid_df))
    )


def _normalize_negative_zero(df: DataFrame) -> DataFrame:
    """Normalize a price of -0.0 to 0.0, because state store keys are compared as bytes."""
    return df.withColumn("price", col("price") + 0.0)


def stream_prepare_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Clean, deduplicate and enrich delivered events, and append them to a date-partitioned table.

    Rows that fail validation go to a quarantine table.
    """
    job = StreamJob("stream_prepare_events", spark, output_dir, pace)
    # Tag rejected rows with their delivery date and source position so deduplication keeps them all.
    source_row_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    lineage_columns = {"delivery_date": col("delivery_date"), "origin": source_row_hash}
    tagged_df = job.read(data_dir, "event_deliveries").withColumns(
        {
            name: when(~events.is_valid(), column)
            for name, column in lineage_columns.items()
        }
    )

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        events_df = materialize(batch_df.drop("origin"))
        run.append(
            PREPARED_EVENTS, events.prepare_events_for_write(events_df), "event_date"
        )
        run.append("quarantined_events", events.get_rejected_events(events_df))

    job.apply(deduplicate_stream(_normalize_negative_zero(tagged_df)), write_batch)
    return job.current(PREPARED_EVENTS, _clean_events(tagged_df).schema).drop(
        "event_date"
    )


def stream_hourly_funnel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert funnel counts, revenue and conversion rate for each UTC hour."""
    job = StreamJob("stream_hourly_funnel", spark, output_dir, pace)
    activity_df = behavior.with_activity_metrics(
        _clean_events(job.read(data_dir, "shop_events"))
    )
    hourly_df = behavior.roll_up(
        activity_df, utc_hour_start(col("event_time")).alias("hour_start")
    )
    return job.upsert(
        "hourly_funnel",
        hourly_df.select("*", behavior.conversion_rate()),
        ["hour_start"],
    )


def stream_top_categories(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each day's five most viewed categories, with their purchases and revenue."""
    job = StreamJob("stream_top_categories", spark, output_dir, pace)
    raw_df = job.read(data_dir, "shop_events")
    event_filter = events.has_category() & (
        events.is_event_type(events.VIEW) | events.is_event_type(events.PURCHASE)
    )
    key_columns = ["event_date", "category_code"]
    totals_df = behavior.roll_up(
        behavior.with_activity_metrics(_clean_events(raw_df.filter(event_filter))),
        *key_columns
    )
    totals_df = totals_df.select(*key_columns, "views", "purchases", "revenue")

    def get_top_categories(candidates_df: DataFrame) -> DataFrame:
        return behavior.top_categories_by_views(
            candidates_df, "event_date", DAILY_TOP_CATEGORIES
        )

    def read_current_ranking() -> DataFrame:
        return job.current("top_categories", get_top_categories(totals_df).schema)

    def write_batch(run: Run, batch_df: DataFrame) -> None:
        run.upsert("category_totals", batch_df, key_columns)
        changed_df = run.read("category_totals")
        # View counts never decrease, so only a day's previous top rows and changed rows need ranking.
        unchanged_df = (
            read_current_ranking()
            .join(changed_df, "event_date", "semi")
            .join(changed_df, key_columns, "anti")
        )
        candidates_df = changed_df.unionByName(unchanged_df.drop("position"))
        run.upsert("top_categories", get_top_categories(candidates_df), ["event_date"])

    job.apply(totals_df, write_batch)
    return read_current_ranking()


def _aggregate_session_features(raw_df: DataFrame) -> DataFrame:
    """Compute session features as a streaming aggregation with fixed-size state per session.

    Streaming does not support exact distinct counts, and a set per session could grow without
    bound. Instead, each event also emits one row for its product and one for its category.
    Deduplication keeps the first occurrence of each, so the aggregation only has to count them.
    """
    facet_keys = (["user_session", name] for name in SESSION_FACETS)
    valid_df = events.get_valid_events(raw_df).select(*EVENT_COLUMNS)
    deduplicated_df = deduplicate_stream(
        _normalize_negative_zero(valid_df), *facet_keys
    )
    distinct_facet_columns = {
        name: when(isnull("event_type"), col(name)) for name in SESSION_FACETS
    }
    return features_from_metrics(
        with_event_metrics(deduplicated_df).withColumns(distinct_facet_columns)
    )


def stream_session_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the features of each delivered session. Events may arrive out of order."""
    job = StreamJob("stream_session_features", spark, output_dir, pace)
    features_df = _aggregate_session_features(job.read(data_dir, "event_deliveries"))
    return job.upsert("session_features", features_df, ["user_session"])


def stream_segment_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    model_path: str | None = None,
) -> DataFrame:
    """Score each delivered session's latest features with the saved model and upsert its segment."""
    job = StreamJob("stream_segment_scoring", spark, output_dir, pace)
    features_df = _aggregate_session_features(job.read(data_dir, "event_deliveries"))
    scored_df = load_segment_model(spark, data_dir, model_path).assign(features_df)
    segments_df = scored_df.select(
        "user_session", "event_count", "cluster_id", "distance"
    )
    return job.upsert("session_segments", segments_df, ["user_session"])
