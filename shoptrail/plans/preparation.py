"""Jobs that ingest, clean and profile raw events and build the base tables for analysis."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnull

from shoptrail.operators import events, profiling, sessions
from shoptrail.operators.csv_lines import parse_lines, find_mismatched_headers
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.skew import summarize_by
from shoptrail.plans.common import (
    INGESTED_EVENTS,
    PREPARED_EVENTS,
    PURCHASE_RECORDS,
    SESSION_FEATURES,
    load_enriched_events,
    load_raw_events,
    summarize_events,
)
from shoptrail.session import run_concurrently, materialize
from shoptrail.sources.outputs import OutputFolder, store_result
from shoptrail.sources.schemas import EVENT_SCHEMA, EVENT_COLUMNS
from shoptrail.sources.tables import get_export_sizes, read_exports, read_table

__all__ = [
    "ingest_event_csv",
    "prepare_events",
    "purchase_records",
    "session_features",
    "user_features",
    "column_profile",
    "cleaning_audit",
    "strided_event_sample",
]

logger = logging.getLogger(__name__)

INGESTED_FILES = "ingested_files"
QUARANTINED_LINES = "quarantined_csv_lines"
QUARANTINED_EVENTS = "quarantined_events"


def ingest_event_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest CSV exports as raw events and quarantine malformed lines.

    Fully ingested files are skipped; if a file has grown, only its new lines are loaded.
    Downstream jobs can read the events by using the output folder as their input.
    Returns every line processed so far, with its parsed values or rejection reason.
    """
    folder = OutputFolder(spark, output_dir)

    def read_processed_lines() -> DataFrame:
        quarantined = folder.read(QUARANTINED_LINES)
        return folder.read(INGESTED_EVENTS).unionByName(
            quarantined, allowMissingColumns=True
        )

    pending_files = get_export_sizes(spark, data_dir)
    line_keys = ["file_name", "line_no"]
    ingested_files = (
        folder.read(INGESTED_FILES)
        if folder.has(INGESTED_FILES)
        else pending_files.limit(0)
    )
    pending_files = materialize(
        pending_files.join(ingested_files, pending_files.columns, "anti")
    )
    lines = read_exports(spark, data_dir, pending_files)
    mismatch_count = find_mismatched_headers(lines, EVENT_SCHEMA).count()
    if mismatch_count:
        logger.warning(
            "%d files have another header; fields are read by position", mismatch_count
        )
    appended_files = pending_files.join(ingested_files, "file_name", "semi")
    if not appended_files.isEmpty():
        processed_keys = join_lookup(
            read_processed_lines().select(line_keys),
            appended_files,
            ["file_name"],
            "semi",
        )
        lines = lines.join(processed_keys, line_keys, "anti")

    parsed = parse_lines(lines, EVENT_SCHEMA)
    is_valid = isnull("reason")
    valid_lines = parsed.filter(is_valid).drop("line_text", "reason")
    rejected_lines = parsed.filter(~is_valid).drop(*EVENT_COLUMNS)
    with folder.run("ingest_event_csv") as run:
        run_concurrently(
            spark,
            partial(run.append, INGESTED_EVENTS, valid_lines),
            partial(run.append, QUARANTINED_LINES, rejected_lines),
            partial(run.append, INGESTED_FILES, pending_files),
        )
        run.report_rows(loaded_lines=INGESTED_EVENTS, refused_lines=QUARANTINED_LINES)
    return read_processed_lines().select(
        "file_name", "line_no", is_valid.alias("accepted"), "reason", *EVENT_COLUMNS
    )


def prepare_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw events, add calendar columns, and write events, purchases and session features.

    Drops incomplete rows, quarantines rows with unparseable timestamps and removes duplicates.
    Events are partitioned by date. Returns the events as read back from storage.
    """
    raw = load_raw_events(spark, data_dir)
    # Collect the run metrics in the same scan that finds invalid timestamps.
    observation = Observation()
    observed = raw.observe(
        observation, count("*").alias("raw_rows"), *profiling.missing_counts(raw)
    )
    invalid_time_events = observed.filter(
        events.is_complete() & ~events.has_valid_time()
    )

    with OutputFolder(spark, output_dir).run("prepare_events", data_dir) as run:
        run_concurrently(
            spark,
            partial(
                run.write,
                PREPARED_EVENTS,
                events.prepare_events_for_write(raw),
                "event_date",
            ),
            partial(run.write, QUARANTINED_EVENTS, invalid_time_events),
        )
        prepared = run.read(PREPARED_EVENTS)
        purchases = events.purchase_records(prepared)
        features = summarize_by(prepared, "user_session", sessions.session_features)
        run.write_all({PURCHASE_RECORDS: purchases, SESSION_FEATURES: features})
        counts = observation.get
        run.report(raw_rows=counts.pop("raw_rows"), missing_values=counts)
        run.report_rows(unreadable_times=QUARANTINED_EVENTS, clean_rows=PREPARED_EVENTS)
    return prepared.drop("event_date")


def purchase_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all purchases as CSV, ordered by session, and return them as read from the files."""
    purchases = events.purchase_records(load_enriched_events(spark, data_dir))
    with OutputFolder(spark, output_dir).run("purchase_records") as run:
        return run.export_csv("purchase_records_csv", purchases)


def session_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-session event and distinct counts, duration, spend and cart-to-purchase flag."""
    features = summarize_events(
        spark, data_dir, "user_session", sessions.session_features
    )
    return store_result(
        "session_features", SESSION_FEATURES, features, output_dir, data_dir
    )


def user_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write per-user features aggregated across all sessions, for targeted marketing."""
    features = summarize_events(spark, data_dir, "user_id", sessions.user_features)
    return store_result("user_features", "user_features", features, output_dir)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shape of the raw event and order tables, with each column's type and missing values."""
    events_profile, orders_profile = (
        profiling.column_profile(read_table(spark, data_dir, name), name)
        for name in ("shop_events", "shop_orders")
    )
    return events_profile.union(orders_profile)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each step of event cleaning and basket building."""
    return profiling.cleaning_audit(load_raw_events(spark, data_dir))


def strided_event_sample(
    spark: SparkSession, data_dir: str, step: int = 5000, stop: int = 30000
) -> DataFrame:
    """Sample evenly spaced clean events from the start of the log for manual inspection."""
    return events.strided_sample(load_raw_events(spark, data_dir), step, stop)
