"""Input loaders and intermediate table names shared across jobs.

Each input is derived from the raw events in ``data_dir``. If ``data_dir`` is an output folder, the
tables written by upstream jobs are reused to avoid repeating the cleaning or mining.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import baskets, behavior, events, itemsets, rules, sessions
from shoptrail.operators.segments import SegmentModel
from shoptrail.operators.skew import Transform, summarize_by
from shoptrail.sources.outputs import OutputFolder
from shoptrail.sources.schemas import EVENT_COLUMNS, SEGMENT_MODEL_SCHEMA
from shoptrail.sources.tables import validate_schema, has_table, read_table

INGESTED_EVENTS = "ingested_events"
PREPARED_EVENTS = "prepared_events"
QUARANTINED_DELIVERIES = "quarantined_deliveries"
PURCHASE_RECORDS = "purchase_records"
SESSION_FEATURES = "session_features"
ACTIVITY_CUBE = "activity_cube"
DATA_SCALE = "data_scale"
SESSION_SEGMENTS = "session_segments"
FITTED_MODEL = "session_segment_model"
FITTED_PROFILES = "session_segment_profiles"
STORED_MODEL_PROFILES = "segment_profiles"
SESSION_BASKETS = "session_baskets"
FREQUENT_ITEMSETS = "frequent_itemsets"
ASSOCIATION_RULES = "association_rules"


def _find_output_folder(
    spark: SparkSession, data_dir: str, table: str
) -> OutputFolder | None:
    """Open ``data_dir`` as an output folder if it contains ``table`` and is not an input folder."""
    if has_table(spark, data_dir, "shop_events"):
        return None
    folder = OutputFolder(spark, data_dir)
    return folder if folder.has(table) else None


def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw shop events from the event log or from ingested CSV exports."""
    if folder := _find_output_folder(spark, data_dir, INGESTED_EVENTS):
        return folder.read(INGESTED_EVENTS).select(*EVENT_COLUMNS)
    return read_table(spark, data_dir, "shop_events")


def load_enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned shop events with their calendar columns."""
    if folder := _find_output_folder(spark, data_dir, PREPARED_EVENTS):
        return folder.read(PREPARED_EVENTS)
    return events.with_time_columns(
        events.clean_events(load_raw_events(spark, data_dir))
    )


def load_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid events for duplicate-insensitive queries, skipping the deduplication shuffle."""
    if folder := _find_output_folder(spark, data_dir, PREPARED_EVENTS):
        return folder.read(PREPARED_EVENTS)
    return events.get_valid_events(load_raw_events(spark, data_dir))


def load_shop_activity(
    spark: SparkSession, data_dir: str, *dimensions: str
) -> DataFrame:
    """Load count and revenue metrics per cleaned event, with at least the given ``dimensions``."""
    if folder := _find_output_folder(spark, data_dir, PREPARED_EVENTS):
        return behavior.with_activity_metrics(folder.read(PREPARED_EVENTS))
    return behavior.clean_activity(load_raw_events(spark, data_dir), *dimensions)


def summarize_events(
    spark: SparkSession, data_dir: str, key: str, summarize: Transform
) -> DataFrame:
    """Aggregate the cleaned shop events by ``key``, such as the session or the user."""
    if folder := _find_output_folder(spark, data_dir, PREPARED_EVENTS):
        return summarize_by(folder.read(PREPARED_EVENTS), key, summarize)
    return events.summarize_clean_events(
        load_raw_events(spark, data_dir), key, summarize
    )


def load_session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session features, computing them if the stored table is missing or stale."""
    folder = _find_output_folder(spark, data_dir, SESSION_FEATURES)
    if folder and not _is_stale(folder, SESSION_FEATURES):
        return folder.read(SESSION_FEATURES).drop("outcome", "times")
    return summarize_events(spark, data_dir, "user_session", sessions.session_features)


def load_session_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the session baskets. Uses raw events, as events without a brand still show interest."""
    if folder := _find_output_folder(spark, data_dir, SESSION_BASKETS):
        return folder.read(SESSION_BASKETS)
    return baskets.session_baskets(load_raw_events(spark, data_dir))


def load_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored frequent itemsets, or mine them from the session baskets."""
    if folder := _find_output_folder(spark, data_dir, FREQUENT_ITEMSETS):
        return folder.read(FREQUENT_ITEMSETS)
    return itemsets.frequent_itemsets(load_session_baskets(spark, data_dir))


def load_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored association rules, or derive them from the frequent itemsets."""
    if folder := _find_output_folder(spark, data_dir, ASSOCIATION_RULES):
        return folder.read(ASSOCIATION_RULES)
    return rules.association_rules(load_frequent_itemsets(spark, data_dir))


def load_segment_model(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> SegmentModel:
    """Load the session segmentation model from ``path`` if given, otherwise from ``data_dir``."""
    if path is not None:
        model_df = validate_schema(spark.read.parquet(path), SEGMENT_MODEL_SCHEMA, path)
    elif folder := _find_output_folder(spark, data_dir, FITTED_MODEL):
        model_df = folder.read(FITTED_MODEL)
    else:
        model_df = read_table(spark, data_dir, "segment_model")
    return SegmentModel.from_frame(model_df, sessions.CLUSTERING_FEATURES)


def is_derived_from(folder: OutputFolder, table: str, data_dir: str) -> bool:
    """Return whether ``table`` exists and was derived from ``data_dir``.

    If ``data_dir`` is the output folder itself, any table written after the last ingestion counts.
    """
    runs = folder.runs_of(table)
    if runs and data_dir == folder.path:
        return all(
            ingest_run.number < runs[0].number
            for ingest_run in folder.runs_of(INGESTED_EVENTS)
        )
    return bool(runs) and runs[0].label == data_dir


def _is_stale(folder: OutputFolder, table: str) -> bool:
    """Return whether a derived table is missing or out of date relative to the prepared events.

    Runs that read stored events are labelled with the number of the last event run they consumed.
    Runs that read raw events are labelled with the input directory.
    """
    event_runs = folder.runs_of(PREPARED_EVENTS)
    table_runs = folder.runs_of(table)
    if not event_runs or not table_runs:
        return bool(event_runs)
    event_run = event_runs[-1]
    table_run = table_runs[-1]
    return table_run.number < event_run.number or table_run.label not in (
        str(event_run.number),
        event_run.label,
    )


def refresh_derived_tables(folder: OutputFolder, *tables: str) -> None:
    """Rebuild stale purchase records or session features from the prepared events."""
    build_features = partial(
        summarize_by, key="user_session", summarize=sessions.session_features
    )
    builders = {
        PURCHASE_RECORDS: events.purchase_records,
        SESSION_FEATURES: build_features,
    }
    if stale_tables := [table for table in tables if _is_stale(folder, table)]:
        prepared_df = folder.read(PREPARED_EVENTS)
        latest_run = folder.runs_of(PREPARED_EVENTS)[-1]
        with folder.run("refresh_derived_tables", str(latest_run.number)) as run:
            run.write_all(
                {table: builders[table](prepared_df) for table in stale_tables}
            )


def ensure_prepared_events(folder: OutputFolder, data_dir: str) -> None:
    """Write the prepared events for ``data_dir`` to ``folder``, unless they already exist."""
    if not is_derived_from(folder, PREPARED_EVENTS, data_dir):
        raw_df = load_raw_events(folder.spark, data_dir)
        with folder.run("store_events", data_dir) as run:
            run.write(
                PREPARED_EVENTS, events.prepare_events_for_write(raw_df), "event_date"
            )


def ensure_session_features(folder: OutputFolder, data_dir: str) -> None:
    """Ensure the stored session features cover ``data_dir`` and any merged event deliveries."""
    if is_derived_from(folder, PREPARED_EVENTS, data_dir):
        refresh_derived_tables(folder, SESSION_FEATURES)
    elif not is_derived_from(folder, SESSION_FEATURES, data_dir):
        with folder.run("session_features", data_dir) as run:
            run.write(SESSION_FEATURES, load_session_features(folder.spark, data_dir))


def load_session_categories(folder: OutputFolder, data_dir: str) -> DataFrame:
    """Load the session and category columns from all raw events and any merged deliveries."""
    source_dfs = [load_raw_events(folder.spark, data_dir)]
    merge_runs = folder.runs_of(PREPARED_EVENTS)[1:]
    if merge_runs and is_derived_from(folder, PREPARED_EVENTS, data_dir):
        source_dfs += folder.read_runs(PREPARED_EVENTS, merge_runs), folder.read(
            QUARANTINED_DELIVERIES
        )
    return reduce(
        DataFrame.union,
        (df.select("user_session", "category_code") for df in source_dfs),
    )
