"""Incremental table updates from daily deliveries of new, late-arriving and duplicate events.

Each delivery is merged into the prepared events in its own run, which writes only new events. The
derived tables apply those runs in order. Jobs are therefore restartable and idempotent: they resume
from the first delivery without a completed run and never apply a delivery twice.

The event history is scanned once to backfill the fingerprint tables. These and the derived tables
are hash-bucketed, so subsequent runs shuffle only the deliveries.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from shoptrail.operators import events, increments
from shoptrail.operators.events import FINGERPRINT_COLUMNS
from shoptrail.operators.skew import Transform
from shoptrail.plans.common import (
    PREPARED_EVENTS,
    QUARANTINED_DELIVERIES,
    SESSION_FEATURES,
    ensure_prepared_events,
)
from shoptrail.session import run_concurrently, materialize, create_small_dataframe
from shoptrail.sources.outputs import OutputFolder, Run
from shoptrail.sources.schemas import EVENT_COLUMNS
from shoptrail.sources.tables import read_table

__all__ = ["merge_event_deliveries", "upsert_session_features", "refresh_daily_funnel"]

DAILY_FUNNEL = "daily_funnel"
SEEN_EVENTS = "seen_events"

_DELIVERY_LOG_SCHEMA = (
    "delivery_date date, rows_read bigint, rejected bigint, duplicates bigint, inserted bigint, "
    "stored_rows bigint"
)


def merge_event_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each delivery's new events to the prepared events, oldest delivery first.

    A delivery is reprocessed if it has gained rows since its last merge. Invalid rows are
    quarantined. Returns the log of all merged deliveries with their row counts.
    """
    folder = OutputFolder(spark, output_dir)
    metrics_by_day = defaultdict(list)
    _merge_deliveries(folder, data_dir)
    merge_runs = folder.runs_of(PREPARED_EVENTS)[1:]
    for merge_run in merge_runs:
        metrics_by_day[date.fromisoformat(merge_run.label)].append(merge_run.figures)
    log_rows = []
    stored_count = merge_runs[0].figures["stored_before"] if merge_runs else 0
    for day, run_metrics in sorted(metrics_by_day.items()):
        read = run_metrics[-1]["rows_read"]
        rejected = run_metrics[-1]["rejected"]
        inserted = sum(metrics["inserted"] for metrics in run_metrics)
        stored_count += inserted
        log_rows.append(
            (day, read, rejected, read - rejected - inserted, inserted, stored_count)
        )
    return create_small_dataframe(spark, log_rows, _DELIVERY_LOG_SCHEMA)


def _read_insert_only_table(folder: OutputFolder, table: str) -> DataFrame:
    """Read a keyed table without deduplicating; each key must have been written only once."""
    return folder.read_runs(table, folder.runs_of(table))


def _merge_deliveries(folder: OutputFolder, data_dir: str) -> None:
    """Merge each delivery that has more rows than the run log records for it."""
    ensure_prepared_events(folder, data_dir)
    event_runs = folder.runs_of(PREPARED_EVENTS)
    date_col = col("delivery_date")
    merged_counts = {
        date.fromisoformat(run.label): run.figures["rows_read"]
        for run in event_runs[1:]
    }
    deliveries_df = read_table(folder.spark, data_dir, "event_deliveries")
    row_counts = dict(deliveries_df.groupBy(date_col).count().collect())
    pending_days = sorted(
        day for day, count in row_counts.items() if count > merged_counts.get(day, 0)
    )
    if not pending_days:
        return

    stored_df = folder.read(PREPARED_EVENTS)
    pending_df = deliveries_df.filter(date_col.isin(pending_days))
    if all(run.number < event_runs[-1].number for run in folder.runs_of(SEEN_EVENTS)):
        fingerprints_df = increments.distinct_fingerprints(stored_df, EVENT_COLUMNS)
        with folder.run("index_events") as run:
            run.write_keyed(SEEN_EVENTS, fingerprints_df, FINGERPRINT_COLUMNS)
    new_events_df = materialize(
        increments.find_new_events(
            pending_df, _read_insert_only_table(folder, SEEN_EVENTS)
        )
    )
    rejected_df = events.get_rejected_events(pending_df)
    inserted_counts, rejected_counts, stored_count = run_concurrently(
        folder.spark,
        new_events_df.groupBy(date_col).count().collect,
        rejected_df.groupBy(date_col).count().collect,
        stored_df.count,
    )
    for day in pending_days:
        inserted = dict(inserted_counts).get(day, 0)
        quarantine_df = rejected_df.filter(date_col == day)
        if day in merged_counts:
            quarantine_df = quarantine_df.exceptAll(
                folder.read(QUARANTINED_DELIVERIES).filter(date_col == day)
            )
        with folder.run("merge_event_deliveries", day.isoformat()) as run:
            _store_delivery(run, new_events_df.filter(date_col == day), quarantine_df)
            run.report(
                rows_read=row_counts[day],
                rejected=dict(rejected_counts).get(day, 0),
                inserted=inserted,
                stored_before=stored_count,
            )
        stored_count += inserted


def _store_delivery(run: Run, new_events_df: DataFrame, refused: DataFrame) -> None:
    # Rebalance by date to avoid small files while still splitting skewed partitions.
    output_df = new_events_df.drop("delivery_date", *FINGERPRINT_COLUMNS).hint(
        "rebalance", "event_date"
    )
    # The first delivery after a full rebuild of the prepared events overwrites the quarantine.
    write_quarantine = (
        run.write if len(run.folder.runs_of(PREPARED_EVENTS)) == 1 else run.append
    )
    run_concurrently(
        run.folder.spark,
        partial(run.append, PREPARED_EVENTS, output_df, "event_date"),
        partial(
            run.upsert,
            SEEN_EVENTS,
            new_events_df.select(FINGERPRINT_COLUMNS),
            FINGERPRINT_COLUMNS,
        ),
        partial(write_quarantine, QUARANTINED_DELIVERIES, refused),
    )


class _IncrementalTableJob(NamedTuple):
    """A ``job`` that incrementally updates ``table`` (one row per ``key``) from prepared events.

    It counts distinct values of the ``counted`` columns after applying the ``facts`` transform to
    the events, and stores their fingerprints in the ``seen`` table. Each run's label serves as a
    checkpoint: the number of the last event run it includes.
    """

    job: str
    table: str
    key: str
    starting_rows: Transform
    changes: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    seen: str
    counted: Sequence[str]
    facts: Transform = lambda df: df

    def _start(self, folder: OutputFolder) -> None:
        """Initialize the table unless this job has maintained it since the events were prepared."""
        initial_run = folder.runs_of(PREPARED_EVENTS)[0]
        table_runs = folder.runs_of(self.table)
        if (
            table_runs
            and table_runs[-1].job == self.job
            and int(table_runs[-1].label) >= initial_run.number
        ):
            return
        history_df = folder.read_runs(PREPARED_EVENTS, [initial_run])
        fingerprints_df = increments.distinct_fingerprints(
            self.facts(history_df), self.counted
        )
        with folder.run(self.job, str(initial_run.number)) as run:
            run_concurrently(
                folder.spark,
                partial(
                    run.write_keyed,
                    self.table,
                    self.starting_rows(history_df),
                    [self.key],
                ),
                partial(
                    run.write_keyed, self.seen, fingerprints_df, FINGERPRINT_COLUMNS
                ),
            )

    def catch_up(self, folder: OutputFolder, data_dir: str) -> DataFrame:
        """Merge pending deliveries, apply unprocessed merge runs and return the updated table."""
        _merge_deliveries(folder, data_dir)
        self._start(folder)
        last_applied = int(folder.last_run(self.job).label)
        pending_runs = [
            run for run in folder.runs_of(PREPARED_EVENTS) if run.number > last_applied
        ]
        if not pending_runs:
            return folder.read(self.table)
        date_by_run = create_map(
            *(lit(value) for run in pending_runs for value in (run.number, run.label))
        )
        new_events_df = folder.read_runs(PREPARED_EVENTS, pending_runs)
        new_events_df = new_events_df.withColumn(
            "delivery_date", date_by_run[col("run")].cast("date")
        )
        seen_df = _read_insert_only_table(folder, self.seen)
        new_keys_df = materialize(
            increments.find_new_keys(self.facts(new_events_df), self.counted, seen_df)
        )
        changes_df = materialize(
            self.changes(folder.read(self.table), new_events_df, new_keys_df)
        )
        for merge_run in pending_runs:
            upserts_df = changes_df.filter(col("as_of") == merge_run.number).drop(
                "as_of"
            )
            fingerprints_df = new_keys_df.filter(col("run") == merge_run.number).select(
                FINGERPRINT_COLUMNS
            )
            with folder.run(self.job, str(merge_run.number)) as run:
                run_concurrently(
                    folder.spark,
                    partial(run.upsert, self.table, upserts_df, [self.key]),
                    partial(
                        run.upsert, self.seen, fingerprints_df, FINGERPRINT_COLUMNS
                    ),
                )
        return folder.read(self.table)


def upsert_session_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending deliveries and upsert features for the affected sessions only.

    Returns the full table, where ``outcome`` marks each session as inserted, updated or unchanged.
    """
    incremental_job = _IncrementalTableJob(
        job="upsert_session_features",
        table=SESSION_FEATURES,
        key="user_session",
        starting_rows=increments.build_initial_sessions,
        changes=increments.compute_session_upserts,
        seen="seen_session_facets",
        counted=increments.SESSION_FACET,
        facts=increments.explode_session_facets,
    )
    return incremental_job.catch_up(OutputFolder(spark, output_dir), data_dir).drop(
        "times"
    )


def refresh_daily_funnel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge pending deliveries and upsert funnel metrics for the affected dates only.

    Returns the full table, where ``last_revised`` is the date of the last delivery to change a row.
    """
    incremental_job = _IncrementalTableJob(
        job="refresh_daily_funnel",
        table=DAILY_FUNNEL,
        key="event_date",
        starting_rows=increments.build_initial_daily_funnel,
        changes=increments.compute_daily_upserts,
        seen="seen_daily_users",
        counted=increments.DAILY_USER,
    )
    return incremental_job.catch_up(OutputFolder(spark, output_dir), data_dir)
