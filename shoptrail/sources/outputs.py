"""Versioned storage for the output tables that jobs write and share.

Every execution of a job is a numbered run, and every table is plain Parquet partitioned by run::

    <folder>/<table>/run=7/part-....parquet
    <folder>/_runs/00000007.json         job name, tables written and reported metrics
    <folder>/_runs/00000007.finished     commit marker, written last

Readers see only committed runs, so a run's tables become visible atomically and an interrupted run
exposes no partial results. Files are never overwritten or deleted.
Keyed tables are bucketed by their key, so they can be read and joined without a shuffle.
"""

import json
import logging
import math
import threading
import uuid
from bisect import insort
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, to_json
from pyspark.sql.types import StructType

from shoptrail.session import (
    run_concurrently,
    get_checkpoint_dir,
    get_shuffle_partitions,
)
from shoptrail.sources import files
from shoptrail.sources.buckets import read_buckets, write_buckets

logger = logging.getLogger(__name__)

RUN = "run"

# Once an upserted table spans this many runs, the newer runs are compacted into one.
MAX_UPSERT_RUNS = 32

# Quote every field and preserve whitespace so that any string round-trips unchanged.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Serializes run number allocation across concurrent jobs.
_RUN_ALLOCATION_LOCK = threading.Lock()


class MissingOutputError(LookupError):
    """Raised when no committed run has written a required table."""


@dataclass
class RunRecord:
    """An entry in the run log. ``label`` identifies the input, such as a delivery or a batch."""

    number: int
    job: str
    label: str | None = None
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    figures: dict[str, Any] = field(default_factory=dict)


class OutputFolder:
    """A table store rooted at ``path``, or at a new path under the checkpoint directory."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = str(
            path or f"{get_checkpoint_dir(spark)}/shoptrail-{uuid.uuid4().hex}"
        )
        self._log = f"{self.path}/_runs"
        entries = (name.partition(".") for name in files.list_names(spark, self._log))
        self._finished = [
            int(number) for number, _, state in entries if state == "finished"
        ]
        self._records: dict[int, RunRecord] = {}

    def _log_file(self, number: int, extension: str) -> str:
        return f"{self._log}/{number:08d}.{extension}"

    def _newest_first(self) -> Iterator[RunRecord]:
        """Yield committed runs, newest first. Records load lazily, as streams create many runs."""
        for number in reversed(self._finished):
            if number not in self._records:
                text = files.read_text(self.spark, self._log_file(number, "json"))
                self._records[number] = RunRecord(**json.loads(text))
            yield self._records[number]

    def _claim_number(self, job: str) -> int:
        number = max(self._finished, default=0) + 1
        with _RUN_ALLOCATION_LOCK:
            while files.exists(self.spark, self._log_file(number, "started")):
                number += 1
            files.create_text(self.spark, self._log_file(number, "started"), job)
        return number

    @contextmanager
    def run(self, job: str, label: str | None = None) -> Iterator["Run"]:
        """Start a run and commit its writes when the block exits without an error."""
        number = self._claim_number(job)
        record = RunRecord(number, job, label)
        yield Run(self, record)
        text = json.dumps(asdict(record), indent=1)
        files.create_text(self.spark, self._log_file(number, "json"), text)
        files.create_text(self.spark, self._log_file(number, "finished"), "")
        self._records[number] = record
        insort(self._finished, number)

    @property
    def is_empty(self) -> bool:
        """Whether there are no committed runs."""
        return not self._finished

    @property
    def runs(self) -> list[RunRecord]:
        """All committed runs, oldest first."""
        return list(self._newest_first())[::-1]

    def last_run(self, job: str) -> RunRecord | None:
        """Return the latest committed run of ``job``, if any."""
        return next((run for run in self._newest_first() if run.job == job), None)

    def runs_of(self, table: str) -> list[RunRecord]:
        """Return the active runs of ``table``: its latest full snapshot and subsequent deltas."""
        active_runs, compacted_from = [], math.inf
        for run in self._newest_first():
            if table in run.tables and run.number < compacted_from:
                active_runs.append(run)
                compacted_from = run.tables[table].get("folded_from", compacted_from)
                if run.tables[table]["whole"]:
                    break
        return active_runs[::-1]

    def has(self, table: str) -> bool:
        """Return whether a committed run has written ``table``."""
        return bool(self.runs_of(table))

    def has_run_since(self, job: str, *tables: str) -> bool:
        """Return whether a committed run of ``job`` started after the last change to ``tables``."""
        last_run = self.last_run(job)
        table_versions = (run.number for table in tables for run in self.runs_of(table))
        return last_run is not None and last_run.number > max(table_versions, default=0)

    def require(self, *tables: str) -> None:
        """Raise a single ``MissingOutputError`` listing any of ``tables`` that are missing."""
        missing = [table for table in tables if not self.has(table)]
        if missing:
            raise MissingOutputError(
                f"no finished run in {self.path} has written {', '.join(missing)}"
            )

    def location(self, name: str, run: RunRecord) -> str:
        """Return the partition directory of ``run`` for a table, an export or documents."""
        return f"{self.path}/{name}/{RUN}={run.number}"

    def read_runs(self, table: str, runs: Sequence[RunRecord]) -> DataFrame:
        """Read the rows that ``runs`` wrote to ``table``, with the run number in column ``run``."""
        layouts = [run.tables[table] for run in runs]
        base_path = f"{self.path}/{table}"
        schema = StructType.fromDDL(layouts[-1]["schema"]).add(RUN, "integer")
        key = layouts[-1]["key"]
        buckets = layouts[-1].get("buckets")
        if buckets and all(layout.get("buckets") == buckets for layout in layouts):
            numbers = ",".join(str(run.number) for run in runs)
            return read_buckets(
                self.spark, base_path, f"{RUN}={{{numbers}}}", schema, key, buckets
            )
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(self.location(table, run) for run in runs)).select(
            *schema.names
        )

    def read(self, table: str) -> DataFrame:
        """Read the current contents of ``table``."""
        self.require(table)
        runs = self.runs_of(table)
        df = self.read_runs(table, runs)
        key = runs[-1].tables[table]["key"]
        return _get_latest_records(df, key) if key and len(runs) > 1 else df.drop(RUN)


def _get_latest_records(df: DataFrame, key: Sequence[str]) -> DataFrame:
    recency_rank = rank().over(Window.partitionBy(*key).orderBy(desc(RUN)))
    return (
        df.withColumn("_age", recency_rank).filter(col("_age") == 1).drop("_age", RUN)
    )


class Run:
    """A single execution of a job, started by ``OutputFolder.run``."""

    def __init__(self, folder: OutputFolder, record: RunRecord):
        self.folder = folder
        self.record = record

    def _store(
        self, table: str, df: DataFrame, whole: bool, partition_by: str | None
    ) -> None:
        df.write.parquet(
            self.folder.location(table, self.record), partitionBy=partition_by
        )
        self._note(table, df, whole=whole, key=[])

    def _store_keyed(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        buckets: int,
        **metadata: Any,
    ) -> None:
        write_buckets(df, self.folder.location(table, self.record), key, buckets)
        self._note(table, df, key=list(key), buckets=buckets, **metadata)

    def _note(self, table: str, df: DataFrame, **layout: Any) -> None:
        self.record.tables[table] = {"schema": df.schema.simpleString(), **layout}

    def write(self, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Replace the contents of ``table``."""
        self._store(table, df, whole=True, partition_by=partition_by)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables concurrently."""
        writes = (partial(self.write, table, df) for table, df in tables.items())
        run_concurrently(self.folder.spark, *writes)

    def append(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Append ``df`` to ``table``."""
        self._store(table, df, whole=False, partition_by=partition_by)

    def write_keyed(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Replace the contents of an upsert target, with one bucket per shuffle partition."""
        self._store_keyed(
            table, df, key, get_shuffle_partitions(self.folder.spark), whole=True
        )

    def upsert(self, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``df`` into ``table``, replacing all existing rows with a matching ``key``.

        Uses merge-on-read: only changes are written, and readers take each key from its latest run.
        """
        runs = self.folder.runs_of(table)
        metadata = {"whole": False}
        previous_layout = runs[-1].tables[table] if runs else {}
        buckets = previous_layout.get("buckets") or get_shuffle_partitions(
            self.folder.spark
        )
        if len(runs) >= MAX_UPSERT_RUNS:
            to_compact = self._worth_folding(table, runs)
            version = lit(self.record.number)
            df = self.folder.read_runs(table, to_compact).unionByName(
                df.withColumn(RUN, version)
            )
            df = _get_latest_records(df.repartition(buckets, *key), key)
            metadata = {
                "whole": len(to_compact) == len(runs),
                "folded_from": to_compact[0].number,
            }
        self._store_keyed(table, df, key, buckets, **metadata)

    def _worth_folding(self, table: str, runs: list[RunRecord]) -> list[RunRecord]:
        """Select the runs to compact, starting with the newer half of ``runs``.

        Older runs are added while each is at most twice the total size already selected, so a large
        table is rewritten only after changes of a comparable size.
        """
        sizes = [
            files.size(self.folder.spark, self.folder.location(table, run))
            for run in runs
        ]
        start = len(runs) // 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return runs[start:]

    def read(self, table: str) -> DataFrame:
        """Read the rows that this run wrote to ``table``."""
        return self.folder.read_runs(table, [self.record]).drop(RUN)

    def export_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as CSV with a header and return the data read back from the files.

        Arrays and structs are serialized as JSON. Null strings are read back as empty strings.
        """
        nested = (
            column
            for column, dtype in df.dtypes
            if dtype.startswith(("array", "struct"))
        )
        df = df.withColumns({column: to_json(column) for column in nested})
        path = self.folder.location(name, self.record)
        df.write.options(**CSV_DIALECT).csv(path)
        reader = self.folder.spark.read.schema(df.schema).options(
            **CSV_DIALECT, multiLine=True
        )
        return reader.csv(path).fillna("")

    def export_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as JSON Lines and return the data read back from the files."""
        path = self.folder.location(name, self.record)
        df.write.json(path, ignoreNullFields=False)
        return self.folder.spark.read.json(path, df.schema)

    def write_document(self, name: str, text: str) -> None:
        """Write a human-readable text file."""
        path = f"{self.folder.location('documents', self.record)}/{name}"
        files.create_text(self.folder.spark, path, text)

    def report(self, **metrics: Any) -> None:
        """Log metrics and save them in the run record."""
        self.record.figures.update(metrics)
        for name, value in metrics.items():
            logger.info("%s: %s = %s", self.record.job, name, value)

    def report_rows(self, **tables: str) -> None:
        """Report this run's row count for each table, using its keyword as the metric name."""
        count_actions = (self.read(table).count for table in tables.values())
        self.report(
            **dict(zip(tables, run_concurrently(self.folder.spark, *count_actions)))
        )


def store_result(
    job: str,
    table: str,
    df: DataFrame,
    output_dir: str | None,
    label: str | None = None,
) -> DataFrame:
    """Write ``df`` as the only table of a new run and return the stored table."""
    with OutputFolder(df.sparkSession, output_dir).run(job, label) as run:
        run.write(table, df)
    return run.read(table)
