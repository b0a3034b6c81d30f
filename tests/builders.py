"""Test helpers for building input rows and tables and for simulating failures."""

import csv
import uuid
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from shoptrail.operators.joins import BROADCAST_BYTES_SETTING
from shoptrail.sources import files
from shoptrail.sources.schemas import TABLE_SCHEMAS

NO_BROADCASTS = {
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_event(session="s", kind="view", at="2025-03-10 12:00:00", **changes) -> dict:
    """Build a valid raw event, overriding column values with ``changes``."""
    return {
        "event_time": f"{at} UTC",
        "event_type": kind,
        "product_id": 1,
        "category_id": 7300000000000000001,
        "category_code": "home.lamp",
        "brand": "acme",
        "price": 10.0,
        "user_id": 1,
        "user_session": session,
        **changes,
    }


def write_table(
    data_dir, table: str, rows: Iterable[Mapping], part: str | None = None
) -> str:
    """Write an input table as a single Parquet file, or add the file ``part`` to its directory."""
    path = Path(data_dir, f"{table}.parquet", *([f"{part}.parquet"] if part else []))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table])), path
    )
    return str(data_dir)


def read_table_rows(data_dir, table: str) -> list[dict]:
    """Read the rows of an input table."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def stored_rows(output_dir) -> list[dict]:
    """Read the rows of the Parquet or CSV part files in ``output_dir``, in file name order."""
    rows = []
    for path in sorted(Path(output_dir).glob("part-*")):
        if path.suffix == ".csv":
            with path.open(newline="", encoding="utf-8") as file:
                rows += csv.DictReader(file)
        else:
            rows += pq.ParquetFile(path).read().to_pylist()
    return rows


@contextmanager
def override_spark_conf(spark, values: Mapping[str, str]):
    """Temporarily override the Spark session config."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def track_shuffled_rows(spark):
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    counts = []
    sc.addJobTag(tag)
    try:
        yield counts
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = jvm_sc.statusTracker().getJobIdsForTag(tag)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    tracked_stage_ids = filter(tracker.getStageInfo, stage_ids)
    counts += (
        jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def _read_job_name(marker: Path) -> str:
    return marker.with_suffix(".started").read_text()


@contextmanager
def simulate_crash_at_run(ordinal: int = 1, job: str | None = None):
    """Fail the ``ordinal``-th run just before its commit marker and assert that the block raises.

    If ``job`` is given, only that job's runs are counted.
    """
    original_create_text = files.create_text
    commit_attempts = []

    def create_text_or_fail(spark, path, text):
        marker = Path(path)
        if marker.suffix == ".finished" and job in (None, _read_job_name(marker)):
            commit_attempts.append(path)
            if len(commit_attempts) == ordinal:
                raise OSError("staged stop")
        original_create_text(spark, path, text)

    with mock.patch.object(files, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="staged stop"):
            yield
