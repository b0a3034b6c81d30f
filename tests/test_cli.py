"""Tests for running jobs from the command line."""

import json

import pytest

from shoptrail.cli import JOBS, build_parser, run_job
from shoptrail.sources.outputs import MissingOutputError, OutputFolder
from tests.builders import stored_rows
from tests.comparison import assert_matches_sql, assert_same_rows, run_sql
from tests.sql_definitions import SQL_BY_JOB


def _run(spark, *args):
    return run_job(spark, build_parser().parse_args([str(arg) for arg in args]))


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: shoptrail {name}" in capsys.readouterr().out


def test_query_accepts_options_and_writes_to_output_dir(spark, odd_dir, tmp_path):
    result = _run(spark, "order_preview", odd_dir, tmp_path, "--count", 2)
    assert result.count() == 2
    assert_same_rows(OutputFolder(spark, str(tmp_path)).read("order_preview"), result)


def test_array_columns_are_exported_as_csv_or_json(spark, odd_dir, tmp_path):
    job = "order_item_lists"
    expected = run_sql(odd_dir, SQL_BY_JOB[JOBS[job]])
    assert_same_rows(_run(spark, job, odd_dir, tmp_path, "--export", "json"), expected)
    _run(spark, job, odd_dir, tmp_path, "--export", "csv")
    [export_dir] = (tmp_path / f"{job}_csv").iterdir()
    rows = (row.values() for row in stored_rows(export_dir))
    assert_same_rows(
        [(int(order_id), json.loads(items)) for order_id, items in rows], expected
    )


def test_mining_thresholds_can_be_raised(spark, shop_dir):
    job = "mine_association_rules"
    result = _run(spark, job, shop_dir, "--min-support", 0.02, "--min-lift", 2)
    assert not result.isEmpty()
    expected_sql = f"FROM ({SQL_BY_JOB[JOBS[job]]}) WHERE support >= 0.02 AND lift >= 2"
    assert_matches_sql(result, shop_dir, expected_sql)


def test_sessions_are_scored_with_newly_fitted_model(spark, odd_dir, tmp_path):
    _run(spark, "segment_sessions", odd_dir, tmp_path, "--min-k", 3, "--max-k", 3)
    folder = OutputFolder(spark, str(tmp_path))
    model_path = folder.location(
        "session_segment_model", folder.last_run("segment_sessions")
    )
    scored_df = _run(spark, "score_new_sessions", odd_dir, "--model-path", model_path)
    expected_sql = (
        f"WITH segment_model AS (FROM '{model_path}/*.parquet') "
        f"FROM ({SQL_BY_JOB[JOBS['score_new_sessions']]})"
    )
    assert_matches_sql(scored_df, odd_dir, expected_sql)


def test_streaming_job_accepts_files_per_batch(spark, odd_dir, tmp_path):
    result = _run(spark, "stream_chat_saves", odd_dir, tmp_path, "--files-per-batch", 1)
    assert_matches_sql(result, odd_dir, SQL_BY_JOB[JOBS["stream_chat_saves"]])


def test_write_report_requires_only_output_dir(spark, tmp_path):
    with pytest.raises(MissingOutputError, match=str(tmp_path)):
        _run(spark, "write_report", tmp_path)
