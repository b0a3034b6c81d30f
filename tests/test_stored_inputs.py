"""Tests that queries run on an output folder reuse its tables and match results from raw input."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from shoptrail.plans import (
    baskets,
    behavior,
    common,
    mining,
    preparation,
    segments,
    stages,
)
from shoptrail.sources.outputs import OutputFolder
from tests.builders import make_event, stored_rows, write_table
from tests.comparison import assert_matches_sql, collect_rows
from tests.sql_definitions import SQL_BY_JOB


@pytest.fixture(scope="module")
def analysed_dir(spark, odd_dir, tmp_path_factory):
    """Run the full pipeline and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("analysed"))
    stages.run_all_stages(spark, odd_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def equivalent_dir(spark, odd_dir, analysed_dir, tmp_path_factory):
    """Return an input directory with the raw events and fitted model of the `analysed_dir` run."""
    output_folder = OutputFolder(spark, analysed_dir)
    data_dir = tmp_path_factory.mktemp("equivalent")
    shutil.copy(Path(odd_dir, "shop_events.parquet"), data_dir)
    model_path = output_folder.location(
        common.FITTED_MODEL, output_folder.last_run("segment_sessions")
    )
    return write_table(data_dir, "segment_model", stored_rows(model_path))


@pytest.mark.parametrize(
    "job",
    [
        baskets.item_vocabulary,
        behavior.activity_extremes,
        behavior.daily_session_funnel,
        mining.coupon_targets,
        mining.rules_for_category,
        mining.top_itemsets,
        mining.top_rules,
        preparation.user_features,
        segments.segment_top_categories,
        segments.target_segment_users,
    ],
)
def test_query_on_stored_tables_matches_reference_sql(
    spark, analysed_dir, equivalent_dir, job
):
    assert_matches_sql(job(spark, analysed_dir), equivalent_dir, SQL_BY_JOB[job])


def test_missing_tables_are_derived_from_stored_upstream_tables(
    spark, odd_dir, tmp_path
):
    baskets.session_baskets(spark, odd_dir, str(tmp_path))
    assert_matches_sql(
        mining.top_rules(spark, str(tmp_path)), odd_dir, SQL_BY_JOB[mining.top_rules]
    )
    with pytest.raises(AnalysisException, match="shop_events"):
        behavior.funnel(spark, str(tmp_path))


def test_pipeline_picks_up_newly_ingested_csv_files(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    for file_count in (1, 2):
        row = make_event(f"s{file_count}")
        numbered_lines = enumerate(
            [",".join(row), ",".join(map(str, row.values()))], start=1
        )
        line_rows = [
            {"file_name": str(file_count), "line_no": n, "line_text": text}
            for n, text in numbered_lines
        ]
        data_dir = write_table(
            tmp_path, "event_csv_lines", line_rows, part=str(file_count)
        )
        preparation.ingest_event_csv(spark, data_dir, output_dir)
        row_counts = dict(
            collect_rows(stages.run_all_stages(spark, output_dir, output_dir))
        )
        assert (
            row_counts[common.PREPARED_EVENTS]
            == row_counts[common.SESSION_SEGMENTS]
            == file_count
        )


def test_raw_events_take_precedence_over_stored_tables(spark, tmp_path):
    for session in ("old", "new"):
        rows = [make_event(session, category_code=code) for code in "ab"]
        shared_dir = write_table(tmp_path, "shop_events", rows)
        assert collect_rows(baskets.session_baskets(spark, shared_dir, shared_dir)) == [
            (session, ("a", "b"))
        ]
