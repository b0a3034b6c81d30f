"""Tests for preparation job outputs and metrics, the report, and the end-to-end pipeline."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from shoptrail.operators.orders import DuplicateQuartilesError
from shoptrail.plans import (
    baskets_sql,
    behavior,
    common,
    deliveries,
    mining_sql,
    orders,
    preparation,
    preparation_sql,
    report,
    segmentation,
    stages,
)
from shoptrail.sources.outputs import MissingOutputError, OutputFolder
from tests import odd_tables
from tests.builders import make_event, simulate_crash_at_run, stored_rows, write_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows, run_sql

OUTPUT_SQL = {
    common.PREPARED_EVENTS: preparation_sql.PREPARED_EVENTS,
    common.PURCHASE_RECORDS: preparation_sql.PURCHASE_RECORDS,
    common.SESSION_FEATURES: preparation_sql.SESSION_FEATURES,
    common.SESSION_SEGMENTS: preparation_sql.SESSION_FEATURES,
    common.SESSION_BASKETS: baskets_sql.SESSION_BASKETS,
    common.FREQUENT_ITEMSETS: mining_sql.FREQUENT_ITEMSETS,
    common.ASSOCIATION_RULES: mining_sql.ASSOCIATION_RULES,
}


def _expected_counts(data_dir: str) -> list[tuple[str, int]]:
    return [(name, len(run_sql(data_dir, sql))) for name, sql in OUTPUT_SQL.items()]


def test_pipeline_resumes_after_crash_and_reruns_only_stale_stages(
    spark, odd_dir, tmp_path
):
    output_dir = str(tmp_path)

    def get_finished_jobs() -> list[str]:
        return [run.job for run in OutputFolder(spark, output_dir).runs]

    with simulate_crash_at_run(job="segment_sessions"):
        stages.run_all_stages(spark, odd_dir, output_dir)
    assert (tmp_path / common.SESSION_SEGMENTS).exists()
    assert not OutputFolder(spark, output_dir).has(common.SESSION_SEGMENTS)

    for _ in range(2):
        counts_df = stages.run_all_stages(spark, odd_dir, output_dir)
        assert_same_rows(counts_df, _expected_counts(odd_dir))
        jobs = iter(get_finished_jobs())
        for stage_group in stages.STAGE_GROUPS:
            assert {next(jobs) for _ in stage_group} == {
                stage.name for stage in stage_group
            }
        assert not list(jobs)

    preparation.session_features(spark, odd_dir, output_dir)
    stages.run_all_stages(spark, odd_dir, output_dir)
    assert get_finished_jobs()[5:] == [
        "session_features",
        "segment_sessions",
        "write_report",
    ]


def test_empty_input_yields_empty_tables_despite_existing_output(
    spark, odd_dir, empty_dir, tmp_path
):
    preparation.prepare_events(spark, odd_dir, str(tmp_path))
    counts_df = stages.run_all_stages(spark, empty_dir, str(tmp_path))
    assert_same_rows(counts_df, [(name, 0) for name in OUTPUT_SQL])


def test_pipeline_after_merge_matches_full_run_on_combined_input(spark, tmp_path):
    late_events = [
        make_event("new", "purchase"),
        make_event("new", category_code="tea", brand=None),
    ]
    delivery_rows = [{"delivery_date": date(2025, 4, 1), **row} for row in late_events]
    write_table(tmp_path, "event_deliveries", delivery_rows)
    data_dir = write_table(tmp_path, "shop_events", [make_event("old")])
    output_dir = f"{tmp_path}/out"
    stages.run_all_stages(spark, data_dir, output_dir)
    deliveries.merge_event_deliveries(spark, data_dir, output_dir)
    assert common.load_session_features(spark, output_dir).count() == 2
    combined_dir = write_table(
        tmp_path / "both", "shop_events", [make_event("old"), *late_events]
    )
    assert_same_rows(
        stages.run_all_stages(spark, data_dir, output_dir),
        _expected_counts(combined_dir),
    )
    assert (
        OutputFolder(spark, output_dir).last_run("write_report").figures["sessions"]
        == 2
    )


def test_different_input_does_not_reuse_stored_tables(spark, tmp_path):
    for num_sessions in (1, 2):
        rows = [make_event(str(i)) for i in range(num_sessions)]
        data_dir = write_table(tmp_path / str(num_sessions), "shop_events", rows)
        assert (
            segmentation.segment_sessions(spark, data_dir, f"{tmp_path}/out").count()
            == num_sessions
        )
        summary_df = behavior.analyze_behavior(spark, data_dir, f"{tmp_path}/out")
        assert summary_df.first().sessions == num_sessions


def test_prepare_events_records_metrics_quarantines_and_overwrites_on_rerun(
    spark, tmp_path
):
    valid_row = make_event(kind="purchase")
    rows = [
        valid_row,
        valid_row,
        make_event(brand=None),
        make_event(price=float("nan")),
        make_event(event_time="soon"),
    ]
    data_dir = write_table(tmp_path / "first", "shop_events", rows)
    output_dir = f"{tmp_path}/out"
    preparation.prepare_events(spark, data_dir, output_dir)
    folder = OutputFolder(spark, output_dir)
    run = folder.last_run("prepare_events")
    assert +Counter(run.figures.pop("missing_values")) == {"brand": 1, "price": 1}
    assert run.figures == {"raw_rows": 5, "unreadable_times": 1, "clean_rows": 1}
    assert collect_rows(
        folder.read(preparation.QUARANTINED_EVENTS).select("event_time")
    ) == [("soon",)]
    assert Path(
        folder.location(common.PREPARED_EVENTS, run), "event_date=2025-03-10"
    ).is_dir()
    for table in (common.PURCHASE_RECORDS, common.SESSION_FEATURES):
        assert_matches_sql(folder.read(table), data_dir, OUTPUT_SQL[table])

    new_event = make_event("new", at="2025-04-01 00:00:00")
    new_data_dir = write_table(tmp_path / "second", "shop_events", [new_event])
    preparation.prepare_events(spark, new_data_dir, output_dir)
    for table in (common.PREPARED_EVENTS, common.SESSION_FEATURES):
        stored_df = OutputFolder(spark, output_dir).read(table)
        assert collect_rows(stored_df.select("user_session")) == [("new",)]


def test_prepare_orders_writes_tables_alongside_event_tables(spark, odd_dir, tmp_path):
    preparation.prepare_events(spark, odd_dir, str(tmp_path))
    orders.prepare_orders(spark, odd_dir, str(tmp_path))
    folder = OutputFolder(spark, str(tmp_path))
    event_run, order_run = folder.runs
    assert not set(event_run.tables) & set(order_run.tables)
    customers_df = orders.customer_features(spark, odd_dir)
    assert_same_rows(folder.read(orders.CUSTOMER_FEATURES), customers_df)
    item_lists_df = orders.order_item_lists(spark, odd_dir)
    assert_same_rows(folder.read(orders.ITEM_LISTS).drop("part_no"), item_lists_df)
    assert {"gender", "gender_code"} <= set(folder.read(orders.PREPARED_LINES).columns)

    [expected_counts] = run_sql(
        odd_dir,
        """SELECT count(*) AS lines, count(DISTINCT customer_id) AS customers,
                  count(DISTINCT order_id) AS orders,
                  count(*) FILTER (order_date IN ('', '2025-02-29', '2025-3-1'))
                      AS unreadable_dates,
                  count(*) FILTER (unit_price IS NULL OR isnan(unit_price)) AS missing_prices
           FROM shop_orders""",
    ).to_pylist()
    assert order_run.figures.pop("missing_values")["unit_price"] == expected_counts.pop(
        "missing_prices"
    )
    assert order_run.figures == expected_counts


def test_customer_features_raises_on_duplicate_quartiles(spark, tmp_path):
    lines = [
        {"row_no": n, "customer_id": n, "total_amount": max(n, 5.0)} for n in range(9)
    ]
    data_dir = write_table(tmp_path, "shop_orders", lines)
    with pytest.raises(DuplicateQuartilesError, match="quartiles"):
        orders.customer_features(spark, data_dir)
    tiers_df = orders.spend_tier_profile(spark, data_dir).select(
        "spending_level", "customers"
    )
    assert_same_rows(tiers_df, [("Low", 6), ("High", 1), ("Very High", 2)])


@pytest.mark.usefixtures("as_if_large")
def test_purchases_are_exported_in_session_order_across_files(spark, odd_dir, tmp_path):
    row_count = preparation.purchase_records(spark, odd_dir, str(tmp_path)).count()
    exported_rows = stored_rows(tmp_path / "purchase_records_csv" / "run=1")
    sessions = [row["user_session"] for row in exported_rows]
    assert list(exported_rows[0]) == ["product_id", "category_code", "user_session"]
    assert sessions == sorted(sessions) and len(sessions) == row_count


def test_report_error_lists_all_missing_tables(spark, tmp_path):
    with pytest.raises(
        MissingOutputError, match="prepared_events, .*profiles, .*itemsets, .*rules"
    ):
        report.write_report(spark, str(tmp_path))


def test_report_ignores_stale_aggregates_after_merge(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    write_table(tmp_path, "segment_model", odd_tables.segment_model())
    write_table(
        tmp_path,
        "event_deliveries",
        [{"delivery_date": date(2025, 4, 1), **make_event("new")}],
    )
    data_dir = write_table(tmp_path, "shop_events", [make_event("old")])
    behavior.analyze_behavior(spark, data_dir, output_dir)
    assert report.analysis_report(spark, data_dir, output_dir).first().sessions == 1
    deliveries.merge_event_deliveries(spark, data_dir, output_dir)
    assert report.analysis_report(spark, data_dir, output_dir).first().sessions == 2


def test_report_renders_computed_metrics(spark, odd_dir, tmp_path):
    metrics = report.analysis_report(spark, odd_dir, str(tmp_path)).first()
    folder = OutputFolder(spark, str(tmp_path))
    documents_dir = Path(folder.location("documents", folder.last_run("write_report")))
    report_text, index_text = (
        (documents_dir / name).read_text("utf-8") for name in ("report.md", "index.md")
    )

    sections = {
        section.split("\n")[0]: section for section in report_text.split("\n## ")[1:]
    }
    assert (
        f"| {metrics.events:,} | {metrics.users:,} | {metrics.sessions:,} |"
        in sections["Scale"]
    )
    assert f"| {metrics.cart_to_purchase_pct:.2f}% |" in sections["Funnel"]
    assert f"| {metrics.weekend_pct:.1f}% |" in sections["Times (UTC)"]
    assert sections["Leading categories"].count("\n| 5 |") == 3
    assert f"converts best is {metrics.best_price_range}" in sections["Price bands"]
    assert sections["Session segments"].count("%") == metrics.clusters
    top_rule_row = f"| 1 | {metrics.top_antecedents} | {metrics.top_consequents} |"
    assert top_rule_row in sections["Association rules"]
    assert sections["Association rules"].splitlines()[-1].startswith("| 10 |")
    assert (
        f"lift of {metrics.top_lift:.2f}" in index_text
        and "| association_rules |" in index_text
    )
