"""Tests for incremental delivery processing, redelivery and crash recovery."""

from datetime import date

import pytest

from shoptrail.plans import common, deliveries, preparation
from shoptrail.sources.outputs import OutputFolder
from tests import odd_tables
from tests.builders import (
    NO_BROADCASTS,
    track_shuffled_rows,
    make_event,
    override_spark_conf,
    simulate_crash_at_run,
    write_table,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sql_definitions import SQL_BY_JOB


@pytest.mark.parametrize(
    ("job", "stopped_run"),
    [
        (deliveries.merge_event_deliveries, 2),
        (deliveries.upsert_session_features, 3),
        (deliveries.refresh_daily_funnel, 4),
    ],
)
def test_jobs_are_idempotent_across_crashes_and_reruns(
    spark, tmp_path, job, stopped_run
):
    rows = odd_tables.event_deliveries()
    output_dir = f"{tmp_path}/out"
    first_rows = [row for row in rows if row["delivery_date"] == date(2025, 4, 15)]
    later_rows = [row for row in rows if row["delivery_date"] > date(2025, 4, 15)]
    data_dir = write_table(tmp_path, "shop_events", odd_tables.shop_events())

    write_table(tmp_path, "event_deliveries", first_rows, part="first")
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, SQL_BY_JOB[job])
    write_table(tmp_path, "event_deliveries", later_rows, part="later")
    with simulate_crash_at_run(stopped_run):
        job(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, SQL_BY_JOB[job])

    completed_runs = OutputFolder(spark, output_dir).runs
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, SQL_BY_JOB[job])
    assert OutputFolder(spark, output_dir).runs == completed_runs


def _write_two_days_with_late_event(data_dir) -> str:
    existing_events = [
        make_event("a", at="2025-03-10 09:00:00"),
        make_event("b", at="2025-03-11 09:00:00"),
    ]
    incoming_events = [
        existing_events[0],
        make_event("b", "cart", at="2025-03-11 09:05:00"),
        make_event("c", price=None),
    ]
    delivery_rows = [
        {"delivery_date": date(2025, 4, 1), **row} for row in incoming_events
    ]
    write_table(data_dir, "event_deliveries", delivery_rows, part="first")
    return write_table(data_dir, "shop_events", existing_events)


def test_delivery_rewrites_only_affected_dates_and_sessions(spark, tmp_path):
    data_dir = _write_two_days_with_late_event(tmp_path)
    output_dir = f"{tmp_path}/out"
    deliveries.refresh_daily_funnel(spark, data_dir, output_dir)
    deliveries.upsert_session_features(spark, data_dir, output_dir)
    folder = OutputFolder(spark, output_dir)

    def read_latest_run(table: str, column: str):
        return folder.read_runs(table, folder.runs_of(table)[-1:]).select(column)

    assert_same_rows(
        read_latest_run(deliveries.DAILY_FUNNEL, "event_date"), [(date(2025, 3, 11),)]
    )
    assert_same_rows(read_latest_run(common.SESSION_FEATURES, "user_session"), [("b",)])
    quarantined_df = folder.read(deliveries.QUARANTINED_DELIVERIES)
    assert_same_rows(
        quarantined_df.select("delivery_date", "user_session", "reason"),
        [(date(2025, 4, 1), "c", "missing value")],
    )


def test_delivery_with_appended_rows_is_merged_again(spark, tmp_path):
    data_dir = _write_two_days_with_late_event(tmp_path)
    output_dir = f"{tmp_path}/out"
    later_row = {
        "delivery_date": date(2025, 4, 2),
        **make_event("d", at="2025-03-11 10:00:00"),
    }
    write_table(tmp_path, "event_deliveries", [later_row], part="later")
    deliveries.refresh_daily_funnel(spark, data_dir, output_dir)

    late_events = [
        make_event("e", at="2025-03-11 08:00:00", user_id=2),
        make_event("c", price=None),
    ]
    delivery_rows = [{"delivery_date": date(2025, 4, 1), **row} for row in late_events]
    write_table(data_dir, "event_deliveries", delivery_rows, part="stragglers")
    for job in (deliveries.refresh_daily_funnel, deliveries.merge_event_deliveries):
        assert_matches_sql(job(spark, data_dir, output_dir), data_dir, SQL_BY_JOB[job])
    assert (
        OutputFolder(spark, output_dir).read(deliveries.QUARANTINED_DELIVERIES).count()
        == 2
    )


def test_subsequent_delivery_does_not_shuffle_history(spark, tmp_path):
    history = [make_event(f"s{i}", user_id=i) for i in range(5000)]
    data_dir = write_table(tmp_path, "shop_events", history)
    output_dir = f"{tmp_path}/out"
    with override_spark_conf(spark, NO_BROADCASTS):
        for day in (1, 2):
            rows = [
                history[day],
                make_event(f"s{day}", "cart", user_id=-day),
                make_event(f"new{day}"),
            ]
            delivery_rows = [
                {"delivery_date": date(2025, 4, day), **row} for row in rows
            ]
            write_table(tmp_path, "event_deliveries", delivery_rows, part=str(day))
            with track_shuffled_rows(spark) as shuffle_counts:
                deliveries.upsert_session_features(
                    spark, data_dir, output_dir
                ).collect()
                deliveries.refresh_daily_funnel(spark, data_dir, output_dir).collect()
            assert (
                sum(shuffle_counts) > len(history)
                if day == 1
                else sum(shuffle_counts) < 200
            )


def test_deliveries_are_reapplied_after_rerunning_prepare_events(spark, tmp_path):
    data_dir = _write_two_days_with_late_event(tmp_path)
    output_dir = f"{tmp_path}/out"
    job = deliveries.refresh_daily_funnel
    job(spark, data_dir, output_dir)
    preparation.prepare_events(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, SQL_BY_JOB[job])
    assert (
        OutputFolder(spark, output_dir).read(deliveries.QUARANTINED_DELIVERIES).count()
        == 1
    )


def test_deliveries_are_reapplied_after_rebuilding_session_features(spark, tmp_path):
    data_dir = _write_two_days_with_late_event(tmp_path)
    output_dir = f"{tmp_path}/out"
    job = deliveries.upsert_session_features
    job(spark, data_dir, output_dir)
    preparation.session_features(spark, data_dir, output_dir)
    assert_matches_sql(job(spark, data_dir, output_dir), data_dir, SQL_BY_JOB[job])


def test_duplicates_are_detected_on_edge_case_dates(spark, tmp_path):
    existing_events = [
        make_event(at=f"{day} 12:00:00")
        for day in ("0025-03-10", "1582-10-10", "9999-12-31")
    ]
    duplicate_rows = [
        {"delivery_date": date(2025, 4, 1), **row} for row in existing_events
    ]
    write_table(tmp_path, "event_deliveries", duplicate_rows)
    merge_log_df = deliveries.merge_event_deliveries(
        spark, write_table(tmp_path, "shop_events", existing_events)
    )
    assert_same_rows(
        merge_log_df.select("duplicates", "inserted", "stored_rows"), [(3, 0, 3)]
    )
