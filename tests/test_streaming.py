"""Tests that streams match batch results regardless of micro-batching, arrival order or restarts."""

import random
from collections import Counter
from unittest import mock

import pytest

from shoptrail.operators.events import get_rejected_events
from shoptrail.sources import files
from shoptrail.sources.outputs import OutputFolder
from shoptrail.sources.tables import read_table
from shoptrail.streaming import baskets, chats, events
from shoptrail.streaming.runner import TriggerConfig
from tests import odd_tables
from tests.builders import make_event, simulate_crash_at_run, write_table
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows
from tests.sql_definitions import SQL_BY_JOB

SOURCE_TABLE_BY_JOB = {
    events.stream_hourly_funnel: "shop_events",
    events.stream_top_categories: "shop_events",
    events.stream_session_features: "event_deliveries",
    events.stream_segment_scoring: "event_deliveries",
    baskets.stream_pair_support: "shop_events",
    chats.stream_chat_saves: "chat_saves",
}
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def _split_into_three_batches(table: str) -> list[list[dict]]:
    rows = getattr(odd_tables, table)()
    random.Random(0).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_JOB)
def test_stream_matches_batch_result_across_micro_batches_and_restart(
    spark, tmp_path, job
):
    table = SOURCE_TABLE_BY_JOB[job]
    output_dir = f"{tmp_path}/out"
    data_dir = write_table(tmp_path, "segment_model", odd_tables.segment_model())
    first_batch, second_batch, third_batch = _split_into_three_batches(table)
    write_table(tmp_path, table, first_batch, part="first")
    write_table(tmp_path, table, second_batch, part="second")
    with simulate_crash_at_run(2):
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    write_table(tmp_path, table, third_batch, part="third")
    assert_matches_sql(
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH), data_dir, SQL_BY_JOB[job]
    )


def test_replay_of_batch_committed_before_crash_is_idempotent(spark, tmp_path):
    job = baskets.stream_pair_support
    output_dir = f"{tmp_path}/out"
    original_create_text = files.create_text
    for i, batch in enumerate(_split_into_three_batches("shop_events")):
        data_dir = write_table(tmp_path, "shop_events", batch, part=str(i))

    def crash_after_second_commit(spark, path, text):
        original_create_text(spark, path, text)
        if path.endswith("2.finished"):
            raise OSError("staged stop")

    with mock.patch.object(files, "create_text", crash_after_second_commit):
        with pytest.raises(Exception, match="staged stop"):
            job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH)
    assert_matches_sql(
        job(spark, data_dir, output_dir, ONE_FILE_PER_BATCH), data_dir, SQL_BY_JOB[job]
    )


def test_each_delivered_row_is_appended_or_quarantined_exactly_once(spark, tmp_path):
    job = events.stream_prepare_events
    output_dir = tmp_path / "out"
    for i, batch in enumerate(_split_into_three_batches("event_deliveries")):
        data_dir = write_table(tmp_path, "event_deliveries", batch, part=str(i))
        job(spark, data_dir, str(output_dir))
    assert_matches_sql(job(spark, data_dir, str(output_dir)), data_dir, SQL_BY_JOB[job])

    sink_dir = output_dir / "stream_prepare_events"
    partition_dirs = list(sink_dir.glob("prepared_events/run=*/event_date=*"))
    assert "event_date=2025-01-01" in {partition.name for partition in partition_dirs}
    assert {len(list(partition.glob("*.parquet"))) for partition in partition_dirs} == {
        1
    }
    quarantined_df = OutputFolder(spark, str(sink_dir)).read("quarantined_events")
    assert_same_rows(
        quarantined_df,
        get_rejected_events(read_table(spark, data_dir, "event_deliveries")),
    )
    reason_counts = Counter(collect_rows(quarantined_df.select("event_time", "reason")))
    assert reason_counts["soon", "unreadable time"] == 1


def test_late_events_can_set_and_clear_cart_to_purchase_flag(spark, tmp_path):
    arrivals = [
        (make_event(kind="purchase", at="2025-03-10 12:00:00"), False),
        (make_event(kind="cart", at="2025-03-10 11:00:00"), True),
        (make_event(kind="purchase", at="2025-02-01 10:00:00"), False),
    ]
    for i, (row, expected_flag) in enumerate(arrivals):
        data_dir = write_table(tmp_path, "event_deliveries", [row], part=str(i))
        result_df = events.stream_session_features(spark, data_dir, f"{tmp_path}/out")
        assert collect_rows(result_df.select("event_count", "cart_to_purchase")) == [
            (i + 1, expected_flag)
        ]


def test_outranked_category_is_removed_from_top_categories(spark, tmp_path):
    early_events = [make_event(category_code=code) for code in "abcdef"]
    early_events.append(make_event("t", at="2025-03-11 00:00:00"))
    for part, rows in {
        "early": early_events,
        "late": [make_event("other", category_code="f")],
    }.items():
        data_dir = write_table(tmp_path, "shop_events", rows, part=part)
        result_df = events.stream_top_categories(spark, data_dir, f"{tmp_path}/out")
    expected = [*enumerate("fabcd", start=1), (1, "home.lamp")]
    assert_same_rows(result_df.select("position", "category_code"), expected)


def test_pair_falling_below_min_support_is_removed(spark, tmp_path):
    early_events = [make_event("first", category_code=code) for code in "ab"]
    late_events = [
        make_event(f"s{i}", category_code=code) for i in range(100) for code in "xy"
    ]
    for part, rows, expected_pair in [
        ("early", early_events, ("a", "b", 1)),
        ("late", late_events, ("x", "y", 100)),
    ]:
        data_dir = write_table(tmp_path, "shop_events", rows, part=part)
        result_df = baskets.stream_pair_support(spark, data_dir, f"{tmp_path}/out")
        assert collect_rows(result_df.select("item_a", "item_b", "baskets")) == [
            expected_pair
        ]
