"""Test results and partition sizes on skewed data, where one key holds a third of all rows."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    repeat,
    size,
    spark_partition_id,
    when,
)

from shoptrail.operators import events, joins, recommendations, skew
from shoptrail.operators.orders import order_item_lists, collect_order_item_chunks
from shoptrail.plans import behavior, deliveries, mining, orders, preparation, segments
from shoptrail.session import materialize
from shoptrail.sources.tables import read_table
from tests import odd_tables
from tests.builders import make_event, write_table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.sql_definitions import SQL_BY_JOB


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write the edge-case tables plus a crawler session, many duplicates and a bulk customer."""
    data_dir = tmp_path_factory.mktemp("skewed")
    rng = random.Random(0)
    base_events = odd_tables.shop_events()
    order_lines = odd_tables.shop_orders()
    crawler_events = [
        {
            **row,
            "user_session": "crawler",
            "user_id": 0,
            "product_id": rng.randrange(300),
        }
        for row in base_events
    ]
    rows = (
        base_events
        + crawler_events
        + [make_event("flood", "purchase")] * len(base_events)
    )
    rng.shuffle(rows)
    late_events = [
        {**row, "brand": "late", "delivery_date": date(2025, 4, 16)}
        for row in crawler_events
    ]
    for line in order_lines[::3]:
        line.update(customer_id=0, order_id=0)
    write_table(
        data_dir, "event_deliveries", odd_tables.event_deliveries() + late_events
    )
    write_table(data_dir, "shop_orders", order_lines)
    write_table(data_dir, "segment_model", odd_tables.segment_model())
    return write_table(data_dir, "shop_events", rows)


@pytest.mark.parametrize(
    "job",
    [
        preparation.prepare_events,
        preparation.session_features,
        preparation.user_features,
        behavior.daily_session_funnel,
        deliveries.upsert_session_features,
        mining.copurchased_products,
        orders.order_item_lists,
        orders.spend_tier_profile,
        segments.segment_top_categories,
        segments.target_segment_users,
    ],
)
def test_result_matches_sql_with_hot_keys(spark, skewed_dir, as_if_large, job):
    assert_matches_sql(job(spark, skewed_dir), skewed_dir, SQL_BY_JOB[job])


def test_hot_order_chunks_are_concatenated_in_export_order(
    spark, skewed_dir, as_if_large
):
    chunks_df = collect_order_item_chunks(
        read_table(spark, skewed_dir, "shop_orders"), rows_per_stretch=50
    )
    assert chunks_df.agg(F.max(size("item_categories"))).first()[0] <= 50
    assert_matches_sql(
        order_item_lists(chunks_df), skewed_dir, SQL_BY_JOB[orders.order_item_lists]
    )


def test_copurchase_ranking_matches_sql_when_hot_products_are_ranked_separately(
    spark, skewed_dir
):
    valid_df = events.get_valid_events(read_table(spark, skewed_dir, "shop_events"))
    ranked_df = recommendations.copurchased_products(valid_df, partners_per_task=20)
    assert_matches_sql(ranked_df, skewed_dir, SQL_BY_JOB[mining.copurchased_products])


def _make_skewed_df(spark, num_rows: int = 90_000):
    """Build a DataFrame where a third of the keys are 0, a sixth are null and the rest are unique."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 6 != 1, col("id"))
    return spark.range(num_rows).withColumn("key", key)


def _compute_max_partition_share(df) -> float:
    partition_sizes = dict(df.groupBy(spark_partition_id()).count().collect()).values()
    return max(partition_sizes) / sum(partition_sizes)


def test_key_sample_detects_hot_keys_and_estimates_their_shares(spark):
    sample = skew.KeySample.take(_make_skewed_df(spark, 600_000), "key")
    assert sorted(sample.hot.values()) == pytest.approx([1 / 6, 1 / 3], abs=0.05)
    assert sample.rows == pytest.approx(600_000, rel=0.15)


def test_small_skewed_input_has_no_hot_keys(spark):
    assert skew.KeySample.take(_make_skewed_df(spark, 900), "key").hot == {}


def test_summarize_by_distributes_hot_keys_without_losing_rows(spark, as_if_large):
    df = _make_skewed_df(spark)
    distinct_df = skew.summarize_by(
        df.union(df), "key", lambda part_df: part_df.distinct()
    )
    assert _compute_max_partition_share(distinct_df) < 0.15
    assert distinct_df.count() == df.count()


def test_summarize_by_sizes_partitions_by_row_count_regardless_of_compression(spark):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    df = spark.range(num_tasks * skew.SUMMARY_ROWS_PER_TASK).select(
        (col("id") % 999).alias("key")
    )
    summary_df = skew.summarize_by(df, "key", lambda part_df: part_df.distinct())
    assert summary_df.rdd.getNumPartitions() == pytest.approx(num_tasks, rel=0.1, abs=1)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    facts_df = _make_skewed_df(spark, 900)
    lookup_df = (
        spark.range(600)
        .select(floor(col("id") / 2).alias("key"), "id")
        .toDF("key", "tag")
    )
    assert_same_rows(
        joins.join_lookup(facts_df, lookup_df, ["key"], how),
        facts_df.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_keys(spark, as_if_large):
    joined_df = joins.join_lookup(
        _make_skewed_df(spark), spark.range(9000).toDF("key"), ["key"], "left"
    )
    assert _compute_max_partition_share(joined_df) < 0.25


@pytest.mark.parametrize("join", [joins.join_lookup, joins.prefilter_by_keys])
def test_mismatched_join_key_types_are_rejected(spark, join):
    bigint_df = spark.range(3)
    with pytest.raises(TypeError, match="id is both bigint and int"):
        join(bigint_df, bigint_df.select(col("id").cast("int")), ["id"])


def test_broadcast_threshold_uses_bytes_not_row_count(spark):
    assert joins.fits_broadcast(spark.range(100_000))
    assert not joins.fits_broadcast(
        spark.range(100).select(repeat(lit("x"), 2**20).alias("x"))
    )


def test_prepare_events_splits_high_volume_day_across_partitions(
    spark, tmp_path, as_if_large
):
    rows = [make_event(f"s{i}") for i in range(4000)]
    raw_df = read_table(
        spark, write_table(tmp_path, "shop_events", rows * 2), "shop_events"
    )
    prepared_df = events.prepare_events_for_write(raw_df)
    assert _compute_max_partition_share(prepared_df) < 0.25
    assert prepared_df.count() == len(rows)


def test_bulk_purchase_tiles_are_distributed_across_all_partitions(spark):
    purchases_df = (
        spark.range(200).select(lit("bulk"), "id").toDF("user_session", "product")
    )
    basket_sizes_df = materialize(purchases_df.groupBy("user_session").count())
    tiles_df = recommendations._product_tiles(
        purchases_df, basket_sizes_df, block_size=10
    )
    partition_sizes = Counter(
        row[0] for row in tiles_df.select(spark_partition_id(), "*").collect()
    )
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < 0.2 * partition_sizes.total()
    )
