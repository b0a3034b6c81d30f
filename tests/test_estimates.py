"""Tests that approximate queries stay within their documented error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, explode, get, lit

from shoptrail.functions.bands import SPENDING_LEVELS
from shoptrail.operators import baskets
from shoptrail.plans import (
    behavior,
    mining,
    mining_sql,
    orders,
    orders_sql,
    preparation_sql,
    segmentation,
)
from shoptrail.plans.baskets_sql import SESSION_BASKETS
from shoptrail.plans.common_sql import CLEAN
from shoptrail.sources.schemas import EVENT_SCHEMA
from shoptrail.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows, run_sql


def _assert_near_quantile(values: np.ndarray, estimate: float, quantile: float) -> None:
    assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


@pytest.mark.parametrize("folder", ["large_shop_dir", "odd_dir"])
def test_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = run_sql(
        data_dir,
        f"""WITH {CLEAN}
        SELECT coalesce((event_time::DATE)::VARCHAR, 'all'), count(*), count(DISTINCT user_id),
               count(DISTINCT user_session), count(DISTINCT product_id),
               count(DISTINCT nullif(category_code, ''))
        FROM clean GROUP BY ROLLUP (event_time::DATE)""",
    )
    estimates = sorted(collect_rows(behavior.approx_data_scale(spark, data_dir)))
    for estimate, expected in zip(estimates, sorted(collect_rows(exact)), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_grand_total_row_is_returned_for_empty_input(spark, empty_dir):
    assert collect_rows(behavior.approx_data_scale(spark, empty_dir)) == [
        ("all", 0, 0, 0, 0, 0)
    ]


def test_feature_quartile_rank_error_is_within_half_a_percent(spark, any_dir):
    sessions = run_sql(any_dir, preparation_sql.SESSION_FEATURES)
    estimates = collect_rows(segmentation.approx_feature_quartiles(spark, any_dir))
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == (21 if len(sessions) else 0)
    )
    for feature, percentile, count, estimate in estimates:
        assert count == len(sessions)
        values = sessions[feature].to_numpy().round(6)
        _assert_near_quantile(values, round(estimate, 6), percentile / 100)


def test_spending_level_boundaries_are_near_quartiles(spark, any_dir):
    tiers = orders.approx_spend_tiers(spark, any_dir).toArrow()
    exact = run_sql(any_dir, orders_sql.CUSTOMER_FEATURES)
    assert_same_rows(tiers.select([0, 1]), exact.select([0, 1]))
    totals = tiers["total_amount"].to_numpy()
    levels = np.array(
        [SPENDING_LEVELS.index(name) for name in tiers["spending_level"].to_pylist()]
    )
    for level, quantile in enumerate([0.25, 0.5, 0.75] if len(tiers) else []):
        upper_bound = totals[levels <= level].max()
        assert (totals[levels > level] > upper_bound).all()
        _assert_near_quantile(totals, upper_bound, quantile)


def test_approx_itemsets_are_exact_for_small_inputs(spark, any_dir):
    exact = run_sql(any_dir, mining_sql.FREQUENT_ITEMSETS).select(
        ["itemset", "support"]
    )
    assert_same_rows(mining.approx_frequent_itemsets(spark, any_dir), exact)


def test_sampling_finds_all_frequent_itemsets_and_excludes_rare_ones(spark, tmp_path):
    per_mille = {"a": 12, "b": 12, "c": 7, "d": 7, "e": 40, "f": 922}
    weighted_codes = lit(
        [code for code, count in per_mille.items() for _ in range(count)]
    )
    codes = array(lit("all"), get(weighted_codes, (col("id") % 1000).cast("int")))
    null_cols = {
        field.name: lit(None).cast(field.dataType) for field in EVENT_SCHEMA.fields
    }
    basket_cols = {
        "user_session": col("id").cast("string"),
        "category_code": explode(codes),
    }
    events_df = spark.range(800_000).withColumns(null_cols | basket_cols)
    events_df.write.parquet(f"{tmp_path}/shop_events.parquet")

    exact = {("all",): 1.0}
    for code, count in per_mille.items():
        exact |= dict.fromkeys([(code,), tuple(sorted(["all", code]))], count / 1000)
    estimates = dict(
        collect_rows(mining.approx_frequent_itemsets(spark, str(tmp_path)))
    )
    assert all(
        itemset in estimates for itemset, support in exact.items() if support >= 0.012
    )
    assert all(exact[itemset] >= 0.008 for itemset in estimates)
    expected = {itemset: exact[itemset] for itemset in estimates}
    assert expected != estimates == pytest.approx(expected, rel=0.05, abs=0.002)


def test_sample_contains_complete_baskets_and_grows_to_minimum_size(
    spark, large_shop_dir
):
    raw_df = read_table(spark, large_shop_dir, "shop_events")
    padding_df = spark.range(2_000_000).selectExpr("'crawler' AS user_session")
    skewed_df = raw_df.unionByName(padding_df, allowMissingColumns=True)
    sample = set(collect_rows(baskets.sample_session_baskets(skewed_df, 1000)))
    assert len(sample) >= 1000
    assert sample < set(collect_rows(run_sql(large_shop_dir, SESSION_BASKETS)))
