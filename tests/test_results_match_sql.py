"""Test that every job expressible in SQL matches its reference query."""

import pytest

from shoptrail.plans import (
    baskets,
    chats,
    deliveries,
    mining,
    orders,
    segmentation,
    segments,
)
from tests.comparison import assert_matches_sql, check_concurrently
from tests.sql_definitions import SQL_BY_JOB

# Jobs that choose between a broadcast and a shuffle, or that number rows across partitions.
SIZE_DEPENDENT_JOBS = [
    baskets.basket_matrix,
    chats.pack_file_context,
    deliveries.refresh_daily_funnel,
    deliveries.upsert_session_features,
    mining.copurchased_products,
    mining.coupon_targets,
    mining.recommend_categories,
    mining.rules_by_segment,
    orders.prepare_orders,
    orders.spend_tier_profile,
    segmentation.describe_session_features,
    segments.target_segment_users,
]


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_result_matches_sql(spark, shop_dir, odd_dir, empty_dir, job):
    def check_result(data_dir: str) -> None:
        assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])

    check_concurrently(spark, check_result, [shop_dir, odd_dir, empty_dir])


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_result_matches_sql_on_large_data_code_paths(spark, odd_dir, as_if_large, job):
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])
