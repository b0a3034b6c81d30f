"""Physical plan checks for performance issues that run times on small tables would not reveal."""

import re

import numpy as np
import pytest

from shoptrail.operators import events
from shoptrail.operators.segments import SegmentModel
from shoptrail.plans import (
    behavior,
    chats,
    common,
    mining,
    orders,
    preparation,
    segments,
)
from shoptrail.session import materialize, get_checkpoint_dir
from shoptrail.sources import files
from shoptrail.sources.tables import read_table
from tests.builders import (
    NO_BROADCASTS,
    track_shuffled_rows,
    make_event,
    override_spark_conf,
    write_table,
)

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures the ``explain`` output of a DataFrame."""

    def capture_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def _load_prepared_events(spark, data_dir):
    return events.prepare_events_for_write(read_table(spark, data_dir, "shop_events"))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (orders.impute_order_measures, 0),
        (orders.order_preview, 0),
        (chats.normalize_messages, 0),
        (chats.table_file_preview, 0),
        (_load_prepared_events, 1),
        (common.load_session_features, 1),
        (common.load_session_baskets, 1),
        (behavior.funnel, 2),
        (behavior.daily_session_funnel, 2),
        (segments.segment_funnel, 2),
    ],
)
def test_queries_have_expected_shuffle_count_and_stay_in_jvm(
    spark, shop_dir, plan_of, query, shuffles
):
    plan = plan_of(query(spark, shop_dir))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_baskets_use_column_pruning_and_predicate_pushdown(spark, shop_dir, plan_of):
    plan = plan_of(common.load_session_baskets(spark, shop_dir), "formatted")
    assert "ReadSchema: struct<category_code:string,user_session:string>" in plan
    assert re.search(r"PushedFilters: .*Not\(EqualTo\(category_code,\)\)", plan)


def test_statistics_shuffle_only_required_columns(spark, shop_dir, plan_of):
    exchanges = " ".join(
        re.findall("Exchange.*", plan_of(behavior.top_categories(spark, shop_dir)))
    )
    assert "high_bits" in exchanges and not re.search(
        "user_|product_id|brand|event_time", exchanges
    )


def test_deduplication_keeps_events_that_differ_in_any_column(spark, tmp_path):
    id_overrides = [{name: 2} for name in ("product_id", "category_id", "user_id")]
    string_overrides = [
        {name: "other"} for name in ("category_code", "brand", "session")
    ]
    shifted_boundary = {"category_code": "home.lampa", "brand": "cme"}
    variants = [
        {},
        *id_overrides,
        *string_overrides,
        shifted_boundary,
        {"at": "2025-03-10 12:00:01"},
        {"price": 0.0},
    ]
    rows = [make_event(**variant) for variant in variants] * 3 + [
        make_event(price=-0.0)
    ]
    counts_df = behavior.event_type_counts(
        spark, write_table(tmp_path, "shop_events", rows)
    )
    assert counts_df.collect() == [("view", len(variants))]


def test_target_segment_users_shuffles_events_once(spark, shop_dir):
    event_count = common.load_enriched_events(spark, shop_dir).count()
    with override_spark_conf(spark, NO_BROADCASTS), track_shuffled_rows(
        spark
    ) as shuffle_row_counts:
        segments.target_segment_users(spark, shop_dir)
    assert sum(row_count >= event_count for row_count in shuffle_row_counts) == 1


def test_strided_sample_limits_shuffle_size_despite_duplicates(spark, tmp_path):
    rows = [
        make_event(f"s{n:04}", at=f"2025-03-10 12:00:{n // 100:02}")
        for n in range(6000)
    ]
    data_dir = write_table(tmp_path, "shop_events", rows + rows[:1] * 400)
    with track_shuffled_rows(spark) as shuffle_row_counts:
        sample = preparation.strided_event_sample(
            spark, data_dir, step=70, stop=150
        ).collect()
    assert sorted(row.user_session for row in sample) == ["s0000", "s0070", "s0140"]
    assert max(shuffle_row_counts) < 1000


def test_product_pairs_avoid_joins_and_global_sort(spark, shop_dir, plan_of):
    plan_after_pairing = plan_of(mining.copurchased_products(spark, shop_dir)).split(
        "Generate"
    )[0]
    assert "Window" in plan_after_pairing and not re.search(
        "Join|rangepartitioning", plan_after_pairing
    )


def test_large_model_scoring_stays_within_jit_method_limit(spark, shop_dir, plan_of):
    scaler = common.load_segment_model(spark, shop_dir).scaler
    model = SegmentModel(
        scaler, tuple(range(30)), np.random.default_rng(0).normal(size=(30, 7))
    )
    with override_spark_conf(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = plan_of(
            model.assign(common.load_session_features(spark, shop_dir)), "codegen"
        )
    method_sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert 0 < max(method_sizes) <= MAX_COMPILED_METHOD_BYTES


def test_materialize_writes_to_checkpoint_dir_and_preserves_partitions(spark):
    checkpoint_root = files.absolute_path(spark, get_checkpoint_dir(spark))
    checkpoint_dir = files.absolute_path(spark, spark.sparkContext.getCheckpointDir())
    existing_checkpoints = set(files.list_names(spark, checkpoint_dir))
    df = materialize(spark.range(100, numPartitions=4))
    [new_checkpoint] = (
        set(files.list_names(spark, checkpoint_dir)) - existing_checkpoints
    )
    assert checkpoint_dir.startswith(checkpoint_root)
    assert (
        len(files.list_names(spark, f"{checkpoint_dir}/{new_checkpoint}"))
        == df.rdd.getNumPartitions()
        == 4
    )
