"""Edge-case tests for frequent itemsets, association rules and co-purchases."""

import logging
import random
from collections import Counter
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql.functions import array_join, spark_partition_id

from shoptrail.operators import itemsets, recommendations, rules
from shoptrail.plans import mining, mining_sql
from shoptrail.plans.common import ASSOCIATION_RULES, FREQUENT_ITEMSETS
from shoptrail.session import create_small_dataframe
from shoptrail.sources.outputs import OutputFolder
from tests.builders import stored_rows
from tests.comparison import assert_same_rows, collect_rows, run_sql


def _make_baskets_df(spark, baskets):
    return create_small_dataframe(
        spark, [(sorted(basket),) for basket in baskets], "categories array<string>"
    )


def _count_itemsets(baskets) -> Counter:
    return Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )


def test_long_itemsets_and_their_rules_match_brute_force(spark):
    rng = random.Random(0)
    baskets = [rng.sample("abcdefghijk", rng.randrange(7)) for _ in range(180)] + [
        "abcdef"
    ] * 20
    counts = {subset: n for subset, n in _count_itemsets(baskets).items() if n >= 10}
    itemsets_df = itemsets.frequent_itemsets(
        _make_baskets_df(spark, baskets), min_support=0.05
    )
    assert max(map(len, counts)) == 6
    assert_same_rows(
        itemsets_df, [(subset, n, 200, n / 200) for subset, n in counts.items()]
    )

    expected = []
    for itemset, joint_count in counts.items():
        for antecedent in _count_itemsets([itemset]):
            consequent = tuple(item for item in itemset if item not in antecedent)
            if (
                consequent
                and joint_count * 200 >= counts[antecedent] * counts[consequent]
            ):
                expected.append(
                    (antecedent, consequent, joint_count / counts[antecedent])
                )
    assert_same_rows(
        rules.association_rules(itemsets_df).select(*rules.SIDES, "confidence"),
        expected,
    )


def test_rule_generation_is_distributed_across_all_partitions(spark):
    rules_df = rules.mine_rules(_make_baskets_df(spark, ["abcdefghij"]))
    partition_sizes = dict(collect_rows(rules_df.groupBy(spark_partition_id()).count()))
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes.values()) == 3**10 - 2 * 2**10 + 1
    )


def test_min_support_threshold_is_inclusive(spark):
    baskets_df = _make_baskets_df(spark, ["ab"] * 7 + ["cd"] * 6 + [""] * 87)
    itemsets_df = itemsets.frequent_itemsets(baskets_df, min_support=0.07)
    assert_same_rows(
        itemsets_df.select(array_join("itemset", "")), [("a",), ("b",), ("ab",)]
    )


def test_independent_categories_produce_rules_with_lift_of_exactly_one(spark):
    assert (1 / 25) / ((5 / 25) * (5 / 25)) < 1
    rules_df = rules.mine_rules(
        _make_baskets_df(spark, ["ab"] + ["a", "b"] * 4 + [""] * 16)
    )
    assert (
        collect_rows(rules_df.select("lift", "leverage", "zhangs_metric"))
        == [(1.0, 0.0, 0.0)] * 2
    )


def test_metrics_for_low_support_high_lift_rule(spark):
    baskets = ["ab"] * 8 + ["a"] * 6 + ["b"] * 3 + [""] * 677
    [rule] = (
        rules.mine_rules(_make_baskets_df(spark, baskets))
        .filter("antecedents_str = 'a'")
        .collect()
    )
    expected = {
        "support": 0.011527,
        "confidence": 0.571429,
        "lift": 36.051948,
        "leverage": 0.011208,
        "conviction": 2.296350,
        "zhangs_metric": 0.992279,
        "jaccard": 0.470588,
        "certainty": 0.564526,
        "kulczynski": 0.649351,
    }
    assert {name: rule[name] for name in expected} == pytest.approx(expected, abs=1e-6)


def test_metrics_for_rule_with_confidence_of_one(spark):
    rules_df = rules.mine_rules(_make_baskets_df(spark, ["ab", "b", "b", "b"]))
    assert_same_rows(
        rules_df.select("antecedents_str", *rules.METRICS),
        [
            (
                "a",
                0.25,
                1.0,
                0.25,
                1.0,
                1.0,
                1.0,
                0.0,
                float("inf"),
                0.0,
                0.25,
                0.0,
                0.625,
            ),
            ("b", 1.0, 0.25, 0.25, 0.25, 1.0, 1.0, 0.0, 1.0, 0.0, 0.25, 0.0, 0.625),
        ],
    )


def test_lift_ranking_and_filtering_are_exact_beyond_double_precision(spark):
    n = 10**9
    counts = {"a": n, "b": n, "ab": 10**6, "c": n - 1, "d": n + 1, "cd": 10**6}
    counts |= {"e": 999_999_000_001, "f": 10**6 + 1, "ef": 10**6}
    itemsets_df = create_small_dataframe(
        spark,
        [(list(itemset), count, 10**12) for itemset, count in counts.items()],
        "itemset array<string>, baskets long, total_baskets long",
    )
    ranked = sorted(
        collect_rows(rules.top_rules(rules.association_rules(itemsets_df), 20))
    )
    assert [(row[1], row[-1]) for row in ranked] == [
        ("c", 1.0),
        ("d", 1.0),
        ("a", 1.0),
        ("b", 1.0),
    ]


def test_rule_filters(spark):
    rules_df = rules.mine_rules(_make_baskets_df(spark, [["a", "b"], ["a.x", "b"]]))
    category_rules_df = rules.filter_rules_by_category(rules_df, "a").select(
        *rules.SIDE_TEXTS, "side"
    )
    assert_same_rows(
        category_rules_df, [("a", "b", "antecedents"), ("b", "a", "consequents")]
    )
    high_confidence_df = rules.filter_rules_above(rules_df, "confidence", 0.5)
    assert_same_rows(high_confidence_df.select("consequents_str"), [("b",)] * 2)
    with pytest.raises(ValueError, match="unknown metric"):
        rules.filter_rules_above(rules_df, "charm", 0)


def test_bundles_are_connected_components_regardless_of_path_length(spark):
    chain = [f"c{i:03d}" for i in range(60)]
    random.Random(1).shuffle(chain)
    edges = [([left], [right]) for left, right in pairwise(chain)] + [
        (["x", "z"], ["y"])
    ]
    rules_df = create_small_dataframe(
        spark, edges, "antecedents array<string>, consequents array<string>"
    )
    expected = [(code, "c000", 60) for code in chain] + [
        (code, "x", 3) for code in "xyz"
    ]
    assert_same_rows(rules.find_category_bundles(rules_df), expected)


def test_splitting_large_sessions_into_blocks_preserves_copurchase_pairs(spark):
    rng = random.Random(2)
    sessions = [rng.sample(range(40), size) for size in (1, 2, 3, 4, 5, 9, 40, 23)] + [
        [1, 2]
    ] * 3
    rows = [
        (f"s{i}", "purchase", item)
        for i, items in enumerate(sessions)
        for item in items
    ]
    events_df = create_small_dataframe(
        spark, rows * 2, "user_session string, event_type string, product_id long"
    )
    result = recommendations.copurchased_products(events_df, block_size=4)
    pair_counts = Counter(pair for items in sessions for pair in permutations(items, 2))
    assert_same_rows(
        result.select(result.columns[:3]),
        [(*pair, n) for pair, n in pair_counts.items()],
    )


def test_mining_writes_sorted_tables_flat_csv_and_run_metrics(
    spark, shop_dir, tmp_path
):
    mining.mine_association_rules(spark, shop_dir, str(tmp_path))
    folder = OutputFolder(spark, str(tmp_path))
    run = folder.last_run("mine_association_rules")
    supports = [
        row["support"] for row in stored_rows(folder.location(FREQUENT_ITEMSETS, run))
    ]
    lifts = [
        row["lift"] for row in stored_rows(folder.location(ASSOCIATION_RULES, run))
    ]
    csv_rows = stored_rows(folder.location("association_rules_csv", run))
    assert supports == sorted(supports, reverse=True)
    assert (
        lifts == sorted(lifts, reverse=True) == [float(row["lift"]) for row in csv_rows]
    )
    assert list(csv_rows[0]) == [*rules.SIDE_TEXTS, *rules.METRICS]
    assert len(lifts) == len(run_sql(shop_dir, mining_sql.ASSOCIATION_RULES))
    assert (run.figures["itemsets"], run.figures["rules"]) == (
        len(supports),
        len(lifts),
    )
    assert (
        run.figures["raw_rows"]
        > run.figures["rows_with_category"]
        > run.figures["baskets"]
        > 0
    )


def test_mining_warns_when_no_itemsets_are_frequent(spark, empty_dir, caplog):
    with caplog.at_level(logging.WARNING):
        assert mining.mine_association_rules(spark, empty_dir).isEmpty()
    assert "no set of categories is frequent" in caplog.text
