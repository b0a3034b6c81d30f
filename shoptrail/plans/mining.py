"""Market basket analysis: frequent itemsets, association rules and recommendations."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, size

from shoptrail.operators import baskets, events, itemsets, recommendations, rules
from shoptrail.operators.itemsets import MIN_SUPPORT
from shoptrail.operators.rules import CORE_METRICS, METRICS, MIN_LIFT, SIDE_TEXTS, SIDES
from shoptrail.plans.baskets import parse_saved_baskets
from shoptrail.plans.common import (
    ASSOCIATION_RULES,
    FREQUENT_ITEMSETS,
    SESSION_BASKETS,
    load_session_categories,
    load_raw_events,
    load_session_baskets,
    load_frequent_itemsets,
    load_association_rules,
    load_session_features,
    load_segment_model,
    load_valid_events,
)
from shoptrail.session import run_concurrently, materialize
from shoptrail.sources.outputs import OutputFolder, store_result
from shoptrail.sources.tables import read_table

__all__ = [
    "mine_association_rules",
    "remine_saved_baskets",
    "order_category_rules",
    "frequent_itemsets",
    "approx_frequent_itemsets",
    "top_itemsets",
    "pair_support",
    "top_rules",
    "high_confidence_rules",
    "rules_for_category",
    "rule_graph_nodes",
    "category_bundles",
    "rule_drift",
    "rules_by_segment",
    "recommend_categories",
    "evaluate_recommendations",
    "coupon_targets",
    "copurchased_products",
]

logger = logging.getLogger(__name__)

NETWORK_RULES = 20


def mine_association_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Write session baskets, frequent itemsets and all association rules that meet ``min_lift``.

    Itemsets are sorted by descending support, and rules (with twelve metrics) by descending lift.
    Both are also exported as CSV. The input includes any deliveries already merged in the output
    folder. Returns the rules.
    """
    folder = OutputFolder(spark, output_dir)
    observations = []

    def observe_row_count(df: DataFrame, metric_name: str) -> DataFrame:
        observations.append(Observation())
        return df.observe(observations[-1], F.count("*").alias(metric_name))

    raw_df = load_session_categories(folder, data_dir)
    with folder.run("mine_association_rules", data_dir) as run:
        _, (raw_rows, rows_with_category) = run_concurrently(
            spark,
            partial(
                run.write,
                SESSION_BASKETS,
                observe_row_count(baskets.session_baskets(raw_df), "baskets"),
            ),
            raw_df.agg(F.count("*"), count_if(events.has_category())).first,
        )
        itemsets_df = itemsets.frequent_itemsets(run.read(SESSION_BASKETS), min_support)
        rules_df = materialize(rules.association_rules(itemsets_df, min_lift))
        sorted_itemsets_df = itemsets.sort_by_support_desc(itemsets_df)
        sorted_rules_df = rules_df.orderBy(*rules.rule_sort_order())
        run_concurrently(
            spark,
            partial(
                run.write,
                FREQUENT_ITEMSETS,
                observe_row_count(sorted_itemsets_df, "itemsets"),
            ),
            partial(
                run.write,
                ASSOCIATION_RULES,
                observe_row_count(sorted_rules_df, "rules"),
            ),
            partial(
                run.export_csv,
                "frequent_itemsets_csv",
                sorted_itemsets_df.select("itemset", "support"),
            ),
            partial(
                run.export_csv,
                "association_rules_csv",
                sorted_rules_df.select(*SIDE_TEXTS, *METRICS),
            ),
        )
        run.report(raw_rows=raw_rows, rows_with_category=rows_with_category)
        for observation in observations:
            run.report(**observation.get)
        if run.record.figures["itemsets"] == 0:
            logger.warning(
                "no set of categories is frequent, so the itemsets and rules are empty"
            )
    return run.read(ASSOCIATION_RULES).select(*SIDES, *METRICS, *SIDE_TEXTS)


def _select_sorted_rules(found: DataFrame) -> DataFrame:
    return found.orderBy(*rules.rule_sort_order()).select(*SIDES, *CORE_METRICS)


def remine_saved_baskets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Parse a saved basket file, quarantine malformed rows, and write its baskets and rules."""
    saved_df = read_table(spark, data_dir, "saved_baskets")
    with OutputFolder(spark, output_dir).run("remine_saved_baskets") as run:
        run.write_all(
            {
                "parsed_saved_baskets": baskets.parse_saved_baskets(saved_df),
                "quarantined_saved_baskets": baskets.get_malformed_saved_baskets(
                    saved_df
                ),
            }
        )
        rules_df = rules.mine_rules(
            run.read("parsed_saved_baskets"), min_support, min_lift
        )
        run.write("saved_basket_rules", _select_sorted_rules(rules_df))
    return run.read("saved_basket_rules")


def order_category_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
    min_lift: float = MIN_LIFT,
) -> DataFrame:
    """Write frequent itemsets and rules for product categories, using one basket per order."""
    lines_df = read_table(spark, data_dir, "shop_orders")
    itemsets_df = itemsets.frequent_itemsets(
        baskets.order_baskets(lines_df), min_support
    )
    with OutputFolder(spark, output_dir).run("order_category_rules") as run:
        run.write_all(
            {
                "order_itemsets": itemsets.sort_by_support_desc(itemsets_df),
                "order_rules": _select_sorted_rules(
                    rules.association_rules(itemsets_df, min_lift)
                ),
            }
        )
    return run.read("order_rules")


def frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Write the category itemsets that meet ``min_support`` (default: 1% of session baskets)."""
    itemsets_df = itemsets.frequent_itemsets(
        load_session_baskets(spark, data_dir), min_support
    )
    sorted_itemsets_df = itemsets.sort_by_support_desc(itemsets_df)
    stored_df = store_result(
        "frequent_itemsets", FREQUENT_ITEMSETS, sorted_itemsets_df, output_dir
    )
    return stored_df.drop("total_baskets")


def approx_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    absolute_error: float = 0.002,
    relative_error: float = 0.05,
) -> DataFrame:
    """Estimate frequent itemsets from a sample of sessions, as a quick preview of a full run.

    The sample is sized so that every support estimate is within the larger of the two error bounds.
    Only itemsets within that margin of ``min_support`` can be false positives or false negatives.
    """
    sample_size = baskets.required_sample_size(absolute_error, relative_error)
    sample_df = baskets.sample_session_baskets(
        load_raw_events(spark, data_dir), sample_size
    )
    return itemsets.frequent_itemsets(sample_df, min_support).select(
        "itemset", "support"
    )


def top_itemsets(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the ``count`` most frequent category itemsets."""
    top_itemsets_df = itemsets.top_itemsets(
        load_frequent_itemsets(spark, data_dir), count
    )
    return top_itemsets_df.select("position", "itemset", "support")


def pair_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, support and lift for all co-occurring category pairs, regardless of support."""
    itemsets_df = itemsets.frequent_itemsets(
        load_session_baskets(spark, data_dir), min_support=0, max_size=2
    )
    return rules.pair_statistics(itemsets_df)


def top_rules(
    spark: SparkSession, data_dir: str, count: int = NETWORK_RULES
) -> DataFrame:
    """Return the rules with the highest lift, which form the weighted edges of the rule graph."""
    return rules.top_rules(load_association_rules(spark, data_dir), count)


def rule_graph_nodes(
    spark: SparkSession, data_dir: str, count: int = NETWORK_RULES
) -> DataFrame:
    """Return the nodes of the rule graph with their in-degree, out-degree and maximum lift."""
    return rules.graph_nodes(top_rules(spark, data_dir, count))


def high_confidence_rules(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return the rules whose confidence exceeds ``threshold``."""
    rules_df = load_association_rules(spark, data_dir)
    return rules.filter_rules_above(rules_df, "confidence", threshold).select(
        *SIDES, *CORE_METRICS
    )


def rules_for_category(
    spark: SparkSession, data_dir: str, category: str | None = None
) -> DataFrame:
    """Return the rules that contain ``category``, which defaults to the most frequent category."""
    itemsets_df = load_frequent_itemsets(spark, data_dir)
    if category is None:
        top_row = itemsets.sort_by_support_desc(
            itemsets_df.filter(size("itemset") == 1)
        ).first()
        category = top_row.itemset[0] if top_row else None
    rules_df = rules.filter_rules_by_category(
        rules.association_rules(itemsets_df), category
    )
    return rules_df.select(*SIDES, *CORE_METRICS, "category_code", "side")


def category_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of categories linked by rules, as candidate bundle offers."""
    return rules.find_category_bundles(load_association_rules(spark, data_dir))


def rule_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rules from saved historical baskets with current rules: kept, gone or new."""
    old_rules_df, new_rules_df = run_concurrently(
        spark,
        partial(rules.mine_rules, parse_saved_baskets(spark, data_dir)),
        partial(load_association_rules, spark, data_dir),
    )
    return rules.compute_rule_drift(old_rules_df, new_rules_df)


def rules_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine category-to-category rules per segment of the stored model, for targeted offers."""
    labelled_df = load_segment_model(spark, data_dir).assign(
        load_session_features(spark, data_dir)
    )
    segment_baskets_df = load_session_baskets(spark, data_dir).join(
        labelled_df, "user_session"
    )
    return rules.single_category_rules(segment_baskets_df, by=["cluster_id"]).select(
        "cluster_id", "antecedent", "consequent", "baskets", *CORE_METRICS
    )


def recommend_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rule-based recommendations for each session, excluding categories already in it."""
    raw_df = load_raw_events(spark, data_dir)
    sessions_df = materialize(
        baskets.collect_category_sets(raw_df, "user_session", "category_code")
    )
    rules_df = rules.mine_rules(baskets.filter_multi_category_sets(sessions_df))
    recommendations_df = recommendations.recommend_categories(sessions_df, rules_df)
    return store_result(
        "recommend_categories",
        "category_recommendations",
        recommendations_df,
        output_dir,
    )


def evaluate_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write evaluation metrics for rules from saved historical baskets and a popularity baseline.

    Uses leave-one-out evaluation: each category in each current basket is held out in turn and
    predicted from the remaining categories.
    """
    train_df = materialize(parse_saved_baskets(spark, data_dir))
    test_df = load_session_baskets(spark, data_dir)
    scores_df = recommendations.evaluate(test_df, train_df, rules.mine_rules(train_df))
    return store_result(
        "evaluate_recommendations", "recommendation_scores", scores_df, output_dir
    )


def coupon_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the buyers to target with coupons for categories associated with their purchases."""
    rules_df = rules.single_category_rules(load_session_baskets(spark, data_dir))
    targets_df = recommendations.coupon_targets(
        load_valid_events(spark, data_dir), rules_df
    )
    return store_result("coupon_targets", "coupon_targets", targets_df, output_dir)


def copurchased_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's same-session co-purchases, for product page recommendations."""
    return recommendations.copurchased_products(load_valid_events(spark, data_dir))
