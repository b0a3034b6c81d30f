"""Association rules and the views that analysts take of them.

Rules keep the basket counts they come from, so thresholds and rankings are decided on whole numbers
and a rule never gains or loses its place through floating-point error.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_min,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    getbit,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    try_divide,
    when,
)

from shoptrail.functions.numbers import (
    INFINITY,
    exact_product,
    fraction_sort_key,
    ratio_at_least,
    ratio_or_zero,
)
from shoptrail.operators.components import connected_components
from shoptrail.operators.itemsets import MIN_SUPPORT, frequent_itemsets
from shoptrail.operators.joins import (
    get_broadcast_threshold,
    join_lookup,
    measure_size_bytes,
)
from shoptrail.operators.ranking import top_rows
from shoptrail.session import get_shuffle_partitions

MIN_LIFT = 1

# An itemset of size n yields 2**n - 2 candidate rules, so even a modest table is repartitioned.
_ONE_TASK_BYTES = 2**16

SIDES = ("antecedents", "consequents")
SIDE_TEXTS = ("antecedents_str", "consequents_str")
CORE_METRICS = ("support", "confidence", "lift")
METRICS = (
    "antecedent_support",
    "consequent_support",
    *CORE_METRICS,
    "representativity",
    "leverage",
    "conviction",
    "zhangs_metric",
    "jaccard",
    "certainty",
    "kulczynski",
)


def association_rules(
    itemsets: DataFrame, min_lift: float = MIN_LIFT, by: Sequence[str] = ()
) -> DataFrame:
    """Generate all rules with a lift of at least ``min_lift`` from frequent itemsets.

    Antecedents and consequents are non-empty and frequent, so their counts come from ``itemsets``.
    The result has all ``METRICS``, both sides as text, and exact sort keys for lift and confidence.
    """
    multi_item_df = itemsets.filter(size("itemset") > 1)
    size_bytes = measure_size_bytes(itemsets)
    if size_bytes > _ONE_TASK_BYTES:
        multi_item_df = multi_item_df.repartition(
            get_shuffle_partitions(itemsets.sparkSession), "itemset"
        )
    # Each bit of the mask indicates whether the corresponding item is an antecedent.
    max_mask = F.pow(2, size("itemset")).cast("long") - 2
    antecedents = F.filter("itemset", lambda _, index: getbit("mask", index) == 1)
    rules = (
        multi_item_df.withColumn("mask", explode(sequence(lit(1), max_mask)))
        .withColumn("antecedents", antecedents)
        .withColumn("consequents", array_except("itemset", "antecedents"))
        .select(*by, *SIDES, "baskets", "total_baskets")
    )
    can_broadcast = size_bytes <= get_broadcast_threshold(itemsets)
    for side, count_col in zip(SIDES, ("antecedent_baskets", "consequent_baskets")):
        counts_df = itemsets.select(*by, "itemset", "baskets").toDF(
            *by, side, count_col
        )
        rules = join_lookup(rules, counts_df, [*by, side], is_small=can_broadcast)

    observed = exact_product(col("baskets"), col("total_baskets"))
    expected = exact_product(col("antecedent_baskets"), col("consequent_baskets"))
    return rules.filter(ratio_at_least(observed, expected, min_lift)).withColumns(
        {
            **_metrics(excess=(observed - expected).cast("double")),
            **{
                text_col: array_join(side, ", ")
                for side, text_col in zip(SIDES, SIDE_TEXTS)
            },
            "lift_key": fraction_sort_key(col("baskets"), expected),
            "confidence_key": fraction_sort_key(
                col("baskets"), col("antecedent_baskets")
            ),
        }
    )


def _metrics(excess: Column) -> dict[str, Column]:
    """Build the rule metrics from basket counts. ``excess`` is ``leverage * total_baskets**2``."""
    joint, lhs, rhs, total = (
        col(name).cast("double")
        for name in (
            "baskets",
            "antecedent_baskets",
            "consequent_baskets",
            "total_baskets",
        )
    )
    conviction = try_divide(lhs * (total - rhs), total * (lhs - joint))
    return {
        "antecedent_support": lhs / total,
        "consequent_support": rhs / total,
        "support": joint / total,
        "confidence": joint / lhs,
        "lift": joint * total / (lhs * rhs),
        "representativity": lit(1.0),
        "leverage": excess / (total * total),
        "conviction": coalesce(conviction, lit(INFINITY)),
        "zhangs_metric": ratio_or_zero(
            excess, greatest(joint * (total - lhs), lhs * (rhs - joint))
        ),
        "jaccard": joint / (lhs + rhs - joint),
        "certainty": ratio_or_zero(excess, lhs * (total - rhs)),
        "kulczynski": (joint / lhs + joint / rhs) / 2,
    }


def mine_rules(
    baskets: DataFrame, min_support: float = MIN_SUPPORT, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Mine association rules from the frequent itemsets of ``baskets``."""
    return association_rules(frequent_itemsets(baskets, min_support), min_lift)


def single_category_rules(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mine rules with a single ``antecedent`` category and a single ``consequent`` category."""
    rules = association_rules(frequent_itemsets(baskets, max_size=2, by=by), by=by)
    return rules.withColumns(
        {"antecedent": get("antecedents", 0), "consequent": get("consequents", 0)}
    )


def pair_statistics(itemsets: DataFrame) -> DataFrame:
    """Return count, support and lift for each category pair in ``itemsets``, regardless of lift."""
    pairs_df = association_rules(itemsets.filter(size("itemset") <= 2), min_lift=0)
    return pairs_df.filter(col("antecedents") < col("consequents")).select(
        get("antecedents", 0).alias("item_a"),
        get("consequents", 0).alias("item_b"),
        "baskets",
        "support",
        "lift",
    )


def rule_sort_order() -> list[Column | str]:
    """Return the rule sort keys: descending lift, then antecedent and consequent text."""
    return [desc("lift_key"), *SIDE_TEXTS]


def top_rules(rules: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` rules by lift, which are also the weighted edges of the rule graph."""
    return top_rows(rules, rule_sort_order(), n).select(
        "position", *SIDE_TEXTS, *CORE_METRICS
    )


def filter_rules_above(rules: DataFrame, metric: str, threshold: float) -> DataFrame:
    """Return the rules whose ``metric`` is strictly above ``threshold``."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {', '.join(METRICS)}")
    return rules.filter(col(metric) > threshold)


def filter_rules_by_category(rules: DataFrame, category: str | None) -> DataFrame:
    """Return the rules containing an exact match for ``category``, with the matching ``side``."""
    code = lit(category).cast("string")
    side = coalesce(*(when(array_contains(name, code), name) for name in SIDES))
    return rules.withColumns({"category_code": code, "side": side}).filter(
        isnotnull("side")
    )


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Compute the out-degree, in-degree and maximum lift of each node (rule side) in ``edges``."""
    endpoints_df = edges.unpivot("lift", list(SIDE_TEXTS), "end", "node")
    return endpoints_df.groupBy("node").agg(
        count_if(col("end") == "antecedents_str").cast("int").alias("out_degree"),
        count_if(col("end") == "consequents_str").cast("int").alias("in_degree"),
        F.max("lift").alias("max_lift"),
    )


def find_category_bundles(rules: DataFrame) -> DataFrame:
    """Find connected components of categories linked by rules, labelled by their smallest code."""
    items = concat(*SIDES)
    edges_df = rules.select(
        explode(items).alias("node"), array_min(items).alias("neighbour")
    )
    components_df = connected_components(edges_df).toDF("category_code", "bundle")
    # The size of each window partition is bounded by the number of frequent categories.
    bundle_size = count("*").over(Window.partitionBy("bundle"))
    return components_df.withColumn("bundle_size", bundle_size.cast("int"))


def compute_rule_drift(old_rules: DataFrame, new_rules: DataFrame) -> DataFrame:
    """Compare the rules of two periods, marking each as ``kept``, ``new`` or ``gone``."""

    def prefix_metrics(rules: DataFrame, period: str) -> DataFrame:
        metrics = (
            col(name).alias(f"{period}_{name}") for name in ("confidence", "lift")
        )
        return rules.select(*SIDES, *metrics)

    joined_df = prefix_metrics(old_rules, "old").join(
        prefix_metrics(new_rules, "new"), list(SIDES), "full"
    )
    status = (
        when(isnull("old_lift"), "new")
        .when(isnull("new_lift"), "gone")
        .otherwise("kept")
    )
    return joined_df.select(
        *SIDES, status.alias("status"), *joined_df.columns[len(SIDES) :]
    )
