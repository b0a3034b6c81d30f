"""Association-based recommendations, coupon targeting and co-purchase analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    array_remove,
    arrays_overlap,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    nullifzero,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.numbers import ratio_or_zero
from shoptrail.operators.baskets import collect_category_sets
from shoptrail.operators.events import PURCHASE, is_event_type
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import with_position, with_position_in_group
from shoptrail.operators.rules import SIDES
from shoptrail.session import materialize, get_shuffle_partitions

# Sessions with more purchased products than this are split into blocks of about this size.
PRODUCTS_PER_BLOCK = 256

# Products that may have more co-purchased products than this are ranked with a distributed sort.
PARTNERS_PER_TASK = 1_000_000


def recommend_categories(sessions: DataFrame, rules: DataFrame) -> DataFrame:
    """Recommend categories for each session, ranked by lift. ``sessions`` must be materialized.

    Sessions with the same ``categories`` get the same recommendations, so the rules are applied
    once per distinct set and the results are joined back to the sessions.
    """
    recs_df = materialize(
        _rank_recommendations(sessions.select("categories").distinct(), rules)
    )
    return (
        join_lookup(sessions, recs_df, ["categories"])
        .select("user_session", posexplode("offers").alias("place", "offer"))
        .withColumn("position", col("place") + 1)
        .select("user_session", "offer.category_code", "offer.lift", "position")
    )


def _rank_recommendations(category_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ranked ``offers`` for each set of ``categories``, at most one per frequent category.

    A rule applies if the set contains all of its antecedents and none of its consequents. The first
    antecedent is the join key, so each set is checked only against rules that could match.
    """
    ranked_rules_df = with_position(
        rules.select(
            *SIDES, "lift", "lift_key", explode("consequents").alias("category_code")
        ),
        [desc("lift_key"), "category_code"],
        "preference",
    )
    keyed_rules_df = ranked_rules_df.drop("lift_key").withColumn(
        "anchor", get("antecedents", 0)
    )
    keyed_sets_df = category_sets.withColumn("anchor", explode("categories"))
    has_antecedents = size(array_except("antecedents", "categories")) == 0
    ranked_recs = sort_array(
        collect_list(struct("preference", "category_code", "lift"))
    )
    return (
        join_lookup(keyed_sets_df, keyed_rules_df, ["anchor"])
        .filter(has_antecedents & ~arrays_overlap("consequents", "categories"))
        .groupBy("categories", "category_code")
        .agg(F.max("lift").alias("lift"), F.min("preference").alias("preference"))
        .groupBy("categories")
        .agg(ranked_recs.alias("offers"))
    )


def evaluate(
    test_baskets: DataFrame, train_baskets: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute leave-one-out hit rates per category for ``rules`` and a popularity baseline.

    Popularity comes from ``train_baskets``. Test baskets are deduplicated and weighted by count.
    """
    deduped_df = materialize(
        test_baskets.groupBy("categories").agg(count("*").alias("copies"))
    )
    trials = deduped_df.withColumn("category_code", explode("categories"))
    outcomes_df = _evaluate_rule_strategy(trials, rules).unionByName(
        _evaluate_popularity_strategy(trials, train_baskets)
    )
    rank, weight = col("rank"), col("copies")

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, weight).otherwise(0))

    return outcomes_df.groupBy("strategy", "category_code").agg(
        F.sum(weight).alias("trials"),
        weighted_count_if(col("is_served")).alias("served"),
        weighted_count_if(rank == 1).alias("hits_at_1"),
        weighted_count_if(rank <= 5).alias("hits_at_5"),
        ratio_or_zero(F.sum(weight / rank), F.sum(weight)).alias(
            "mean_reciprocal_rank"
        ),
    )


def _select_trial_outcomes(
    trials: DataFrame, strategy: str, is_served: Column, rank: Column
) -> DataFrame:
    columns = {"strategy": lit(strategy), "is_served": is_served, "rank": rank}
    return trials.withColumns(columns).select("category_code", "copies", *columns)


def _evaluate_rule_strategy(trials: DataFrame, rules: DataFrame) -> DataFrame:
    observed_df = trials.withColumn(
        "categories", array_remove("categories", col("category_code"))
    )
    recs_df = _rank_recommendations(observed_df.select("categories").distinct(), rules)
    rank = nullifzero(array_position("offers.category_code", col("category_code")))
    # Join skew is bounded: each set of observed categories has at most one trial per shop category.
    return _select_trial_outcomes(
        observed_df.join(recs_df, "categories", "left"),
        "rules",
        isnotnull("offers"),
        rank,
    )


def _evaluate_popularity_strategy(
    trials: DataFrame, train_baskets: DataFrame
) -> DataFrame:
    """Rank each held-out category by popularity, excluding the basket's observed categories."""
    by_category = train_baskets.select(
        explode("categories").alias("category_code")
    ).groupBy("category_code")
    popularity_df = with_position(
        by_category.count(), [desc("count"), "category_code"], "place"
    )
    basket_window = Window.partitionBy("categories")
    global_rank = col("place")
    num_observed_ahead = count(global_rank).over(basket_window.orderBy(global_rank)) - 1
    num_observed_ranked = count(global_rank).over(
        basket_window
    ) - global_rank.isNotNull().cast("int")
    ranked_df = join_lookup(trials, popularity_df, ["category_code"], "left")
    return _select_trial_outcomes(
        ranked_df,
        "popular",
        num_observed_ranked < popularity_df.count(),
        global_rank - num_observed_ahead,
    )


def coupon_targets(events: DataFrame, single_category_rules: DataFrame) -> DataFrame:
    """Recommend unpurchased categories to each buyer using the highest-confidence matching rule."""
    ranked_rules_df = with_position(
        single_category_rules, [desc("confidence_key"), "antecedent"], "preference"
    ).select(
        col("antecedent").alias("bought_code"),
        col("consequent").alias("category_code"),
        "confidence",
        "lift",
        "preference",
    )
    buyers_df = collect_category_sets(
        events.filter(is_event_type(PURCHASE)), "user_id", "category_code"
    )
    purchases_df = buyers_df.withColumn("bought_code", explode("categories"))
    return (
        join_lookup(purchases_df, ranked_rules_df, ["bought_code"])
        .filter(~array_contains("categories", col("category_code")))
        .groupBy("user_id", "category_code")
        .agg(
            min_by(struct("bought_code", "confidence", "lift"), "preference").alias(
                "rule"
            )
        )
        .select("user_id", "category_code", "rule.*")
    )


def copurchased_products(
    events: DataFrame,
    block_size: int = PRODUCTS_PER_BLOCK,
    partners_per_task: int = PARTNERS_PER_TASK,
) -> DataFrame:
    """For each product, rank all products purchased in the same sessions by descending frequency.

    All pairs are returned, so the output is quadratic in the largest purchase. The work is
    proportional to the output and evenly distributed; see ``_product_tiles``. Product counts are
    attached before pairing to avoid a join on the pairs.
    """
    purchases_df = materialize(
        events.filter(is_event_type(PURCHASE))
        .select("user_session", "product_id")
        .distinct()
    )
    session_sizes_df = materialize(purchases_df.groupBy("user_session").count())
    product_stats_df = materialize(
        join_lookup(purchases_df, session_sizes_df, ["user_session"])
        .groupBy("product_id")
        .agg(
            count("*").alias("buyers"),
            (F.sum("count") > partners_per_task).alias("is_hot"),
        )
    )
    enriched_df = join_lookup(purchases_df, product_stats_df, ["product_id"])
    enriched_df = enriched_df.select(
        "user_session", struct(*product_stats_df.columns).alias("product")
    )
    pairs_df = (
        _product_tiles(enriched_df, session_sizes_df, block_size)
        .select("copies", "others", inline("products"))
        .select(
            "*",
            inline("others").alias("other_product_id", "other_buyers", "other_is_hot"),
        )
        .filter(col("product_id") != col("other_product_id"))
        .groupBy(*product_stats_df.columns, "other_product_id", "other_buyers")
        .agg(F.sum("copies").alias("sessions"))
    )
    order_by = [desc("sessions"), "other_product_id"]
    position = row_number().over(Window.partitionBy("product_id").orderBy(*order_by))
    ranked_df = pairs_df.filter(~col("is_hot")).withColumn("position", position)
    if not product_stats_df.filter("is_hot").isEmpty():
        skewed_df = with_position_in_group(
            pairs_df.filter("is_hot"), "product_id", order_by
        )
        ranked_df = ranked_df.union(skewed_df)

    confidence = col("sessions") / col("buyers")
    return ranked_df.select(
        "product_id",
        "other_product_id",
        "sessions",
        confidence.alias("confidence"),
        (confidence * session_sizes_df.count() / col("other_buyers")).alias("lift"),
        col("position").cast("int"),
    )


def _product_tiles(
    purchases: DataFrame, session_sizes: DataFrame, block_size: int
) -> DataFrame:
    """Split each session's product cross join into tiles (products, others, copies).

    A regular session is a single tile. A large one is hashed into blocks, and each pair of blocks
    is a tile that any task can process. Tiles are deduplicated and counted before being exploded.
    """
    large_sessions_df = session_sizes.filter(col("count") > block_size).select(
        "user_session", ceil(col("count") / block_size).alias("blocks")
    )
    blocks_df = (
        join_lookup(purchases, large_sessions_df, ["user_session"], "left")
        .fillna({"blocks": 1})
        .withColumn("block", pmod(xxhash64("product"), "blocks"))
        .groupBy("user_session", "blocks", "block")
        .agg(sort_array(collect_list("product")).alias("products"))
    )
    single_block_df = blocks_df.filter((col("blocks") == 1) & (size("products") > 1))
    other_block_id = explode(sequence(lit(0), col("blocks") - 1))
    multi_block_df = blocks_df.filter(col("blocks") > 1)
    replicated_df = multi_block_df.select(
        "user_session", "block", other_block_id, "products"
    )
    left_df = replicated_df.toDF("user_session", "row", "column", "products")
    right_df = replicated_df.toDF("user_session", "column", "row", "others")
    joined_df = left_df.join(right_df.hint("merge"), ["user_session", "row", "column"])
    tiles_df = joined_df.select("products", "others").union(
        single_block_df.select("products", "products")
    )
    deduped_df = tiles_df.groupBy("products", "others").agg(count("*").alias("copies"))
    # Tiles are small until exploded, so Spark must not coalesce them into a few partitions. Use a
    # hash because Spark would optimise away a repartition on the preceding groupBy keys.
    num_partitions = get_shuffle_partitions(purchases.sparkSession)
    return deduped_df.repartition(num_partitions, xxhash64("products", "others"))
