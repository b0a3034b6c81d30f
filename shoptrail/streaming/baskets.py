"""Incrementally compute support and lift for category pairs as session baskets are updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from shoptrail.functions.numbers import ratio_at_least
from shoptrail.operators.baskets import session_baskets
from shoptrail.operators.itemsets import MIN_SUPPORT
from shoptrail.operators.rules import pair_statistics
from shoptrail.sources.outputs import Run
from shoptrail.streaming.runner import TriggerConfig, StreamJob

__all__ = ["stream_pair_support"]

_ITEMSET_COUNTS_SCHEMA = "itemset array<string>, baskets bigint"
_PAIRS_SCHEMA = (
    "item_a string, item_b string, baskets bigint, support double, lift double"
)


def _compute_basket_deltas(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the already ``counted`` and newly ``added`` categories of each ``current`` basket."""
    joined = current.join(
        stored.toDF("user_session", "counted"), "user_session", "left"
    )
    counted = coalesce("counted", array())
    return joined.select(counted, array_except("categories", counted)).toDF(
        "counted", "added"
    )


def _compute_itemset_count_deltas(basket_deltas: DataFrame) -> DataFrame:
    """Compute count increments for itemsets of up to two categories from basket deltas.

    Every basket contains the empty itemset, so its count is the total number of baskets.
    """
    grouped_deltas = basket_deltas.groupBy("counted", "added").agg(
        count("*").alias("baskets")
    )
    position, item = col("place"), col("item")
    prior_items = concat("counted", F.slice("added", 1, position))
    is_first_item = size(prior_items) == 0
    itemsets = concat(
        when(is_first_item, array(array())).otherwise(array()),
        array(array(item)),
        transform(prior_items, lambda prior_item: sort_array(array(item, prior_item))),
    )
    items = grouped_deltas.select("*", posexplode("added").alias("place", "item"))
    return items.select(explode(itemsets).alias("itemset"), "baskets")


def _find_frequent_pairs(counts: DataFrame) -> DataFrame:
    total = lit(counts.agg(F.max("baskets")).first()[0]).cast("long")
    frequent = counts.filter(ratio_at_least(col("baskets"), total, MIN_SUPPORT))
    return pair_statistics(frequent.withColumn("total_baskets", total))


def stream_pair_support(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain support and lift for the category pairs that occur in at least 1% of baskets.

    Each micro-batch's baskets are compared with the stored baskets, and the deltas are added to the
    stored itemset counts. That table scales with the number of categories, not events.
    """
    job = StreamJob("stream_pair_support", spark, output_dir, pace)

    def process_batch(run: Run, batch: DataFrame) -> None:
        run.upsert("baskets", batch, ["user_session"])
        deltas = _compute_basket_deltas(
            run.read("baskets"), job.current("baskets", batch.schema)
        )
        partial_counts = _compute_itemset_count_deltas(deltas).union(
            job.current("itemset_counts", _ITEMSET_COUNTS_SCHEMA)
        )
        counts = partial_counts.groupBy("itemset").agg(
            F.sum("baskets").alias("baskets")
        )
        run.write("itemset_counts", counts)
        run.write("frequent_pairs", _find_frequent_pairs(run.read("itemset_counts")))

    job.apply(session_baskets(job.read(data_dir, "shop_events")), process_batch)
    return job.current("frequent_pairs", _PAIRS_SCHEMA)
