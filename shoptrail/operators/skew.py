"""Hot key detection and skew mitigation, so that no hot key is processed by a single task.

Sampling only selects the execution path for a key. Both paths process every row they receive, so a
misclassified key affects performance but never correctness.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, lit, posexplode, xxhash64

from shoptrail.session import get_shuffle_partitions, create_small_dataframe

# Keys with fewer rows than this setting are not considered hot, regardless of their share.
HOT_KEY_ROWS_SETTING = "spark.shoptrail.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# The sample fraction is chosen to yield this many rows for a key at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 20

# Salt buckets are hash partitioned, so each task needs several to balance the load. However, each
# bucket may become an output file, so it should be several times the hot key threshold in size.
_PARTS_PER_TASK = 8
_MIN_PART_SIZE = 4

# Target rows per aggregation task. The task count is capped at _MAX_SUMMARY_TASKS or the session's
# shuffle partition count, whichever is larger.
SUMMARY_ROWS_PER_TASK = 150_000
_MAX_SUMMARY_TASKS = 2000

Transform = Callable[[DataFrame], DataFrame]


def _get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


@dataclass(frozen=True)
class KeySample:
    """A table's estimated row count (``rows``) and each hot key's row share by hash (``hot``).

    A key is hot if it has more than half the average rows per task. There are therefore at most
    twice as many hot keys as tasks, which bounds the data collected or broadcast here.
    """

    key: tuple[str, ...]
    rows: int
    hot: dict[int, float]

    @classmethod
    def take(cls, df: DataFrame, *key: str) -> "KeySample":
        """Sample the ``key`` columns of ``df``."""
        return cls.take_each(df, key)[0]

    @classmethod
    def take_each(cls, df: DataFrame, *keys: Sequence[str]) -> list["KeySample"]:
        """Sample several keys of ``df`` in one scan."""
        spark = df.sparkSession
        fraction = min(_SAMPLES_PER_HOT_KEY / _get_hot_key_threshold(spark), 1.0)
        sample_df = df.select(*{name: None for key in keys for name in key}).sample(
            fraction, seed=0
        )
        hashes = posexplode(array(*(xxhash64(*key) for key in keys))).alias(
            "kind", "hash"
        )
        counts_df = sample_df.select(hashes).groupBy("kind", "hash").count()
        count_col = col("count")
        total_df = counts_df.agg(
            (F.sum(count_col) / len(keys)).cast("long").alias("count")
        )
        skew_threshold = total_df.scalar() / get_shuffle_partitions(spark) / 2
        hot_df = counts_df.filter(
            (count_col >= _SAMPLES_PER_HOT_KEY) & (count_col > skew_threshold)
        )
        # The total is collected as the row whose kind is null.
        counts_by_key = defaultdict(dict)
        for key_index, key_hash, count in hot_df.unionByName(
            total_df, allowMissingColumns=True
        ).collect():
            counts_by_key[key_index][key_hash] = count
        sample_size = counts_by_key[None][None] or 0
        shares = (
            {h: n / sample_size for h, n in counts_by_key[i].items()}
            for i in range(len(keys))
        )
        return [
            cls(tuple(key), round(sample_size / fraction), hot)
            for key, hot in zip(keys, shares)
        ]

    @property
    def is_hot(self) -> Column:
        """Whether a row has one of the hot keys."""
        return xxhash64(*self.key).isin(list(self.hot))

    def with_salt_count(self, df: DataFrame) -> DataFrame:
        """Add ``_salts``, the number of salt buckets for each row's key (1 for non-hot keys)."""
        if not self.hot:
            return df.withColumn("_salts", lit(1))
        spark = df.sparkSession
        num_buckets = min(
            _PARTS_PER_TASK * get_shuffle_partitions(spark),
            self.rows / (_MIN_PART_SIZE * _get_hot_key_threshold(spark)),
        )
        salt_counts = [
            (key_hash, math.ceil(share * num_buckets))
            for key_hash, share in self.hot.items()
        ]
        salts_df = broadcast(
            create_small_dataframe(spark, salt_counts, "_hash bigint, _salts int")
        )
        joined_df = df.withColumn("_hash", xxhash64(*self.key)).join(
            salts_df, "_hash", "left"
        )
        return joined_df.drop("_hash").fillna({"_salts": 1})

    def gather(self, df: DataFrame, *salt_cols: str) -> DataFrame:
        """Repartition by the key columns and any ``salt_cols``.

        Spark sizes partitions by compressed bytes, which leaves too many rows in a task that holds
        several aggregation hash tables at once. Large tables are therefore sized by row count.
        """
        spark = df.sparkSession
        max_partitions = max(_MAX_SUMMARY_TASKS, get_shuffle_partitions(spark))
        num_partitions = min(self.rows // SUMMARY_ROWS_PER_TASK, max_partitions)
        if num_partitions < spark.sparkContext.defaultParallelism:
            return df.repartition(*self.key, *salt_cols)
        return df.repartition(num_partitions, *self.key, *salt_cols)


def summarize_by(
    rows: DataFrame,
    key: str,
    summarize: Transform,
    prepare: Transform = lambda rows: rows,
) -> DataFrame:
    """Compute ``summarize(prepare(rows))``, where every aggregation groups by at least ``key``.

    Non-hot keys are repartitioned by ``key`` once, so the aggregations need no further shuffle.
    Hot keys use the aggregations' own shuffles instead, which have finer-grained keys and map-side
    aggregation. ``prepare`` is a row-wise transform applied before any shuffle.
    """
    sample = KeySample.take(rows, key)
    non_hot_summary_df = summarize(sample.gather(prepare(rows.filter(~sample.is_hot))))
    if not sample.hot:
        return non_hot_summary_df
    return non_hot_summary_df.union(summarize(prepare(rows.filter(sample.is_hot))))
