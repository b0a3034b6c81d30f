"""Row numbering, top-N and exact quantiles without moving a whole table or group to one task."""

import json
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    floor,
    from_json,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from shoptrail.operators.joins import join_lookup
from shoptrail.session import materialize

QUARTILES = (0.25, 0.5, 0.75)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# Number of low bits in which monotonically_increasing_id stores the row offset within a partition.
_ROW_OFFSET_BITS = 33


def with_position(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    start: int = 1,
) -> DataFrame:
    """Sort by ``order_by`` and add a global row number beginning at ``start``.

    A distributed sort produces range partitions. The row number is the offset within a partition
    plus the sizes of all preceding partitions, so only one count per partition is collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    partition_ids = range(max(row_counts, default=0))
    offsets = list(
        accumulate((row_counts.get(i, 0) for i in partition_ids), initial=start)
    )
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    row_offset = col("_id").bitwiseAND(2**_ROW_OFFSET_BITS - 1)
    return sorted_df.withColumn(output_col, partition_offset + row_offset).drop("_id")


def with_position_in_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based row number per non-null ``group_col`` value. Supports groups of any size."""
    numbered_df = with_position(df, [group_col, *order_by], output_col)
    starts_df = materialize(
        numbered_df.groupBy(group_col).agg(F.min(output_col).alias("_start"))
    )
    return (
        join_lookup(numbered_df, starts_df, [group_col])
        .withColumn(output_col, col(output_col) - col("_start") + 1)
        .select(*numbered_df.columns)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``position``.

    Spark applies the limit in every task before the shuffle, so large groups are not fully shuffled.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows of the DataFrame with a 1-based ``position``."""
    top_df = df.orderBy(*order_by).limit(n).coalesce(1).sortWithinPartitions(*order_by)
    return top_df.withColumn("position", monotonically_increasing_id().cast("int") + 1)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float] = QUARTILES
) -> dict[str, list[float | None]]:
    """Compute each column's quantiles, interpolating linearly at 0-based position ``p * (n - 1)``.

    Spark's ``percentile`` collects all distinct values in one task. Here the count and sort are
    distributed, and only partitions containing a target rank are searched. Nulls are ignored; a
    column with no values gets ``None`` for every probability.
    """
    values_df = df.select(*(col(name).cast("double") for name in columns))
    counts_df = materialize(
        values_df.unpivot([], list(columns), "column", "value")
        .filter(isnotnull("value"))
        .groupBy("column", "value")
        .count()
        .repartitionByRange("column", "value")
        .withColumn("slice", spark_partition_id())
    )
    positions = [p * (col("rows") - 1) for p in probabilities]
    size = F.sum("count")
    column_window = Window.partitionBy("column")
    end = F.sum(size).over(column_window.orderBy("slice"))
    partition_bounds_df = counts_df.groupBy("column", "slice").agg(
        (end - size).alias("start"),
        end.alias("end"),
        F.sum(size).over(column_window).alias("rows"),
    )
    range_conditions = [pos.between(col("start") - 1, col("end")) for pos in positions]
    # At most three partitions contain or border each target position, bounding the broadcast size.
    target_partitions_df = broadcast(
        partition_bounds_df.filter(reduce(or_, range_conditions))
    )
    running_count = F.sum("count").over(
        Window.partitionBy("column", "slice").orderBy("value")
    )
    result_df = (
        counts_df.join(target_partitions_df, ["column", "slice"])
        .withColumn("up_to_here", col("start") + running_count)
        .groupBy("column", "rows")
        .agg(array(*map(_interpolate_at_position, positions)))
    )
    return dict.fromkeys(columns, [None] * len(probabilities)) | dict(
        result_df.drop("rows").collect()
    )


def _interpolate_at_position(position: Column) -> Column:
    """Build an aggregate that interpolates at a 0-based position using cumulative counts."""
    low, high = (
        F.min(when(col("up_to_here") > rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    return when(low == high, low).otherwise(low + (high - low) * (position % 1))
