"""Data quality and descriptive statistics. Each table is profiled in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnan,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from shoptrail.functions.numbers import finite_or_null, finite_or_zero
from shoptrail.operators import events
from shoptrail.operators.baskets import session_baskets
from shoptrail.operators.ranking import QUANTILE_ACCURACY, QUARTILES, exact_quantiles
from shoptrail.sources.schemas import EVENT_COLUMNS


def missing_counts(df: DataFrame) -> list[Column]:
    """Return aggregates counting the nulls and NaNs in each column, aliased to the column name."""
    counts = []
    for name, data_type in df.dtypes:
        is_nan = isnan(name) if data_type in ("float", "double") else lit(False)
        counts.append(count_if(isnull(name) | is_nan).alias(name))
    return counts


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: its place and type, the table's shape, and its missing values."""
    missing = struct(*missing_counts(df)).alias("missing")
    counts_df = df.agg(count("*").alias("rows"), missing)
    column_profiles = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("position"),
            lit(data_type).alias("data_type"),
            col("rows").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
            col("missing")[name].alias("missing"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return counts_df.select(inline(array(*column_profiles)))


def cleaning_audit(raw_events: DataFrame) -> DataFrame:
    """Return the row count after each stage of event cleaning and basket building."""

    def count_raw_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("copies"))), lit(0))

    stage_counts = (
        raw_events.groupBy(*EVENT_COLUMNS)
        .agg(count("*").alias("copies"))
        .agg(
            count_raw_rows(lit(True)).alias("raw"),
            count_raw_rows(events.is_complete()).alias("complete"),
            count_if(events.is_complete()).alias("distinct"),
            count_if(events.is_complete() & events.has_valid_time()).alias("clean"),
            count_raw_rows(events.has_category()).alias("with_category"),
        )
    )
    basket_count = session_baskets(raw_events).agg(lit("baskets"), count("*"))
    return stage_counts.unpivot([], None, "stage", "row_count").union(basket_count)


def impute_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to double and impute null, NaN and infinite values with 0.

    The added ``replaced`` column counts the imputed values in each row.
    """
    imputed_count = sum(
        finite_or_null(col(name)).isNull().cast("int") for name in columns
    )
    return df.withColumn("replaced", imputed_count).withColumns(
        {name: finite_or_zero(col(name)) for name in columns}
    )


def describe(
    df: DataFrame, columns: Sequence[str], count_alias: str = "rows"
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles.

    ``df`` is scanned twice, so it should be persisted or materialized.
    """
    quartiles = exact_quantiles(df, columns)
    column_stats = [
        struct(
            lit(name).alias("feature"),
            count(name).alias(count_alias),
            avg(name).alias("mean"),
            stddev_samp(name).alias("std"),
            F.min(name).cast("double").alias("minimum"),
            *(
                lit(value).cast("double").alias(f"p{quantile * 100:.0f}")
                for quantile, value in zip(QUARTILES, quartiles[name])
            ),
            F.max(name).cast("double").alias("maximum"),
        )
        for name in columns
    ]
    return df.agg(array(*column_stats).alias("features")).select(inline("features"))


def approximate_quartiles(
    df: DataFrame, columns: Sequence[str], count_alias: str = "rows"
) -> DataFrame:
    """Estimate each column's quartiles using fixed-size sketches that merge across tasks."""
    sketches = [
        struct(
            lit(name).alias("feature"),
            count(name).alias(count_alias),
            percentile_approx(
                col(name).cast("double"), QUARTILES, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        for name in columns
    ]
    return (
        df.agg(array(*sketches).alias("features"))
        .select(inline("features"))
        .select("*", posexplode("estimates").alias("index", "estimate"))
        .select(
            "feature",
            ((col("index") + 1) * 25).alias("percentile"),
            count_alias,
            "estimate",
        )
    )
