"""Feature standardisation, so that all features have equal weight in distance calculations."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    when,
)

from shoptrail.functions.numbers import finite_or_zero
from shoptrail.session import create_small_dataframe


@dataclass(frozen=True)
class Scaler:
    """Scales features as ``(value - mean) / scale``, treating missing or infinite values as 0."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Fit each feature's mean and scale (population standard deviation, or 1 if constant).

        MLlib's scaler uses the sample standard deviation and only supports vector columns.
        """
        means, scales = [], []
        for name in features:
            value = finite_or_zero(col(name))
            # Merging partial aggregates can give a constant feature a stddev of 1e-17 instead of 0.
            has_variance = F.min(value) < F.max(value)
            means.append(
                coalesce(when(has_variance, avg(value)), F.min(value), lit(0.0))
            )
            scales.append(when(has_variance, stddev_pop(value)).otherwise(1.0))
        stats = df.agg(
            array(*means).alias("means"), array(*scales).alias("scales")
        ).first()
        return cls(tuple(features), tuple(stats.means), tuple(stats.scales))

    def columns(self) -> dict[str, Column]:
        """Return the standardised column expression for each feature."""
        # Spark marks every division as nullable; coalesce avoids null checks downstream.
        return {
            name: coalesce((finite_or_zero(col(name)) - mean) / scale, lit(0.0))
            for name, mean, scale in zip(self.features, self.means, self.scales)
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardised values."""
        return df.withColumns(self.columns())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaler parameters as a DataFrame with one row per feature."""
        rows = zip(self.features, self.means, self.scales)
        return create_small_dataframe(
            spark, rows, "feature string, feature_mean double, feature_scale double"
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Return the scaler parameters and the scaled mean and stddev of ``df`` (to 4 decimals)."""
        feature_stats = [
            struct(
                lit(name).alias("feature"),
                lit(mean).alias("feature_mean"),
                lit(scale).alias("feature_scale"),
                F.round(avg(name), 4).alias("scaled_mean"),
                F.round(stddev_pop(name), 4).alias("scaled_std"),
            )
            for name, mean, scale in zip(self.features, self.means, self.scales)
        ]
        stats_df = self.transform(df).agg(array(*feature_stats).alias("checks"))
        return stats_df.select(inline("checks")).filter(isnotnull("scaled_mean"))
