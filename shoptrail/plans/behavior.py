"""Visitor behaviour analytics: the conversion funnel and activity by time, category and price."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import behavior, sessions
from shoptrail.plans.common import (
    ACTIVITY_CUBE,
    DATA_SCALE,
    PREPARED_EVENTS,
    load_enriched_events,
    ensure_prepared_events,
    load_shop_activity,
    summarize_events,
)
from shoptrail.session import materialize
from shoptrail.sources.outputs import OutputFolder

__all__ = [
    "analyze_behavior",
    "funnel",
    "event_type_counts",
    "hourly_activity",
    "weekday_activity",
    "weekend_split",
    "activity_extremes",
    "top_categories",
    "category_conversion",
    "price_band_conversion",
    "category_price_conversion",
    "daily_session_funnel",
    "data_scale",
    "approx_data_scale",
]


def build_event_aggregates(events: DataFrame) -> dict[str, DataFrame]:
    """Build the two small aggregates used for all behaviour metrics, keyed by table name."""
    return {
        ACTIVITY_CUBE: behavior.build_activity_cube(events),
        DATA_SCALE: behavior.data_scale(events).drop("products"),
    }


def analyze_behavior(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the funnel, time, category and price tables, and return one row of summary metrics.

    Reads the prepared events from the output folder, writing them first if they are missing.
    """
    folder = OutputFolder(spark, output_dir)
    ensure_prepared_events(folder, data_dir)
    with folder.run("analyze_behavior") as run:
        run.write_all(build_event_aggregates(folder.read(PREPARED_EVENTS)))
        cube_df = materialize(run.read(ACTIVITY_CUBE))
        run.write_all(
            {
                "funnel": behavior.funnel(cube_df),
                "hourly_activity": behavior.hourly_activity(cube_df),
                "weekday_activity": behavior.weekday_activity(cube_df),
                "weekend_split": behavior.weekend_split(cube_df),
                "top_categories": behavior.top_categories(cube_df),
                "top_category_conversion": behavior.category_conversion(cube_df).filter(
                    "is_top"
                ),
                "price_band_conversion": behavior.price_band_conversion(cube_df),
            }
        )
    return behavior.build_summary(
        *map(run.read, (DATA_SCALE, "hourly_activity", "top_categories"))
    )


def funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view, cart and purchase counts with the conversion rates between stages."""
    return behavior.funnel(load_shop_activity(spark, data_dir))


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events by type, including types that the funnel excludes."""
    return behavior.event_type_counts(load_shop_activity(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by UTC hour of the day, in total and by funnel stage."""
    return behavior.hourly_activity(load_shop_activity(spark, data_dir, "hour"))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by UTC day of the week."""
    return behavior.weekday_activity(load_shop_activity(spark, data_dir, "weekday"))


def weekend_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and shares for weekends versus weekdays."""
    return behavior.weekend_split(load_shop_activity(spark, data_dir, "weekday"))


def activity_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom hour and weekday by event count, and price band by conversion."""
    return behavior.find_activity_extremes(
        load_shop_activity(spark, data_dir, "hour", "weekday", "band_no")
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 categories by views, by purchases and by revenue."""
    return behavior.top_categories(load_shop_activity(spark, data_dir, "category_code"))


def category_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts and view-to-purchase rate per category, flagging the 15 most viewed."""
    return behavior.category_conversion(
        load_shop_activity(spark, data_dir, "category_code")
    )


def price_band_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return funnel counts and view-to-purchase rate per price band."""
    return behavior.price_band_conversion(
        load_shop_activity(spark, data_dir, "band_no")
    )


def category_price_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rates by price band within each category, to show price sensitivity."""
    activity_df = load_shop_activity(spark, data_dir, "category_code", "band_no")
    return behavior.category_price_conversion(activity_df)


def daily_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session-level funnel, grouped by session start date."""
    metrics_df = summarize_events(
        spark, data_dir, "user_session", sessions.aggregate_session_metrics
    )
    return sessions.daily_session_funnel(metrics_df)


def data_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of cleaned events and distinct users, sessions, products and categories."""
    return behavior.data_scale(load_enriched_events(spark, data_dir))


def approx_data_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, sessions, products and categories, by day and overall."""
    return behavior.approximate_data_scale(load_enriched_events(spark, data_dir))
