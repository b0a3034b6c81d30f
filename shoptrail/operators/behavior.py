"""Funnel, time, category and price statistics.

All statistics aggregate the same five additive metrics, so they take an *activity* DataFrame: the
metric columns plus any dimensions. ``with_activity_metrics`` produces one such row per event. Jobs
that need several statistics pre-aggregate with ``build_activity_cube`` to scan the events only once.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from shoptrail.functions import times
from shoptrail.functions.bands import PRICE_BANDS
from shoptrail.functions.numbers import money_sum, percentage
from shoptrail.operators.events import (
    CART,
    FINGERPRINT_COLUMNS,
    PURCHASE,
    VIEW,
    has_category,
    is_event_type,
    purchase_price,
    get_valid_events,
    with_fingerprint,
    with_time_columns,
)
from shoptrail.operators.joins import combine_single_row_frames
from shoptrail.operators.ranking import top_per_group

COUNT_COLUMNS = ("events", "views", "carts", "purchases")
TOP_CATEGORIES = 15

# HyperLogLog sketches use 2**14 buckets, for a standard error of 0.8%.
SKETCH_BITS = 14


def _with_price_band(events: DataFrame) -> DataFrame:
    return events.withColumn("band_no", PRICE_BANDS.number(F.col("price")))


def _with_measures(events: DataFrame) -> DataFrame:
    return events.withColumns(
        {
            "events": lit(1),
            "views": is_event_type(VIEW).cast("int"),
            "carts": is_event_type(CART).cast("int"),
            "purchases": is_event_type(PURCHASE).cast("int"),
            "revenue": purchase_price(),
        }
    )


def with_activity_metrics(events: DataFrame) -> DataFrame:
    """Add the price band and the per-event count and revenue metrics to enriched events."""
    return _with_measures(_with_price_band(events))


def clean_activity(raw: DataFrame, *dimensions: str) -> DataFrame:
    """Return the event type, ``dimensions`` and metrics of the valid, deduplicated ``raw`` events.

    Events are deduplicated by fingerprint, so only the columns the statistic needs are shuffled.
    """
    valid = get_valid_events(with_fingerprint(raw))
    if not set(dimensions) <= set(valid.columns):
        valid = _with_price_band(with_time_columns(valid))
    projected = valid.select(
        *FINGERPRINT_COLUMNS, "event_type", purchase_price().alias("price"), *dimensions
    )
    return _with_measures(projected.distinct()).drop(*FINGERPRINT_COLUMNS, "price")


def totals() -> list[Column]:
    """Return aggregate expressions that sum the five activity metrics, defaulting to 0."""
    counts = [coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS]
    return [*counts, money_sum(F.col("revenue")).alias("revenue")]


def roll_up(activity: DataFrame, *dimensions: Column | str) -> DataFrame:
    """Sum the activity metrics by ``dimensions``."""
    return activity.groupBy(*dimensions).agg(*totals())


def build_activity_cube(events: DataFrame) -> DataFrame:
    """Aggregate events by hour, weekday, category and price band into a cube of bounded size."""
    return roll_up(
        with_activity_metrics(events), "hour", "weekday", "category_code", "band_no"
    )


def conversion_rate() -> Column:
    """Return purchases as a percentage of views, or null if there are no views."""
    return percentage(F.col("purchases"), F.col("views")).alias("conversion_pct")


def _share_of_views(count_col: str) -> Column:
    return coalesce(percentage(F.col(count_col), F.col("views")), lit(0.0))


def funnel(activity: DataFrame) -> DataFrame:
    """Count views, carts and purchases, with percentages of views and of the previous stage."""

    def build_stage(
        name: str, count_col: str, pct_of_views: Column, previous_count: Column
    ) -> Column:
        return struct(
            lit(name).alias("stage"),
            F.col(count_col).alias("events"),
            pct_of_views.alias("pct_of_views"),
            percentage(F.col(count_col), previous_count).alias("pct_of_previous"),
        )

    stages = array(
        build_stage(VIEW, "views", lit(100.0), lit(None)),
        build_stage(CART, "carts", _share_of_views("carts"), F.col("views")),
        build_stage(
            PURCHASE, "purchases", _share_of_views("purchases"), F.col("carts")
        ),
    )
    return roll_up(activity).select(inline(stages))


def event_type_counts(activity: DataFrame) -> DataFrame:
    """Count events by type, including types outside the funnel."""
    return roll_up(activity, "event_type").select("event_type", "events")


def hourly_activity(activity: DataFrame) -> DataFrame:
    """Count events by hour of the day, in total and per funnel stage."""
    at_night = times.is_night(F.col("hour")).alias("at_night")
    return roll_up(activity, "hour").select("hour", at_night, *COUNT_COLUMNS)


def weekday_activity(activity: DataFrame) -> DataFrame:
    """Count events by day of the week."""
    weekday_name = times.weekday_name(F.col("weekday")).alias("weekday_name")
    return roll_up(activity, "weekday").select("weekday", weekday_name, "events")


def weekend_split(activity: DataFrame) -> DataFrame:
    """Count weekend and weekday events, with each group's percentage of the total."""

    def build_segment(is_weekend: bool) -> Column:
        event_count = F.sum(
            when(times.is_weekend(F.col("weekday")) == is_weekend, F.col("events"))
        )
        return struct(
            lit(is_weekend).alias("is_weekend"),
            event_count.alias("events"),
            percentage(event_count, F.sum("events")).alias("share_pct"),
        )

    segments = activity.agg(
        array(build_segment(False), build_segment(True)).alias("sides")
    )
    return segments.select(inline("sides")).filter(F.col("events") > 0)


def top_categories(activity: DataFrame, top_n: int = TOP_CATEGORIES) -> DataFrame:
    """Return the top categories by views, by purchases and by revenue, breaking ties by code."""

    def build_ranking_entry(ranking: str, metric: Column, count_col: str) -> Column:
        metric = when(F.col(count_col) > 0, metric.cast("double"))
        return struct(lit(ranking).alias("ranking"), metric.alias("measure"))

    entries = array(
        build_ranking_entry("views", F.col("views"), "views"),
        build_ranking_entry("purchases", F.col("purchases"), "purchases"),
        build_ranking_entry("revenue", F.round("revenue", 2), "purchases"),
    )
    candidates = (
        roll_up(activity.filter(has_category()), "category_code")
        .select("category_code", inline(entries))
        .filter(F.col("measure").isNotNull())
    )
    ranked = top_per_group(
        candidates, ["ranking"], [desc("measure"), "category_code"], top_n
    )
    return ranked.select("ranking", "position", "category_code", "measure")


def top_categories_by_views(
    category_totals: DataFrame, group_col: str, top_n: int
) -> DataFrame:
    """Return the most viewed categories per group. Expects one row per group and category."""
    viewed = category_totals.filter(has_category() & (F.col("views") > 0))
    ranked = top_per_group(viewed, [group_col], [desc("views"), "category_code"], top_n)
    return ranked.select(
        group_col, "position", "category_code", "views", "purchases", "revenue"
    )


def category_conversion(activity: DataFrame, top_n: int = TOP_CATEGORIES) -> DataFrame:
    """Compute funnel counts and the conversion rate per category, ranked by views."""
    categories = roll_up(activity.filter(has_category()), "category_code").select(
        "category_code", "views", "carts", "purchases", conversion_rate()
    )
    # The unpartitioned window is safe: it has one row per category, regardless of event volume.
    rank = row_number().over(Window.orderBy(desc("views"), "category_code"))
    return categories.withColumn("view_rank", rank).withColumn(
        "is_top", F.col("view_rank") <= top_n
    )


def price_band_conversion(activity: DataFrame) -> DataFrame:
    """Compute funnel counts and the conversion rate per price band. Empty bands get zero counts."""
    band_numbers = activity.sparkSession.range(
        1, len(PRICE_BANDS.labels) + 1, numPartitions=1
    )
    all_bands = band_numbers.select(F.col("id").cast("int").alias("band_no"))
    banded = activity.filter(F.col("band_no").isNotNull()).select(
        "band_no", *COUNT_COLUMNS, "revenue"
    )
    return roll_up(
        banded.unionByName(all_bands, allowMissingColumns=True), "band_no"
    ).select(
        PRICE_BANDS.name(F.col("band_no")).alias("price_range"),
        "band_no",
        *COUNT_COLUMNS,
        conversion_rate(),
    )


def category_price_conversion(activity: DataFrame) -> DataFrame:
    """Compute the conversion rate per category and price band, plus the category's overall rate."""
    is_relevant = F.col("band_no").isNotNull() & (
        F.col("views") + F.col("purchases") > 0
    )
    band_totals = roll_up(
        activity.filter(has_category() & is_relevant), "category_code", "band_no"
    )
    category_window = Window.partitionBy("category_code")
    category_rate = percentage(
        F.sum("purchases").over(category_window), F.sum("views").over(category_window)
    )
    return band_totals.select(
        "category_code",
        PRICE_BANDS.name(F.col("band_no")).alias("price_range"),
        "views",
        "purchases",
        "revenue",
        conversion_rate(),
        category_rate.alias("category_conversion_pct"),
    )


def find_activity_extremes(activity: DataFrame) -> DataFrame:
    """Find the most and least active hour and weekday, and the best and worst converting price band.

    Ties are broken by the earliest hour or weekday and the lowest price band.
    """
    unpivoted = roll_up(
        activity, "hour", "weekday", F.col("band_no").alias("price_range")
    ).unpivot(
        [*COUNT_COLUMNS, "revenue"],
        ["hour", "weekday", "price_range"],
        "dimension",
        "key",
    )
    is_band = F.col("dimension") == "price_range"
    key = F.col("key")
    metric = F.col("measure")
    candidates = (
        roll_up(unpivoted, "dimension", "key")
        .withColumn(
            "label", when(is_band, PRICE_BANDS.name(key)).otherwise(key.cast("string"))
        )
        .withColumn(
            "measure", when(is_band, conversion_rate()).otherwise(F.col("events"))
        )
        .filter(key.isNotNull() & metric.isNotNull())
    )
    extremes = candidates.groupBy("dimension").agg(
        min_by(struct("label", "measure"), struct(-metric, key)).alias("highest"),
        min_by(struct("label", "measure"), struct(metric, key)).alias("lowest"),
    )
    return extremes.unpivot(
        "dimension", ["highest", "lowest"], "extreme", "winner"
    ).select("dimension", "extreme", "winner.*")


def _distinct_count_columns() -> dict[str, Column]:
    return {
        "users": F.col("user_id"),
        "sessions": F.col("user_session"),
        "products": F.col("product_id"),
        "categories": when(has_category(), F.col("category_code")),
    }


def data_scale(events: DataFrame) -> DataFrame:
    """Return one row of exact counts of events, users, sessions, products and categories."""
    distinct_counts = [
        count_distinct(col).alias(name)
        for name, col in _distinct_count_columns().items()
    ]
    return events.agg(count("*").alias("events"), *distinct_counts)


def approximate_data_scale(events: DataFrame) -> DataFrame:
    """Compute ``data_scale`` per day and for ``all`` days, using approximate distinct counts.

    The total is the union of the daily HyperLogLog sketches, so each event is sketched only once.
    """
    id_cols = _distinct_count_columns()
    daily_sketches = events.groupBy("event_date").agg(
        count("*").alias("events"),
        *(
            hll_sketch_agg(col, SKETCH_BITS).alias(name)
            for name, col in id_cols.items()
        ),
    )
    periods = explode(array(F.col("event_date").cast("string"), lit("all")))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_cols
    ]
    # Ensure the result has a total row even when the input is empty.
    zero_total = events.sparkSession.sql("SELECT 'all' AS period, 0L AS events")
    sketches = daily_sketches.withColumn("period", periods).unionByName(
        zero_total, allowMissingColumns=True
    )
    return sketches.groupBy("period").agg(F.sum("events").alias("events"), *estimates)


def build_summary(
    scale: DataFrame, hourly: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Build one row of KPIs from ``data_scale``, ``hourly_activity`` and ``top_categories``."""
    activity_summary = hourly.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in COUNT_COLUMNS[1:]),
        min_by("hour", struct(-F.col("events"), "hour")).alias("peak_hour"),
        F.max("events").alias("peak_events"),
        min_by("hour", struct("events", "hour")).alias("low_hour"),
        F.min("events").alias("low_events"),
    ).select(
        *COUNT_COLUMNS[1:],
        _share_of_views("carts").alias("cart_pct"),
        _share_of_views("purchases").alias("purchase_pct"),
        "peak_hour",
        "peak_events",
        "low_hour",
        "low_events",
    )
    aliases = {
        "views": "top_viewed",
        "purchases": "top_purchased",
        "revenue": "top_revenue",
    }
    top_ranked = rankings.filter(F.col("position") == 1).agg(
        *(
            F.max(when(F.col("ranking") == ranking, F.col("category_code"))).alias(
                alias
            )
            for ranking, alias in aliases.items()
        )
    )
    return combine_single_row_frames(
        scale.select("events", "users", "sessions", "categories"),
        activity_summary,
        top_ranked,
    )
