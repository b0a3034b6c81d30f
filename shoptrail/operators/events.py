"""Validate, deduplicate and enrich the event log."""

from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    isnan,
    lit,
    pmod,
    substring,
    weekday,
    when,
    xxhash64,
)

from shoptrail.functions import times
from shoptrail.operators.ranking import with_position
from shoptrail.operators.skew import KeySample, Transform, summarize_by
from shoptrail.session import materialize
from shoptrail.sources.schemas import EVENT_COLUMNS

VIEW, CART, PURCHASE = "view", "cart", "purchase"

FINGERPRINT_COLUMNS = ["high_bits", "low_bits"]


def is_event_type(event_type: str) -> Column:
    """Check whether the event type matches exactly, including case and whitespace."""
    return col("event_type") == event_type


def has_category() -> Column:
    """Check whether an event's category code is neither null nor empty."""
    return col("category_code") != ""


def purchase_price() -> Column:
    """Return the price for purchase events and null otherwise."""
    return when(is_event_type(PURCHASE), col("price"))


def is_complete() -> Column:
    """Check that all nine event columns are non-null and the price is not NaN. Empty strings pass."""
    return reduce(and_, (col(name).isNotNull() for name in EVENT_COLUMNS)) & ~isnan(
        "price"
    )


def has_valid_time() -> Column:
    """Check whether the raw ``event_time`` is a valid timestamp in the log's format."""
    return times.is_valid_event_time(col("event_time"))


def is_valid() -> Column:
    """Check whether a raw event is complete and has a valid timestamp."""
    return is_complete() & has_valid_time()


def get_valid_events(raw: DataFrame) -> DataFrame:
    """Return valid events with ``event_time`` cast to a timestamp. Duplicates are kept."""
    event_time = col("event_time").try_cast("timestamp")
    return raw.filter(is_valid()).withColumn("event_time", event_time)


def get_rejected_events(raw: DataFrame) -> DataFrame:
    """Return the raw rows that ``get_valid_events`` filters out, with a rejection ``reason``."""
    reason = when(is_complete(), "unreadable time").otherwise("missing value")
    return raw.filter(~is_valid()).withColumn("reason", reason)


def clean_events(raw: DataFrame) -> DataFrame:
    """Return the valid events, deduplicated on all nine event columns.

    The shuffle key is the whole row and duplicates are combined map-side, so neither a very active
    user nor a large number of identical rows can cause skew.
    """
    return get_valid_events(raw).select(*EVENT_COLUMNS).distinct()


def with_fingerprint(
    df: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Add a 128-bit fingerprint of ``columns`` as two 64-bit hashes. Assumes non-null values."""
    return df.withColumns(
        {name: xxhash64(lit(name), *columns) for name in FINGERPRINT_COLUMNS}
    )


def summarize_clean_events(raw: DataFrame, key: str, summarize: Transform) -> DataFrame:
    """Compute ``summarize(clean_events(raw))`` for an aggregation by ``key``, e.g. session or user.

    Duplicate events share the same key, so deduplication and aggregation use a single shuffle.
    """
    return summarize_by(
        raw.select(*EVENT_COLUMNS),
        key,
        lambda valid: summarize(valid.distinct()),
        get_valid_events,
    )


def with_time_columns(events: DataFrame) -> DataFrame:
    """Add the UTC calendar columns, with the partition column ``event_date`` last."""
    date = times.utc_date(col("event_time"))
    hour = times.utc_hour(col("event_time"))
    return events.withColumns(
        {
            "day": dayofmonth(date),
            "hour": hour,
            "weekday": weekday(date),
            "is_weekend": times.is_weekend(weekday(date)),
            "at_night": times.is_night(hour),
            "during_the_day": ~times.is_night(hour),
            "event_date": date,
        }
    )


def prepare_events_for_write(raw: DataFrame) -> DataFrame:
    """Clean events, add calendar columns and repartition for a date-partitioned write.

    A single shuffle co-locates duplicates and gives each task few dates, which avoids small files.
    Dates too large for one task are salted by session. Hot sessions, which include any heavily
    duplicated events, are deduplicated separately.
    """
    raw_with_date = raw.withColumn(
        "event_date", substring("event_time", 1, 10).try_cast("date")
    )
    date_sample, session_sample = KeySample.take_each(
        raw_with_date, ["event_date"], ["user_session"]
    )
    date = times.utc_date(col("event_time")).alias("event_date")
    non_hot_events = get_valid_events(raw.filter(~session_sample.is_hot)).select(
        *EVENT_COLUMNS, date
    )
    salt = pmod(F.hash("user_session"), "_salts").alias("_salt")
    salted = date_sample.with_salt_count(non_hot_events).select(
        *non_hot_events.columns, salt
    )
    deduplicated = date_sample.gather(salted, "_salt").distinct().drop("_salt")
    if session_sample.hot:
        hot_events = get_valid_events(raw.filter(session_sample.is_hot)).select(
            *EVENT_COLUMNS, date
        )
        deduplicated = deduplicated.union(
            hot_events.distinct().hint("rebalance", "event_date")
        )
    return with_time_columns(deduplicated.drop("event_date"))


def purchase_records(events: DataFrame) -> DataFrame:
    """Return the product, category and session of every purchase, ordered by session."""
    purchases = events.filter(is_event_type(PURCHASE))
    return purchases.select("product_id", "category_code", "user_session").orderBy(
        "user_session"
    )


def strided_sample(raw: DataFrame, step: int, stop: int) -> DataFrame:
    """Sample every ``step``-th of the first ``stop`` clean events in time order, from position 0."""
    # Each distinct timestamp has at least one clean event, so only the first `stop` are needed.
    # Timestamps sort correctly as strings, so later scans can skip data via predicate pushdown.
    time_counts = (
        raw.filter(is_valid())
        .groupBy("event_time")
        .count()
        .orderBy("event_time")
        .take(stop)
    )
    cumulative_counts = list(accumulate(count for _, count in time_counts))
    target_rows = 2 * stop
    while True:
        # The counts include duplicates, so advance the cutoff until enough distinct events remain.
        cutoff_index = bisect_left(cumulative_counts, target_rows)
        cutoff_time = max(
            (event_time for event_time, _ in time_counts[: cutoff_index + 1]),
            default=None,
        )
        candidates = materialize(
            clean_events(raw.filter(col("event_time") <= lit(cutoff_time)))
        )
        if cutoff_index + 1 >= len(time_counts) or candidates.count() >= stop:
            break
        target_rows = 2 * cumulative_counts[cutoff_index]
    ranked = with_position(candidates, EVENT_COLUMNS, start=0)
    is_sampled = (col("position") < stop) & (col("position") % step == 0)
    return ranked.filter(is_sampled).select("position", *EVENT_COLUMNS)
