"""Boundary-value tests for column expressions, compared against plain Python."""

import random
from datetime import UTC, datetime, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shoptrail.functions import bands, numbers, text, times
from shoptrail.session import create_small_dataframe
from tests.comparison import collect_rows

NAN, INF = float("nan"), float("inf")


def _apply_column_function(spark, function, values, data_type: str) -> list:
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.utc_date, datetime.date),
        (times.utc_hour, lambda ts: ts.hour),
        (times.utc_hour_start, lambda ts: datetime(*ts.timetuple()[:4])),
        (times.format_utc_timestamp, "{:%Y-%m-%d %H:%M:%S}".format),
        (times.format_utc_file_timestamp, "{:%Y%m%d_%H%M%S_%f}".format),
    ],
)
def test_time_functions_use_utc_around_epoch_and_dst_transitions(
    spark, function, expected
):
    step = timedelta(minutes=30, microseconds=-1)
    days = [(1969, 12, 31), (2025, 3, 9), (2025, 11, 2), (9999, 12, 29)]
    timestamps = [
        datetime(*day, tzinfo=UTC) + i * step for day in days for i in range(60)
    ]
    assert _apply_column_function(spark, function, timestamps, "timestamp") == list(
        map(expected, timestamps)
    )


def test_price_band_includes_lower_bound_and_excludes_upper_bound(spark):
    labels = {-0.01: None, 0.0: "0-50", 49.99: "0-50", 50.0: "50-100", 5000.0: "5000+"}
    labels |= {INF: None, NAN: None, None: None}
    assert _apply_column_function(
        spark, bands.PRICE_BANDS.label, labels, "double"
    ) == list(labels.values())


@pytest.mark.parametrize("partitions", [1, 7])
def test_money_sum_is_exact_regardless_of_partitioning(spark, partitions):
    prices_df = spark.range(100_000, numPartitions=partitions).select(
        lit(0.1).alias("price")
    )
    float_sum, exact_sum = prices_df.agg(
        F.sum("price"), numbers.money_sum(col("price"))
    ).first()
    assert float_sum != exact_sum == 10_000.0


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    rng = random.Random(0)
    pairs = [
        (10**17 + rng.randrange(9), 3 * 10**17 + rng.randrange(27)) for _ in range(100)
    ]
    df = create_small_dataframe(spark, pairs, "above long, below long")
    sorted_df = df.orderBy(numbers.fraction_sort_key(col("above"), col("below")))
    fractions = [Fraction(*pair) for pair in collect_rows(sorted_df)]
    assert fractions == sorted(fractions) and len(set(map(float, fractions))) < 5


def test_list_literal_round_trips_supported_items(spark):
    lists = [
        [],
        [""],
        ["a", "a"],
        ["it's", 'say "hi"'],
        ["a, b", "['c']", " "],
        ["two\nlines"],
    ]

    def round_trip(items):
        literal = text.format_list_literal(items)
        return when(text.is_list_literal(literal), text.parse_list_literal(literal))

    assert _apply_column_function(spark, round_trip, lists, "array<string>") == list(
        map(tuple, lists)
    )


def test_very_long_strings_are_fully_parsed(spark):
    count = 200_000
    literal = str(["code"] * count)
    record = ",".join(['"a""b"'] * count)
    assert _apply_column_function(
        spark, text.is_list_literal, [literal, literal[:-1]], "string"
    ) == [True, False]
    assert _apply_column_function(spark, text.split_fields, [record], "string") == [
        ('a"b',) * count
    ]
    assert _apply_column_function(
        spark, text.has_unclosed_quote, [record, record[:-1]], "string"
    ) == [False, True]
