"""Test row numbering and quantiles across partitions against plain Python and NumPy."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from shoptrail.operators import ranking
from shoptrail.session import create_small_dataframe
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def _make_repartitioned_df(spark, rows, schema: str):
    return create_small_dataframe(spark, rows, schema).repartition(5)


def test_positions_are_consecutive_across_partitions(spark):
    values = random.Random(0).sample(range(10_000), 500)
    df = _make_repartitioned_df(spark, [(value,) for value in values], "value int")
    expected = [
        (value, position) for position, value in enumerate(sorted(values, reverse=True))
    ]
    assert_same_rows(ranking.with_position(df, [desc("value")], start=0), expected)


def test_positions_restart_per_group_regardless_of_size(spark):
    rows = [
        (group, value)
        for group, size in enumerate([1, 400, 2, 60])
        for value in range(size)
    ]
    df = _make_repartitioned_df(spark, rows, "kind int, value int")
    numbered_df = ranking.with_position_in_group(df, "kind", ["value"])
    assert_same_rows(numbered_df, [(group, value, value + 1) for group, value in rows])


@pytest.mark.parametrize("count", [3, 100])
def test_top_rows_are_numbered_consecutively_regardless_of_limit(spark, count):
    top_df = ranking.top_rows(spark.range(40, numPartitions=4), [desc("id")], count)
    assert_same_rows(
        top_df, [(40 - position, position) for position in range(1, 41)][:count]
    )


@pytest.mark.parametrize("size", [1, 2, 8, 9, 1002])
def test_exact_quantiles_match_numpy(spark, size):
    rng = random.Random(size)
    probabilities = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    rows = [
        (rng.gauss(), rng.choice([1.0] * 6 + [2.0, 7.0]), None) for _ in range(size)
    ]
    df = _make_repartitioned_df(
        spark, [*rows, (None,) * 3], "spread double, tied double, missing double"
    )
    quantiles = ranking.exact_quantiles(df, df.columns, probabilities)
    assert quantiles.pop("missing") == [None] * len(probabilities)
    for name, values in zip(("spread", "tied"), zip(*rows)):
        assert quantiles[name] == pytest.approx(np.quantile(values, probabilities))
