"""Helpers for comparing Spark results with expected rows from DuckDB or plain Python."""

import math
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.session import run_concurrently


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).arrow().read_all()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as nested tuples, with timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return [
        _normalize_value(row)
        for row in (result.to_pylist() if isinstance(result, pa.Table) else result)
    ]


def _sort_key(row: tuple) -> tuple:
    floats = (f"{value + 0.0:.6g}" for value in row if isinstance(value, float))
    return repr([value for value in row if not isinstance(value, float)]), *floats


def _close(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows are equal, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _close(
            actual_row, expected_row
        ), f"got {actual_row!r:.600}\nexpected {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _shape(data_type: pa.DataType):
    if pa.types.is_list(data_type):
        return [_shape(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _shape(field.type)) for field in data_type]
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``result_df`` has the same schema and rows as the DuckDB result of ``sql``."""
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    actual_schema, expected_schema = (
        _shape(pa.struct(table.schema)) for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"got columns {actual_schema}\nexpected {expected_schema}"
    assert_same_rows(actual, expected)


def check_concurrently(spark, check: Callable, cases: Iterable) -> None:
    """Run ``check`` on all cases concurrently, since small jobs leave most cores idle."""

    def check_case(case) -> None:
        try:
            check(case)
        except Exception as error:
            error.add_note(f"while checking {case}")
            raise

    run_concurrently(spark, *(partial(check_case, case) for case in cases))
