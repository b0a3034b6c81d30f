"""Shared fixtures for the Spark session and input data directories."""

import os

import pytest

from shoptrail.operators.skew import HOT_KEY_ROWS_SETTING
from shoptrail.session import session_builder
from shoptrail.sources.schemas import TABLE_SCHEMAS
from tests import odd_tables
from tests.builders import NO_BROADCASTS, override_spark_conf, write_table

# The tests run thousands of tiny jobs, each with its own generated code.
FAST_JVM_OPTIONS = "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time, which must not affect results."""
    session = (
        session_builder("shoptrail tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_JVM_OPTIONS)
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_generated_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def shop_dir():
    """Return the directory of a generated dataset with about 26,000 events."""
    return _get_generated_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop_dir():
    """Return the directory of a generated dataset with about 260,000 events."""
    return _get_generated_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Create a directory of small tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("odd")
    for table in TABLE_SCHEMAS:
        write_table(data_dir, table, getattr(odd_tables, table)())
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a directory in which every table except the segment model is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    for table in TABLE_SCHEMAS:
        write_table(
            data_dir,
            table,
            odd_tables.segment_model() if table == "segment_model" else [],
        )
    return str(data_dir)


@pytest.fixture(params=["shop_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    """Parametrize a test over the generated, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["shop_dir", "odd_dir"])
def filled_dir(request):
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark):
    """Force large-table code paths on small inputs: hot keys, no broadcast joins, many tasks."""
    large_table_conf = {
        HOT_KEY_ROWS_SETTING: "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_spark_conf(spark, large_table_conf | NO_BROADCASTS):
        yield
