"""Read and write bucketed Parquet, for shuffle-free joins and aggregations on the bucket key.

Spark reads bucketing metadata only from a catalog, so each read or write temporarily registers a
table. The table is external, so dropping it leaves the data files in place.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.sources import files


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"shoptrail_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(df: DataFrame, path: str, key: Sequence[str], buckets: int) -> None:
    """Write ``df`` to a new directory, with one sorted file per bucket."""
    spark = df.sparkSession
    writer = df.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
    with _temporary_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=files.qualified_path(spark, path)
        )


def read_buckets(
    spark: SparkSession,
    folder: str,
    subdir_glob: str,
    schema: StructType,
    key: Sequence[str],
    buckets: int,
) -> DataFrame:
    """Read directories matching ``subdir_glob``. All must use the given bucket key and count."""
    base_path = files.qualified_path(spark, folder)
    columns = ", ".join(f"`{name}`" for name in key)
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
            f"OPTIONS (path :path, basePath :base) CLUSTERED BY ({columns}) INTO {buckets} BUCKETS",
            {"path": f"{base_path}/{subdir_glob}", "base": base_path},
        )
        return spark.table(table_name)
