"""Batch and streaming readers for the tables in the input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shoptrail.operators.joins import join_lookup
from shoptrail.session import create_small_dataframe
from shoptrail.sources import files
from shoptrail.sources.folders import FOLDER_READERS, list_csv_exports, read_csv_lines
from shoptrail.sources.schemas import TABLE_SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when an expected column is missing or has the wrong type."""


def validate_schema(
    df: DataFrame, expected_schema: StructType, table: str
) -> DataFrame:
    """Select the expected columns from ``df``, or raise a single error listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema.fields
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return df.select(*expected_schema.fieldNames())


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the input table exists in ``data_dir`` as Parquet or CSV."""
    return any(
        files.exists(spark, f"{data_dir}/{name}.{ext}") for ext in ("parquet", "csv")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, from the first of these sources that exists.

    - ``<name>.parquet``: a file or directory. Its columns and types are validated.
    - ``<name>.csv``: a file or directory, with a header and one record per line. A malformed line
      fails the job; use ``ingest_event_csv`` for exports that contain malformed lines.
    - ``<name>``: a directory of raw files, for tables with one row per file or line.
    """
    path = f"{data_dir}/{name}"
    if not files.exists(spark, f"{path}.parquet"):
        if files.exists(spark, f"{path}.csv"):
            options = {
                "header": True,
                "enforceSchema": False,
                "escape": '"',
                "mode": "FAILFAST",
            }
            return spark.read.csv(f"{path}.csv", TABLE_SCHEMAS[name], **options)
        if name in FOLDER_READERS and files.is_folder(spark, path):
            return FOLDER_READERS[name](spark, path)
    return validate_schema(
        spark.read.parquet(f"{path}.parquet"), TABLE_SCHEMAS[name], name
    )


def _find_export_folder(spark: SparkSession, data_dir: str) -> str | None:
    folder = f"{data_dir}/event_csv_lines"
    is_raw = files.is_folder(spark, folder) and not has_table(
        spark, data_dir, "event_csv_lines"
    )
    return folder if is_raw else None


def get_export_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``size`` of each file in ``event_csv_lines``: bytes if raw, else line count."""
    if folder := _find_export_folder(spark, data_dir):
        sizes = [entry[:2] for entry in list_csv_exports(spark, folder)]
        return create_small_dataframe(spark, sizes, "file_name string, size bigint")
    lines = read_table(spark, data_dir, "event_csv_lines")
    return lines.groupBy("file_name").count().toDF("file_name", "size")


def read_exports(
    spark: SparkSession, data_dir: str, selected_files: DataFrame
) -> DataFrame:
    """Read the ``event_csv_lines`` rows for ``selected_files``, which must be materialized."""
    names = selected_files.select("file_name")
    if folder := _find_export_folder(spark, data_dir):
        return read_csv_lines(spark, folder, {name for (name,) in names.collect()})
    return join_lookup(
        read_table(spark, data_dir, "event_csv_lines"), names, ["file_name"], "semi"
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet input table as a stream that picks up every file added to it."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    path = f"{data_dir}/{name}.parquet"
    if files.is_folder(spark, path):
        return reader.parquet(path)
    # The file source requires a directory or glob, so match a single file with a glob.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
