"""Read directories of raw files as input tables with one row per file or line.

Spark's readers skip empty files and names that begin with ``.`` or ``_``. To include them, the
directory is also listed directly, and those files are staged under non-hidden names in the
checkpoint directory. An unreadable file fails the job.
"""

import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    substr,
    timestamp_millis,
    url_decode,
)

from shoptrail.operators.joins import join_lookup
from shoptrail.session import materialize, get_checkpoint_dir, create_small_dataframe
from shoptrail.sources import files
from shoptrail.sources.files import FileEntry

_HIDDEN_PATH_PATTERN = r"(^|/)[._]|\._COPYING_$"


def _relative_path(spark: SparkSession, folder: str) -> Column:
    encoded_path = regexp_replace("_metadata.file_path", r"\A[^/]*(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(files.absolute_path(spark, folder)) + 2))


def _stage_numbered_copies(
    spark: SparkSession, folder: str, entries: Sequence[FileEntry]
) -> tuple[str, DataFrame]:
    """Copy ``entries`` to numbered files and return the staging directory and its manifest."""
    staging_dir = f"{get_checkpoint_dir(spark)}/copies-{uuid.uuid4().hex}"
    for index, entry in enumerate(entries):
        files.copy(spark, f"{folder}/{entry.name}", f"{staging_dir}/{index}")
    rows = [(str(index), *entry) for index, entry in enumerate(entries)]
    return staging_dir, create_small_dataframe(
        spark, rows, "copy string, name string, size long, millis long"
    )


def _read_whole_files(spark: SparkSession, folder: str, name_column: str) -> DataFrame:
    def read(path: str) -> DataFrame:
        return spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
            _relative_path(spark, path).alias(name_column),
            col("modificationTime").alias("modified_at"),
            make_valid_utf8(col("content").cast("string")).alias("body"),
        )

    visible = read(folder).filter(
        ~col(name_column).rlike(_HIDDEN_PATH_PATTERN) & (col("body") != "")
    )
    skipped_files = [
        e
        for e in files.walk(spark, folder)
        if not e.size or re.search(_HIDDEN_PATH_PATTERN, e.name)
    ]
    if not skipped_files:
        return visible
    staging_dir, manifest = _stage_numbered_copies(spark, folder, skipped_files)
    restored = manifest.join(
        read(staging_dir).withColumnRenamed(name_column, "copy"), "copy", "left"
    )
    body = coalesce("body", lit(""))
    return visible.union(restored.select("name", timestamp_millis("millis"), body))


def read_chat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the assistant's chat history directory as the ``chat_files`` table."""
    return _read_whole_files(spark, folder, "file_name")


def read_attached_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read result files as ``attached_files``, with paths relative to ``folder``."""
    return _read_whole_files(spark, folder, "file_path").drop("modified_at")


def list_csv_exports(spark: SparkSession, folder: str) -> list[FileEntry]:
    """List the export files in ``folder``, including hidden files only if they end in ``.csv``."""
    entries = files.walk(spark, folder)
    return [
        e
        for e in entries
        if e.name.lower().endswith(".csv")
        or not re.search(_HIDDEN_PATH_PATTERN, e.name)
    ]


def read_csv_lines(
    spark: SparkSession, folder: str, names: Collection[str] | None = None
) -> DataFrame:
    """Read CSV exports as ``event_csv_lines``, optionally limited to the files in ``names``.

    Large files are read as parallel splits. Each line number is the position within the split plus
    the line count of the file's earlier splits, which avoids sorting or shuffling the lines.
    """

    def read(path: str) -> DataFrame:
        return spark.read.text(path, recursiveFileLookup=True).select(
            _relative_path(spark, path).alias("file_name"),
            col("_metadata.file_block_start").alias("split"),
            col("value").alias("line_text"),
        )

    selected = [
        entry
        for entry in list_csv_exports(spark, folder)
        if names is None or entry.name in names
    ]
    hidden = [
        entry for entry in selected if re.search(_HIDDEN_PATH_PATTERN, entry.name)
    ]
    # Spark pushes the path filter down to the file listing, so other files are never opened.
    is_selected = col("file_name").isin(
        [entry.name for entry in set(selected) - set(hidden)]
    )
    lines = (
        read(folder).filter(is_selected).withColumn("id", monotonically_increasing_id())
    )
    if hidden:
        staging_dir, manifest = _stage_numbered_copies(spark, folder, hidden)
        staged = read(staging_dir).withColumn("id", monotonically_increasing_id())
        restored = join_lookup(
            staged.withColumnRenamed("file_name", "copy"), manifest, ["copy"]
        )
        lines = lines.union(restored.select("name", *lines.columns[1:]))
    lines = materialize(lines)
    running_count = F.sum(count("*")).over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = lines.groupBy("file_name", "split").agg(
        (running_count - F.max("id")).alias("shift")
    )
    return join_lookup(lines, materialize(offsets), ["file_name", "split"]).select(
        "file_name", (col("id") + col("shift")).alias("line_no"), "line_text"
    )


FOLDER_READERS = {
    "chat_files": read_chat_files,
    "attached_files": read_attached_files,
    "event_csv_lines": read_csv_lines,
}
