"""File operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file's path relative to the listed directory, size in bytes, and modification time."""

    name: str
    size: int
    modified_millis: int


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and host."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def walk(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Recursively yield every file under ``folder``, including hidden and empty files."""
    fs, root = locate(spark, folder)
    pending = [(root, "")]
    while pending:
        directory, prefix = pending.pop()
        for status in fs.listStatus(directory):
            name = prefix + (path := status.getPath()).getName()
            if status.isDirectory():
                pending.append((path, f"{name}/"))
            else:
                yield FileEntry(name, status.getLen(), status.getModificationTime())


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file. Fails if ``target`` already exists."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    copy_args = *locate(spark, source), *locate(spark, target)
    file_util.copy(*copy_args, False, False, spark._jsc.hadoopConfiguration())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. Fails if ``path`` already exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
