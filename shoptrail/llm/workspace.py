"""Intermediate tables for multi-step jobs, persisted to storage that survives executor loss."""

from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import get_checkpoint_dir
from shoptrail.sources import files

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder of Parquet tables inside the one that ``spark.checkpoint.dir`` names."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = f"{get_checkpoint_dir(spark)}/work-{uuid4().hex}"
        self._numbers = count()
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet, clean up its shuffle files, and read it back."""
        path = f"{self._folder}/{next(self._numbers)}"
        conf = self._spark.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
        table = self._spark.read.schema(df.schema).parquet(path)
        self._paths[table] = path
        return table

    def keep_only(self, *tables: DataFrame) -> None:
        """Delete all tables stored in this workspace except ``tables``."""
        for table in self._paths.keys() - set(tables):
            fs, path = files.locate(self._spark, self._paths.pop(table))
            fs.delete(path, True)
