"""Run streaming queries and write each micro-batch exactly once."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shoptrail.session import create_small_dataframe
from shoptrail.sources.outputs import OutputFolder, Run
from shoptrail.sources.tables import read_table_stream

# State store defaults, applied only where the session has not set its own value.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    ``files_per_batch`` limits the size of a micro-batch. With an ``interval`` such as
    ``"1 minute"``, the query polls for new files at that interval until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set the state store defaults. Queries copy the session config at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_DEFAULTS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_DEFAULTS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


class StreamJob:
    """A streaming job that stores its tables and checkpoints in a directory named after the job."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        output_dir: str | None,
        trigger_config: TriggerConfig,
    ):
        self.name = name
        self.spark = spark
        self.pace = trigger_config
        self.folder = OutputFolder(spark, output_dir and f"{output_dir}/{name}")

    def read(self, data_dir: str, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        return read_table_stream(self.spark, data_dir, table, self.pace.files_per_batch)

    def _run(self, writer: DataStreamWriter) -> None:
        interval = self.pace.interval
        checkpoint_path = f"{self.folder.path}/_checkpoints/updates"
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _apply_state_defaults(self.spark):
            query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def apply(
        self, updates_df: DataFrame, write_batch: Callable[[Run, DataFrame], None]
    ) -> None:
        """Call ``write_batch`` with the updated rows of each micro-batch, using one run per batch.

        Spark may replay the last batch after a restart. If that batch's run was already committed,
        the batch is recomputed to update the state store but is not written again.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            last_run = self.folder.last_run(self.name)
            if last_run is not None and int(last_run.label) == batch_id:
                batch_df.write.format("noop").mode("append").save()
                return
            if last_run is not None and int(last_run.label) > batch_id:
                raise RuntimeError(
                    f"the checkpoint in {self.folder.path} is older than its tables"
                )
            with self.folder.run(self.name, str(batch_id)) as run:
                write_batch(run, batch_df)

        self._run(
            updates_df.writeStream.outputMode("update").foreachBatch(process_batch)
        )

    def upsert(
        self, table: str, updates_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregation into ``table`` by ``key`` and return the table."""
        self.apply(updates_df, lambda run, batch_df: run.upsert(table, batch_df, key))
        return self.current(table, updates_df.schema)

    def current(self, table: str, schema: StructType | str) -> DataFrame:
        """Read ``table``, or return an empty DataFrame with ``schema`` if it does not exist yet."""
        if self.folder.has(table):
            return self.folder.read(table)
        return create_small_dataframe(self.spark, [], schema)
