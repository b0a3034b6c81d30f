"""Streaming deduplication that avoids skew from heavily duplicated rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, *projections: Sequence[str]) -> DataFrame:
    """Emit each distinct row of ``stream`` once, in the micro-batch where it first appears.

    Also emit the distinct rows of each column subset in ``projections``, with other columns null.

    Unlike batch deduplication, streaming deduplication shuffles every row, sending all duplicates
    of a row to one task. To limit this skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.table, batches):
            keys = table.column_names, *projections
            distinct_tables = (
                table.group_by(key, use_threads=False).aggregate([]) for key in keys
            )
            yield from pa.concat_tables(
                distinct_tables, promote_options="default"
            ).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()
