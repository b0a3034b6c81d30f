"""Maintain per-chat summaries from the stream of save requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, lit

from shoptrail.operators import chats
from shoptrail.streaming.runner import TriggerConfig, StreamJob

__all__ = ["stream_chat_saves"]


def stream_chat_saves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each chat's save count, timestamps, model and message count, including late saves."""
    job = StreamJob("stream_chat_saves", spark, output_dir, pace)
    changes = chats.saves_to_changes(
        chats.with_target_file(job.read(data_dir, "chat_saves"))
    )
    # Keep the message count in the state store instead of the message text.
    merged = chats.merge_changes(
        changes.withColumn("messages", array_size("messages")),
        ("chat_id", "created_at", "updated_at", "model", "messages"),
    )
    message_count = coalesce("messages", lit(0)).alias("message_count")
    summaries = merged.select(
        "chat_id", "saves", "created_at", "updated_at", "model", message_count
    )
    return job.upsert("chat_summaries", summaries, ["chat_id"])
