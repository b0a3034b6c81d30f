"""Parse chat history files, index them and apply save requests.

Save requests and stored records share one *change record* schema: the field values plus a ``set_by``
struct that versions each field with the timestamp and id of the save that set it. Merging keeps the
first write of ``created_at`` and the last write of every other field. As a plain aggregation, it is
independent of arrival order, and a chat with millions of saves is pre-aggregated before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    nullif,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from shoptrail.functions import chat
from shoptrail.functions.json_text import parse_object
from shoptrail.functions.text import first_non_empty
from shoptrail.functions.times import format_utc_file_timestamp, format_utc_timestamp
from shoptrail.operators.joins import join_lookup
from shoptrail.operators.ranking import with_position
from shoptrail.session import materialize
from shoptrail.sources.schemas import CHAT_RECORD_SCHEMA

OK, INVALID, IGNORED = "ok", "invalid", "ignored"
NOT_FOUND = "history not found"
BROKEN = "history file invalid"
CHAT_FIELDS = (
    "chat_id",
    "created_at",
    "updated_at",
    "model",
    "selected_results",
    "messages",
)

# A save without a valid id creates a chat whose id is generated from its arrival timestamp.
GENERATED_ID_PREFIX = "history_"


def parse_chat_files(files: DataFrame) -> DataFrame:
    """Parse history files into a ``status`` and, for valid files, normalised ``CHAT_FIELDS``.

    Hidden files and files without a ``.json`` extension are ``ignored``. A file that is not a single
    JSON object is ``invalid`` and keeps its ``body`` for inspection.
    """
    file_name = col("file_name")
    record = col("record")
    is_history_file = file_name.endswith(".json") & ~file_name.startswith(".")
    status = (
        when(~is_history_file, IGNORED).when(record.isNull(), INVALID).otherwise(OK)
    )
    stem = regexp_replace(file_name, r"\.json\z", "")
    modified_at = format_utc_timestamp(col("modified_at"))
    fields = {
        "chat_id": first_non_empty(chat.valid_chat_id(record["id"]), stem),
        "created_at": first_non_empty(record["created_at"], modified_at),
        "updated_at": first_non_empty(record["updated_at"], modified_at),
        "model": record["model"],
        "selected_results": chat.normalize_attachments(record["selected_results"]),
        "messages": chat.normalize_messages(record["messages"]),
    }
    parsed_body = parse_object(col("body"), CHAT_RECORD_SCHEMA)
    parsed = files.withColumn("record", when(is_history_file, parsed_body))
    return parsed.select(
        "file_name",
        "modified_at",
        status.alias("status"),
        when(status == INVALID, col("body")).alias("body"),
        *(
            when(record.isNotNull(), value).alias(field)
            for field, value in fields.items()
        ),
    )


def summarize_histories(parsed: DataFrame) -> DataFrame:
    """Return each parsed file's id, timestamps, first question, message count and attachments."""
    user_messages = F.filter("messages", lambda message: message["role"] == "user")
    first_question = first_non_empty(
        get(user_messages, 0)["content"], default=chat.UNNAMED_CHAT
    )
    detail_fields = "category", "created_at", "supplemented"
    return parsed.select(
        "file_name",
        "modified_at",
        "status",
        "chat_id",
        "created_at",
        "updated_at",
        first_question.alias("first_question"),
        size("messages").alias("message_count"),
        transform("selected_results", lambda a: a.dropFields(*detail_fields)).alias(
            "selected_files"
        ),
    )


def build_history_index(summaries: DataFrame) -> DataFrame:
    """Return the summaries of valid files, ranked by modification time, newest first."""
    valid = summaries.filter(col("status") == OK)
    ranked = with_position(valid, [desc("modified_at"), "file_name"])
    return ranked.select("file_name", "position", *summaries.columns[3:])


def fetch_chats(requests: DataFrame, files: DataFrame) -> DataFrame:
    """Return the full record, or an error status, for each distinct id in ``requests``.

    Only the requested files are parsed.
    """
    chat_id = nullif(chat.valid_chat_id(col("requested_id")), lit(""))
    requested_ids = requests.select(_raw_id().alias("requested_id")).distinct()
    requested_files = materialize(
        requested_ids.withColumn("file_name", concat(chat_id, lit(".json")))
    )
    parsed = parse_chat_files(
        join_lookup(files, requested_files.select("file_name"), ["file_name"], "semi")
    )
    status = col("status")
    fetch_status = (
        when(status == OK, OK).when(status == INVALID, BROKEN).otherwise(NOT_FOUND)
    )
    return requested_files.join(parsed, "file_name", "left").select(
        "requested_id",
        fetch_status.alias("status"),
        when(status == OK, col("file_name")).alias("file_name"),
        *CHAT_FIELDS[:4],
        "messages",
        "selected_results",
    )


def _elements(saves: DataFrame, array_col: Column) -> DataFrame:
    exploded = saves.select("save_id", posexplode(array_col).alias("place", "element"))
    return exploded.select("save_id", (col("place") + 1).alias("position"), "element.*")


def explode_messages(saves: DataFrame) -> DataFrame:
    """Explode each save into one normalised row per valid message."""
    return _elements(saves, chat.normalize_messages(col("messages")))


def explode_attachments(saves: DataFrame) -> DataFrame:
    """Explode each save into one normalised row per attachment."""
    return _elements(saves, chat.normalize_attachments(col("selected_results")))


def _raw_id() -> Column:
    return first_non_empty(col("id"), col("history_id"), default="")


def id_verdicts(saves: DataFrame) -> DataFrame:
    """Return each save's chat id and whether it is valid for use as a file name."""
    chat_id = chat.valid_chat_id(_raw_id())
    return saves.select(
        "save_id",
        _raw_id().alias("raw_id"),
        (chat_id != "").alias("is_valid"),
        chat_id.alias("chat_id"),
    )


def _to_change_records(
    df: DataFrame, save_count: int, received_at: Column, save_id: Column
) -> DataFrame:
    version = struct(
        received_at.cast("timestamp").alias("received_at"),
        save_id.cast("long").alias("save_id"),
    )
    set_by = struct(
        *(when(isnotnull(field), version).alias(field) for field in CHAT_FIELDS)
    )
    return df.select(
        "file_name",
        lit(save_count).cast("long").alias("saves"),
        *CHAT_FIELDS,
        set_by.alias("set_by"),
    )


def files_to_changes(parsed: DataFrame) -> DataFrame:
    """Convert valid files to change records that sort before every save."""
    return _to_change_records(
        parsed.filter(col("status") == OK), 0, lit(None), lit(None)
    )


def with_target_file(saves: DataFrame) -> DataFrame:
    """Add the target ``chat_id`` and ``file_name`` to each save."""
    generated_id = concat(
        lit(GENERATED_ID_PREFIX), format_utc_file_timestamp(col("received_at"))
    )
    chat_id = first_non_empty(chat.valid_chat_id(_raw_id()), generated_id)
    saves_with_id = saves.withColumn("chat_id", chat_id)
    return saves_with_id.withColumn("file_name", concat("chat_id", lit(".json")))


def saves_to_changes(saves: DataFrame) -> DataFrame:
    """Convert saves from ``with_target_file`` to change records, with null for unchanged fields."""
    received_at = format_utc_timestamp(col("received_at"))
    attachments = col("selected_results")
    messages = col("messages")
    normalized = saves.withColumns(
        {
            "created_at": first_non_empty(col("created_at"), received_at),
            "updated_at": received_at,
            "model": first_non_empty(col("model")),
            "selected_results": when(
                size(attachments) > 0, chat.normalize_attachments(attachments)
            ),
            "messages": when(messages.isNotNull(), chat.normalize_messages(messages)),
        }
    )
    return _to_change_records(normalized, 1, col("received_at"), col("save_id"))


def merge_changes(changes: DataFrame, fields: Sequence[str] = CHAT_FIELDS) -> DataFrame:
    """Merge change records into one per file, keeping the given ``fields``."""
    values, versions = [], []
    for field in fields:
        value_agg, version_agg = (
            (min_by, F.min) if field == "created_at" else (max_by, F.max)
        )
        values.append(value_agg(field, f"set_by.{field}").alias(field))
        versions.append(version_agg(f"set_by.{field}").alias(field))
    merged = changes.groupBy("file_name").agg(
        F.sum("saves").alias("saves"), *values, struct(*versions).alias("set_by")
    )
    return merged.withColumn(
        "model", first_non_empty(col("model"), default=chat.DEFAULT_MODEL)
    )


def upsert_records(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the records inserted or updated by ``changes``, which must be merged and materialized."""
    matched = stored.join(changes.select("file_name"), "file_name", "semi")
    array_cols = ("selected_results", "messages")
    return merge_changes(matched.unionByName(changes)).withColumns(
        {name: coalesce(name, array()) for name in array_cols}
    )
