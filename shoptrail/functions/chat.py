"""Validation and normalization of assistant chat ids, messages and attachments."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    regexp_extract,
    reverse,
    struct,
    substring,
    transform,
)

from shoptrail.functions.text import first_non_empty

# Assistant limits, defaults and UI placeholders.
ROLES = ("user", "assistant")
MODELS = ("helper-large", "helper-quick")
DEFAULT_MODEL = "helper-large"
MESSAGE_CHARS = 8000
HISTORY_MESSAGES = 20
UNKNOWN_TYPE = "unknown"
UNNAMED_ATTACHMENT = "未命名结果"
UNNAMED_FILE = "未命名文件"
UNNAMED_CHAT = "未命名历史对话"


def valid_chat_id(raw_id: Column) -> Column:
    """Strip one ``.json`` suffix and return the id, or an empty string if not a safe file name."""
    return regexp_extract(raw_id, r"\A([A-Za-z0-9_-]++)(?:\.json)?\z", 1)


def is_valid_message(message: Column) -> Column:
    """Check whether a message has a known role and non-empty content."""
    return message["role"].isin(*ROLES) & (message["content"] != "")


def normalize_messages(messages: Column) -> Column:
    """Drop invalid messages, truncate long text and fill null fields with defaults."""

    def normalize_message(message: Column) -> Column:
        def get_or_empty(name: str) -> Column:
            return coalesce(message[name], lit(""))

        return struct(
            message["role"].alias("role"),
            substring(message["content"], 1, MESSAGE_CHARS).alias("content"),
            substring(get_or_empty("reasoning"), 1, MESSAGE_CHARS).alias("reasoning"),
            get_or_empty("created_at").alias("created_at"),
            get_or_empty("model").alias("model"),
            coalesce(message["is_error"], lit(False)).alias("is_error"),
        )

    return coalesce(
        transform(F.filter(messages, is_valid_message), normalize_message), array()
    )


def normalize_attachments(attachments: Column) -> Column:
    """Drop null attachments and map field name aliases to a canonical schema."""

    def normalize_attachment(attachment: Column) -> Column:
        def coalesce_fields(*names: str, default: str) -> Column:
            candidates = (attachment[name] for name in names)
            return first_non_empty(*candidates, default=default).alias(names[0])

        return struct(
            coalesce_fields("type", "category", "file_type", default=UNKNOWN_TYPE),
            coalesce_fields("category", "type", "file_type", default=UNKNOWN_TYPE),
            coalesce_fields(
                "name", "file_name", "path", "file_path", default=UNNAMED_ATTACHMENT
            ),
            coalesce_fields("path", "file_path", "name", "file_name", default=""),
            coalesce_fields("created_at", "file_created_at", default=""),
            coalesce(attachment["supplemented"], lit(False)).alias("supplemented"),
        )

    return coalesce(
        transform(array_compact(attachments), normalize_attachment), array()
    )


def recent_history(messages: Column, limit: int = HISTORY_MESSAGES) -> Column:
    """Return role and content for the last ``limit`` valid, non-error messages, oldest first."""
    non_errors = F.filter(
        normalize_messages(messages), lambda message: ~message["is_error"]
    )
    recent = reverse(F.slice(reverse(non_errors), 1, limit))
    return transform(
        recent, lambda message: build_chat_message(message["role"], message["content"])
    )


def build_chat_message(role: Column, content: Column) -> Column:
    """Build a message struct in the chat model's input format."""
    return struct(role.alias("role"), content.alias("content"))
