"""Data processing jobs for the shop's chat assistant. No language model is called."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, size

from shoptrail.operators import chats, prompts
from shoptrail.operators.joins import join_lookup
from shoptrail.session import materialize
from shoptrail.sources.outputs import OutputFolder, store_result
from shoptrail.sources.tables import read_table

__all__ = [
    "load_chat_history",
    "chat_history_index",
    "chat_history_summaries",
    "fetch_chats_by_id",
    "upsert_chat_history",
    "validate_chat_ids",
    "normalize_messages",
    "normalize_attachments",
    "prepare_chat_requests",
    "resolve_attachments",
    "render_chat_prompts",
    "pack_file_context",
    "table_file_preview",
    "document_excerpt",
]

CHAT_RECORDS = "chat_records"
QUARANTINED_FILES = "quarantined_chat_files"
HANDLED_SAVES = "handled_chat_saves"
QUARANTINED_SAVES = "quarantined_chat_saves"


def _load_history(folder: OutputFolder, data_dir: str) -> DataFrame:
    parsed_df = materialize(
        chats.parse_chat_files(read_table(folder.spark, data_dir, "chat_files"))
    )
    invalid_df = parsed_df.filter(col("status") == chats.INVALID)
    with folder.run("load_chat_history", data_dir) as run:
        run.write_all(
            {
                CHAT_RECORDS: chats.files_to_changes(parsed_df),
                QUARANTINED_FILES: invalid_df.select(
                    "file_name", "modified_at", "body"
                ),
            }
        )
    return parsed_df


def load_chat_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON history files into the chat records table, and quarantine invalid files.

    Returns every file's status, plus the id, timestamps and model of each loaded file.
    """
    parsed_df = _load_history(OutputFolder(spark, output_dir), data_dir)
    return parsed_df.select(
        "file_name", "status", "chat_id", "created_at", "updated_at", "model"
    )


def chat_history_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a newest-first index of valid chats: first question, message count and attachments."""
    file_names = col("selected_files.name").alias("file_names")
    index_df = chat_history_summaries(spark, data_dir).select(
        "file_name", "position", "first_question", "message_count", file_names
    )
    return store_result(
        "chat_history_index", "chat_history_index", index_df, output_dir
    )


def chat_history_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summaries of valid chats, newest first, with ids, timestamps and attachment paths."""
    parsed_df = chats.parse_chat_files(read_table(spark, data_dir, "chat_files"))
    return chats.build_history_index(materialize(chats.summarize_histories(parsed_df)))


def fetch_chats_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the full stored chat for each save request's id, flagging missing or invalid ones."""
    saves_df = read_table(spark, data_dir, "chat_saves")
    return chats.fetch_chats(saves_df, read_table(spark, data_dir, "chat_files"))


def upsert_chat_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert unprocessed save requests into the stored chat records.

    Loads the history first if the output folder has none for this input. Saves that target an
    invalid file are quarantined. Returns the final state of every record with an applied save.
    """
    folder = OutputFolder(spark, output_dir)
    last_load = folder.last_run("load_chat_history")
    if last_load is None or last_load.label != data_dir:
        _load_history(folder, data_dir)
    saves_df = read_table(spark, data_dir, "chat_saves")
    is_freshly_loaded = folder.runs_of(CHAT_RECORDS)[-1].job == "load_chat_history"
    if not is_freshly_loaded:
        saves_df = saves_df.join(folder.read(HANDLED_SAVES), "save_id", "anti")

    invalid_files_df = folder.read(QUARANTINED_FILES).select(
        "file_name", lit(True).alias("is_broken")
    )
    flagged_df = join_lookup(
        chats.with_target_file(saves_df), invalid_files_df, ["file_name"], "left"
    )
    accepted_df = chats.saves_to_changes(flagged_df.filter(isnull("is_broken")))
    changes_df = materialize(chats.merge_changes(accepted_df))
    with folder.run("upsert_chat_history") as run:
        records_df = chats.upsert_records(folder.read(CHAT_RECORDS), changes_df)
        run.upsert(CHAT_RECORDS, records_df, ["file_name"])
        write_fn = run.write if is_freshly_loaded else run.append
        write_fn(HANDLED_SAVES, saves_df.select("save_id"))
        write_fn(QUARANTINED_SAVES, flagged_df.filter("is_broken").drop("is_broken"))

    upserted_df = folder.read(CHAT_RECORDS).filter(col("saves") > 0)
    return upserted_df.select(
        "file_name",
        "created_at",
        "updated_at",
        "model",
        "saves",
        size("selected_results").alias("attachment_count"),
        col("messages.content").alias("contents"),
    )


def validate_chat_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the id in each save request is safe to use as a file name."""
    return chats.id_verdicts(read_table(spark, data_dir, "chat_saves"))


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each save's valid messages into rows, truncating long text and filling defaults."""
    return chats.explode_messages(read_table(spark, data_dir, "chat_saves"))


def normalize_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each save's attachments into rows, mapping field aliases to a common schema."""
    return chats.explode_attachments(read_table(spark, data_dir, "chat_saves"))


def prepare_chat_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid requests with their last 20 valid messages, and quarantine invalid requests.

    Returns both accepted and quarantined requests with their validation status.
    """
    validated_df = prompts.validate_requests(
        read_table(spark, data_dir, "chat_requests")
    )
    is_accepted = col("status") == prompts.OK
    tables = {
        "accepted_chat_requests": validated_df.filter(is_accepted),
        "quarantined_chat_requests": validated_df.filter(~is_accepted),
    }
    with OutputFolder(spark, output_dir).run("prepare_chat_requests") as run:
        run.write_all(tables)
    accepted_df, quarantined_df = map(run.read, tables)
    return accepted_df.union(quarantined_df).drop("selected_results")


def resolve_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reject attachment paths outside the result folder, and look up file sizes for the rest."""
    requests_df = read_table(spark, data_dir, "chat_requests")
    return prompts.resolve_attachments(
        requests_df, read_table(spark, data_dir, "attached_files")
    )


def render_chat_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the complete message list to send to a chat model for each valid request.

    ``files`` counts the attachments described in the prompt, and ``truncated`` indicates whether
    any were truncated to fit the 60,000-character budget.
    """
    requests_df = read_table(spark, data_dir, "chat_requests")
    return prompts.render_prompts(
        requests_df, read_table(spark, data_dir, "attached_files")
    )


def pack_file_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's file excerpts, in order, within a 60,000-character budget."""
    requests_df = read_table(spark, data_dir, "chat_requests")
    return prompts.pack_file_context(
        requests_df, read_table(spark, data_dir, "attached_files")
    )


def table_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column names and first 30 rows of each attached CSV or TSV file."""
    return prompts.table_previews(read_table(spark, data_dir, "attached_files"))


def document_excerpt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 12,000 characters of each attached text file, with a truncation flag."""
    return prompts.text_excerpts(read_table(spark, data_dir, "attached_files"))
