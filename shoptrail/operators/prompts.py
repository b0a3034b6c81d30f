"""Prompt construction for the assistant: validation, file previews and the context budget."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    format_string,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    substring,
    to_json,
    when,
)

from shoptrail.functions import chat
from shoptrail.functions.text import (
    first_non_empty,
    has_extension,
    parse_first_records,
    resolve_path_parts,
    strip_white_space,
)
from shoptrail.operators.joins import (
    get_broadcast_threshold,
    join_lookup,
    measure_size_bytes,
)
from shoptrail.session import materialize

# Supported file types and limits on how much of their content a prompt may include.
TEXT_EXTENSIONS = ("md", "txt", "json", "log", "py", "html", "js")
TABLE_SEPARATORS = {"csv": ",", "tsv": "\t"}
CONTEXT_CHARS = 60000
EXCERPT_CHARS = 12000
PREVIEW_ROWS = 30

OK = "ok"
NO_QUESTION = "question is required"
UNSUPPORTED_MODEL = "unsupported model"

SYSTEM_TEXT = (
    "Answer the question below. The shop's result files that follow it are your source."
)
NO_FILES_NOTE = "No files are attached."
MISSING_FILE_NOTE = "This file was not found, so its content is not included."
UNREADABLE_FILE_NOTE = (
    "Files of this type cannot be read, so its content is not included."
)
SUPPLEMENTED_NOTE = (
    "Added in the course of this chat; take it into account from here on.\n"
)
EXCERPT_NOTE = "\n[The file goes on.]"
BUDGET_NOTE = (
    "\n\n[The length limit is reached; the rest of the attached content is left out.]"
)


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a validation ``status``, normalise the question and model, and truncate ``history``."""
    question = strip_white_space(coalesce("question", lit("")))
    model = first_non_empty(col("model"), default=chat.DEFAULT_MODEL)
    status = (
        when(question == "", NO_QUESTION)
        .when(~model.isin(*chat.MODELS), UNSUPPORTED_MODEL)
        .otherwise(OK)
    )
    return requests.select(
        "request_id",
        status.alias("status"),
        question.alias("question"),
        model.alias("model"),
        when(status == OK, chat.recent_history(col("conversation_history"))).alias(
            "history"
        ),
        "selected_results",
    )


def resolve_attachments(
    requests: DataFrame, files: DataFrame, root: str = "result"
) -> DataFrame:
    """Return each attachment's ``status``, with its resolved path and size if the file exists.

    A null entry is ``malformed``, and a path that resolves outside the ``root`` directory is
    ``refused``. All other entries are ``found`` or ``missing``.
    """
    entry, path_parts = col("entry"), col("parts")
    requested_path = first_non_empty(entry["path"], entry["name"], default="")
    attachments = (
        requests.select(
            "request_id", posexplode("selected_results").alias("at", "entry")
        )
        .withColumn("parts", resolve_path_parts(requested_path))
        .withColumn(
            "file_path", when(get(path_parts, 0) == root, array_join(path_parts, "/"))
        )
    )
    file_sizes = files.select(
        "file_path", octet_length("body").cast("bigint").alias("size_bytes")
    )
    is_found = isnotnull("size_bytes")
    status = (
        when(entry.isNull(), "malformed")
        .when(isnull("file_path"), "refused")
        .when(is_found, "found")
        .otherwise("missing")
    )
    return join_lookup(
        attachments, materialize(file_sizes), ["file_path"], "left"
    ).select(
        "request_id",
        (col("at") + 1).alias("position"),
        first_non_empty(entry["name"], default=chat.UNNAMED_FILE).alias("name"),
        first_non_empty(entry["type"], default=chat.UNKNOWN_TYPE).alias("type"),
        requested_path.alias("requested_path"),
        coalesce(entry["supplemented"], lit(False)).alias("supplemented"),
        status.alias("status"),
        when(is_found, col("file_path")).alias("file_path"),
        "size_bytes",
    )


def _excerpt() -> Column:
    return substring("body", 1, EXCERPT_CHARS)


def text_excerpts(files: DataFrame) -> DataFrame:
    """Return each text file's leading excerpt, full length and truncation flag."""
    return files.filter(has_extension(col("file_path"), TEXT_EXTENSIONS)).select(
        "file_path",
        _excerpt().alias("excerpt"),
        length("body").alias("chars"),
        (length("body") > EXCERPT_CHARS).alias("truncated"),
    )


def _with_table_preview(files: DataFrame) -> DataFrame:
    """Add a ``preview`` struct of column names and first rows, or null for non-tabular files."""
    records_by_format = [
        when(
            has_extension(col("file_path"), [extension]),
            parse_first_records(col("body"), PREVIEW_ROWS + 1, separator),
        )
        for extension, separator in TABLE_SEPARATORS.items()
    ]
    sample_rows = F.slice("records", 2, PREVIEW_ROWS)
    preview = struct(
        coalesce(get("records", 0), array()).alias("column_names"),
        sample_rows.alias("sample_rows"),
        size(sample_rows).alias("sample_row_count"),
    )
    parsed_df = files.withColumn("records", coalesce(*records_by_format))
    return parsed_df.withColumn("preview", when(isnotnull("records"), preview))


def table_previews(files: DataFrame) -> DataFrame:
    """Return the column names and first rows of each CSV or TSV file."""
    tabular_files = files.filter(
        has_extension(col("file_path"), list(TABLE_SEPARATORS))
    )
    return _with_table_preview(tabular_files).select("file_path", "preview.*")


def _explode_attachments(requests: DataFrame) -> DataFrame:
    """Explode requests into one row per non-null ``attachment``, with its position and path."""
    attachment = col("attachment")
    elements = posexplode("selected_results").alias("at", "attachment")
    exploded_df = requests.select("request_id", elements)
    return exploded_df.filter(attachment.isNotNull()).select(
        "request_id",
        (col("at") + 1).alias("position"),
        first_non_empty(attachment["path"], attachment["name"]).alias("file_path"),
        attachment,
    )


def _truncate_to_budget(
    attachments: DataFrame,
    contents: DataFrame,
    budget: int,
    fallback_text: str | None = None,
) -> DataFrame:
    """Return the sections within each request's ``budget``, truncating the last one to fit.

    A section is an attachment's ``heading`` followed by its file's ``content``. Missing files use
    ``fallback_text``, or are skipped if it is None. The budget is applied using lengths only.
    Content is joined last, so a frequently requested file is not shuffled once per request.
    """
    join_type = "inner" if fallback_text is None else "left"
    sizes = materialize(
        contents.select(
            "file_path",
            length("content").alias("chars"),
            octet_length("content").alias("bytes"),
        )
    )
    index_bytes = measure_size_bytes(sizes)
    broadcast_threshold = get_broadcast_threshold(sizes)
    content_bytes = index_bytes + (sizes.agg(F.sum("bytes")).first()[0] or 0)

    # A request's attachments come from one input row, which bounds the window partition size.
    request_window = Window.partitionBy("request_id").orderBy("position")
    chars = col("chars")
    remaining_chars = budget - col("chars_before")
    headings_df = attachments.select("request_id", "position", "file_path", "heading")
    within_budget_df = (
        join_lookup(
            headings_df,
            sizes.drop("bytes"),
            ["file_path"],
            join_type,
            index_bytes <= broadcast_threshold,
        )
        .withColumn(
            "chars", length("heading") + coalesce(chars, lit(len(fallback_text or "")))
        )
        .withColumn("chars_before", F.sum(chars).over(request_window) - chars)
        .filter(remaining_chars > 0)
        .withColumn("chars_before", col("chars_before").cast("int"))
    )
    section = concat("heading", coalesce("content", lit(fallback_text)))
    return join_lookup(
        within_budget_df,
        contents,
        ["file_path"],
        join_type,
        content_bytes <= broadcast_threshold,
    ).select(
        "request_id",
        "position",
        "file_path",
        "chars_before",
        substring(section, 1, remaining_chars).alias("section_text"),
        (chars > remaining_chars).alias("truncated"),
    )


def pack_file_context(
    requests: DataFrame, files: DataFrame, budget: int = CONTEXT_CHARS
) -> DataFrame:
    """Return each request's file excerpts in attachment order, up to ``budget`` characters."""
    contents = files.select("file_path", _excerpt().alias("content"))
    return _truncate_to_budget(
        _explode_attachments(requests).withColumn("heading", lit("")), contents, budget
    )


def _file_descriptions(files: DataFrame) -> DataFrame:
    """Render each file's prompt text: its size, plus a preview or excerpt for supported types."""
    table_block = concat(lit("```json\n"), to_json("preview"), lit("\n```"))
    truncation_note = when(length("body") > EXCERPT_CHARS, EXCERPT_NOTE).otherwise("")
    text_block = when(
        has_extension(col("file_path"), TEXT_EXTENSIONS),
        concat(lit("```text\n"), _excerpt(), lit("\n```"), truncation_note),
    )
    size_line = format_string("Size: %d bytes\n", octet_length("body"))
    content = concat(
        size_line, coalesce(table_block, text_block, lit(UNREADABLE_FILE_NOTE))
    )
    return _with_table_preview(files).select("file_path", content.alias("content"))


def _heading() -> Column:
    attachment = col("attachment")
    return format_string(
        "## File %d: %s\nType: %s\nPath: %s\n%s",
        "position",
        first_non_empty(
            attachment["name"], col("file_path"), default=chat.UNNAMED_ATTACHMENT
        ),
        first_non_empty(attachment["type"], default=chat.UNKNOWN_TYPE),
        coalesce("file_path", lit("")),
        when(attachment["supplemented"], SUPPLEMENTED_NOTE).otherwise(""),
    )


def render_prompts(
    requests: DataFrame,
    files: DataFrame,
    system_prompt: str = SYSTEM_TEXT,
    budget: int = CONTEXT_CHARS,
) -> DataFrame:
    """Build each valid request's messages: system prompt, recent history, question and files."""
    valid_requests = validate_requests(requests).filter(col("status") == OK)
    attachments = _explode_attachments(valid_requests).withColumn("heading", _heading())
    referenced_files = files.join(
        attachments.select("file_path").distinct(), "file_path", "semi"
    )
    contents = materialize(_file_descriptions(referenced_files))
    sections = _truncate_to_budget(attachments, contents, budget, MISSING_FILE_NOTE)

    # The budget bounds the size of the list collected for each request.
    sorted_sections = sort_array(collect_list(struct("position", "section_text")))
    contexts = sections.groupBy("request_id").agg(
        array_join(sorted_sections["section_text"], "\n\n").alias("context"),
        count("*").cast("int").alias("files"),
        bool_or("truncated").alias("is_cut"),
    )
    included_file_count = coalesce("files", lit(0))
    is_truncated = coalesce(
        col("is_cut") | (included_file_count < size(array_compact("selected_results"))),
        lit(False),
    )
    user_prompt = concat(
        lit("# Question\n"),
        "question",
        lit("\n\n# Attached files\n"),
        coalesce("context", lit(NO_FILES_NOTE)),
        when(is_truncated, BUDGET_NOTE).otherwise(""),
    )
    messages = concat(
        array(chat.build_chat_message(lit("system"), lit(system_prompt))),
        "history",
        array(chat.build_chat_message(lit("user"), user_prompt)),
    )
    return valid_requests.join(contexts, "request_id", "left").select(
        "request_id",
        "model",
        messages.alias("messages"),
        included_file_count.alias("files"),
        is_truncated.alias("truncated"),
    )
