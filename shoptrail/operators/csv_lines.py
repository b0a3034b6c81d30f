"""Parse lines from CSV exports into typed rows and validate each line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    get,
    isnotnull,
    lit,
    size,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StructType

from shoptrail.functions.text import first_non_empty, has_unclosed_quote, split_fields

# Strict numeric patterns. Spark's casts alone would also accept whitespace, exponents and "NaN".
NUMBER_FORMATS = {LongType(): r"\A-?\d++\z", DoubleType(): r"\A-?\d++(?:\.\d++)?\z"}


def find_mismatched_headers(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the header lines that do not match the schema's column names and order."""
    matches_schema = split_fields(col("line_text")) == lit(schema.names)
    return lines.filter((col("line_no") == 1) & ~matches_schema)


def parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse (file_name, line_no, line_text) rows against ``schema``.

    Headers on line 1 and empty lines are dropped. Valid lines populate the schema's columns, with
    null for empty fields. Malformed lines keep their ``line_text`` and get a rejection ``reason``.
    """
    text, fields = col("line_text"), col("fields")
    errors = [
        when(has_unclosed_quote(text), "unclosed quote"),
        when(
            size(fields) != len(schema),
            format_string(f"expected {len(schema)} fields, found %d", size(fields)),
        ),
    ]
    typed_cols = {}
    for index, column in enumerate(schema.fields):
        raw_value = first_non_empty(get(fields, index))
        typed_cols[column.name] = raw_value.try_cast(column.dataType)
        if column.dataType in NUMBER_FORMATS:
            is_number = raw_value.rlike(NUMBER_FORMATS[column.dataType]) & isnotnull(
                column.name
            )
            error_message = f"{column.name} is not a {column.dataType.simpleString()}"
            errors.append(when(raw_value.isNotNull() & ~is_number, error_message))

    validated = (
        lines.filter((col("line_no") != 1) & (text != ""))
        .withColumn("fields", split_fields(text))
        .withColumns(typed_cols)
        .withColumn("reason", coalesce(*errors))
    )
    is_valid = col("reason").isNull()
    return validated.select(
        "file_name",
        "line_no",
        when(~is_valid, text).alias("line_text"),
        "reason",
        *(when(is_valid, col(name)).alias(name) for name in schema.names),
    )
