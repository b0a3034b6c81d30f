"""String helpers for fallbacks, paths, file extensions, list literals and delimited records.

The patterns use possessive quantifiers, so they run in linear time on text of any length.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    btrim,
    coalesce,
    concat,
    exists,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_LIST_ITEM_PATTERN = r"""(?:'[^'\\]*+'|"[^"\\]*+")"""
_LIST_LITERAL_PATTERN = (
    rf"\A\[ *+(?:{_LIST_ITEM_PATTERN} *+(?:, *+{_LIST_ITEM_PATTERN} *+)*+)?\]\z"
)

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'


def first_non_empty(*texts: Column, default: str | None = None) -> Column:
    """Return the first of ``texts`` that is neither null nor empty, falling back to ``default``."""
    return coalesce(*(when(text != "", text) for text in texts), lit(default))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return btrim(text, lit(WHITE_SPACE))


def resolve_path_parts(path: Column) -> Column:
    """Split a path, resolving ``.`` and ``..``. Return null if it is absolute or escapes its root."""

    def resolve_part(acc: Column, part: Column) -> Column:
        parent = when(size(acc) > 0, F.slice(acc, 1, size(acc) - 1))
        return when(part == "..", parent).otherwise(array_append(acc, part))

    parts = F.filter(split(path, "/"), lambda part: ~part.isin("", "."))
    resolved = aggregate(parts, array().cast("array<string>"), resolve_part)
    return when(~path.startswith("/"), resolved)


def has_extension(path: Column, extensions: Sequence[str]) -> Column:
    """Check whether ``path`` ends in a dot and one of ``extensions``, ignoring case."""
    return path.rlike(rf"(?i)\.(?:{'|'.join(extensions)})\z")


def is_list_literal(text: Column) -> Column:
    """Check whether ``text`` is a list literal of quoted items, such as ``['a.b', "c's.d"]``."""
    return coalesce(text.rlike(_LIST_LITERAL_PATTERN), lit(False))


def parse_list_literal(text: Column) -> Column:
    """Extract the items of a valid list literal in order, without evaluating it."""
    return transform(
        regexp_extract_all(text, lit(_LIST_ITEM_PATTERN), 0),
        lambda quoted: substring(quoted, 2, length(quoted) - 2),
    )


def can_format_list_literal(items: Column) -> Column:
    """Check that no item has a backslash or both quote types, as list literals have no escaping."""
    return ~exists(
        items,
        lambda item: item.contains("\\") | (item.contains("'") & item.contains('"')),
    )


def format_list_literal(items: Column) -> Column:
    """Format a list literal, using single quotes unless an item contains an apostrophe."""

    def quote_item(item: Column) -> Column:
        quote = when(item.contains("'"), '"').otherwise("'")
        return concat(quote, item, quote)

    return concat(lit("["), array_join(transform(items, quote_item), ", "), lit("]"))


def has_unclosed_quote(record: Column, separator: str = ",") -> Column:
    """Check whether ``record`` contains an unterminated double-quoted field."""
    closed_field = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{separator}]*+'
    pattern = rf'\A(?:{closed_field}{separator})*+"{_QUOTED_CONTENT_PATTERN}\z'
    return record.contains('"') & record.rlike(pattern)


def split_fields(record: Column, separator: str = ",") -> Column:
    """Split a delimited record into any number of fields, unquoting but not trimming them.

    Spark's CSV functions need the column count in advance and pad or truncate records to match.
    """

    def unquote_field(field: Column) -> Column:
        quoted_pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
        unescaped = replace(
            regexp_extract(field, quoted_pattern, 1), lit('""'), lit('"')
        )
        content = concat(unescaped, regexp_extract(field, quoted_pattern, 2))
        return when(field.startswith('"'), content).otherwise(field)

    pattern = rf'{separator}((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^{separator}]*+)'
    fields = regexp_extract_all(concat(lit(separator), record), lit(pattern), 1)
    return when(record.contains('"'), transform(fields, unquote_field)).otherwise(
        split(record, separator)
    )


def parse_first_records(content: Column, limit: int, separator: str = ",") -> Column:
    """Parse the first ``limit`` records of a delimited file into arrays of fields.

    Records end at LF or CRLF outside quotes. An empty line is a record without fields.
    """
    field_pattern = (
        rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^{separator}\r\n]++|\r(?!\n))*+'
    )
    record_pattern = (
        rf"(?!\z)({field_pattern}(?:{separator}{field_pattern})*+)(?:\r?\n|\z)"
    )
    head = regexp_extract(content, rf"\A(?:{record_pattern}){{0,{limit}}}+", 0)
    return transform(
        regexp_extract_all(head, lit(record_pattern), 1),
        lambda line: when(line == "", array()).otherwise(split_fields(line, separator)),
    )
