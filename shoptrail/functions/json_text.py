"""JSON parsing with strict syntax validation and lenient handling of field types.

Spark accepts any JSON value in a string field, keeps the last value for duplicate keys, and returns
nested values as JSON text. However, it cannot distinguish the string ``"1"`` from the number, so
every string in a document, including keys, is first given a prefix. Each nesting level is then
parsed as strings, whose first character identifies the JSON type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

_STRING_PREFIX = "s"
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, binding ``value`` to a lambda variable so Spark evaluates it only once."""
    return get(transform(array(value), func), 0)


def _build_prefixed_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(_STRING_PREFIX + name, StringType()) for name in schema.names]
    )


def _cast_fields(raw_fields: Column, schema: StructType) -> Column:
    return struct(
        *(
            _cast_json_value(raw_fields[_STRING_PREFIX + f.name], f.dataType).alias(
                f.name
            )
            for f in schema
        )
    )


def _cast_json_value(text: Column, data_type: DataType) -> Column:
    """Cast prefixed JSON ``text`` to ``data_type``, returning null on a type mismatch."""
    if isinstance(data_type, StructType):
        fields = from_json(text, _build_prefixed_schema(data_type))
        return when(
            text.startswith("{"),
            _evaluate_once(fields, lambda f: _cast_fields(f, data_type)),
        )
    if isinstance(data_type, ArrayType):
        elements = when(text.startswith("["), from_json(text, "array<string>"))
        return transform(
            elements, lambda element: _cast_json_value(element, data_type.elementType)
        )
    if isinstance(data_type, BooleanType):
        return when(text.isin("true", "false"), text == "true")
    return when(text.startswith(_STRING_PREFIX), substr(text, lit(2)))


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse JSON ``text`` using a ``schema`` of strings, booleans, arrays and structs.

    Return null unless the text is exactly one JSON object. Values that do not match their declared
    type become null without affecting other values. For duplicate keys, the last value is used.
    """
    # Spark's parser stops after the first value, so append a sentinel object to make it consume
    # the whole input. The input cannot spoof the sentinel because its key has no prefix.
    prefixed = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_PREFIX}$1')
    wrapped = concat(lit('{"values":['), prefixed, lit(',{"end":true}]}'))
    values_type = ArrayType(_build_prefixed_schema(schema).add("end", "boolean"))
    wrapper_schema = StructType().add("values", values_type).add("unparsed", "string")

    def extract_object(parsed: Column) -> Column:
        payload, sentinel = (get(parsed["values"], index) for index in (0, 1))
        is_valid = parsed["unparsed"].isNull() & payload.isNotNull() & sentinel["end"]
        return when(is_valid, _cast_fields(payload, schema))

    return _evaluate_once(
        from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), extract_object
    )
