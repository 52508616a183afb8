"""Typed JSON access via ``variant``, which distinguishes ``5`` from ``"5"`` and null from missing.

When casting to a nested type, only the incompatible fields or elements become null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    lower,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from wickline.functions.binding import evaluate_once
from wickline.functions.prices import parse_decimal

_END_SENTINEL = "wickline:end-of-document"


def get_json_field(text: Column, field_name: str, data_type: str) -> Column:
    """Extract a top-level field, or return null on malformed JSON or a type mismatch."""
    return _extract_json_path(text, f".{field_name}", data_type)


def parse_json_document(text: Column) -> Column:
    """Parse a JSON document into a variant, or return null if it is malformed."""
    return _extract_json_path(text, "", "variant")


def _extract_json_path(text: Column, path: str, data_type: str) -> Column:
    """Extract the value at ``path`` from a JSON document.

    Spark's parser stops after the first value and ignores trailing content. To reject such input,
    wrap the text in an array with a sentinel and check that the sentinel is the second element.
    """
    wrapped = try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))

    def extract_value(parsed: Column) -> Column:
        is_fully_parsed = try_variant_get(parsed, "$[1]", "string") == _END_SENTINEL
        return when(is_fully_parsed, try_variant_get(parsed, f"$[0]{path}", data_type))

    return evaluate_once(wrapped, extract_value)


def json_as(value: Column, data_type: str) -> Column:
    """Cast a JSON object to a struct or map. Other values become null."""
    return try_variant_get(value, "$", data_type)


def json_string(value: Column) -> Column:
    """Extract a JSON string. Other values become null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Cast a 64-bit JSON integer literal to a long. Other values become null."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("long"))


def json_number(value: Column) -> Column:
    """Cast a JSON number or decimal string to a double. Other values become null."""
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    return when(is_number, value.try_cast("double")).otherwise(
        parse_decimal(value.try_cast("string"))
    )


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, string, number, boolean or null."""
    variant_type = schema_of_variant(value)
    return (
        when(value.isNull() | (variant_type == "VOID"), "null")
        .when(variant_type.startswith("OBJECT"), "object")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.isin("STRING", "BOOLEAN"), lower(variant_type))
        .otherwise("number")
    )
