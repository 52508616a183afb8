"""Serialize metric points to line protocol, a text ingestion format for time-series databases.

Each line has the form ``<measurement>,<tag>=<text>,... <field>=<number>i,... <epoch nanoseconds>``.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    map_contains_key,
    map_entries,
    map_filter,
    regexp_replace,
    replace,
    size,
    sort_array,
    transform,
    unix_micros,
    when,
)


def _escape(text: Column, separators: str = ", =") -> Column:
    """Backslash-escape separators, backslashes and line breaks."""
    text = regexp_replace(text, rf"[\\{separators}]", r"\\$0")
    for line_break, escape_sequence in {"\n": r"\n", "\r": r"\r"}.items():
        text = replace(text, lit(line_break), lit(escape_sequence))
    return text


def _format_pairs(map_col: Column, format_value: Callable[[Column], Column]) -> Column:
    """Format map entries as ``key=value`` in key order, or null where ``format_value`` is null."""
    return transform(
        sort_array(map_entries(map_col)),
        lambda entry: concat(
            _escape(entry["key"]), lit("="), format_value(entry["value"])
        ),
    )


def point_rejection_reason(measurement: Column, tags: Column, fields: Column) -> Column:
    """Return the reason a point cannot be serialized, or null if it is valid."""
    non_null_fields = map_filter(fields, lambda _, value: value.isNotNull())
    non_empty_tags = map_filter(tags, lambda _, value: value != "")
    return (
        when(coalesce(size(non_null_fields), lit(0)) < 1, "no value")
        .when(coalesce(measurement, lit("")) == "", "no measurement")
        .when(measurement.startswith("#"), "reads as a comment")
        .when(
            map_contains_key(non_null_fields, "")
            | map_contains_key(non_empty_tags, ""),
            "empty name",
        )
    )


def format_point(
    measurement: Column, tags: Column, fields: Column, timestamp: Column
) -> Column:
    """Serialize a valid point, omitting null fields and empty tags, which the format disallows."""
    tag_pairs = _format_pairs(tags, lambda value: when(value != "", _escape(value)))
    field_pairs = _format_pairs(
        fields, lambda value: concat(value.cast("string"), lit("i"))
    )
    return concat_ws(
        " ",
        concat_ws(",", _escape(measurement, ", "), tag_pairs),
        concat_ws(",", field_pairs),
        (unix_micros(timestamp).cast("decimal(19)") * 1000).cast("string"),
    )
