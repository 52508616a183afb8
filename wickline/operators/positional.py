"""Cast rows to a schema by column position, reporting per-row errors instead of failing the job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    floor,
    get,
    lit,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType, TimestampType

from wickline.functions.binding import evaluate_once, with_pushdown_barrier
from wickline.functions.prices import parse_decimal

# Exclusive upper bound for timestamps: the first epoch second of the year 10000.
MAX_EPOCH_S = 253402300800


def _parse_epoch_seconds(text: Column) -> Column:
    """Parse decimal epoch seconds as a whole-second timestamp from 1970 to 9999, otherwise null."""
    # A double would round 59.99999999 up to the next second, so it is only used for range checks.
    exact = floor(text.try_cast("decimal(38,26)")).cast("long")

    def to_timestamp(approx: Column) -> Column:
        is_below_max = (approx < MAX_EPOCH_S) | (
            (approx == MAX_EPOCH_S) & (exact < MAX_EPOCH_S)
        )
        seconds = when(approx.between(0, 0.5), 0).when(
            (approx > 0) & is_below_max, exact
        )
        return timestamp_seconds(seconds)

    return evaluate_once(parse_decimal(text), to_timestamp)


def _parse_cell(text: Column, field: StructField) -> Column:
    if field.dataType == DoubleType():
        return parse_decimal(text)
    if field.dataType == TimestampType():
        return _parse_epoch_seconds(text)
    return text.try_cast(field.dataType)


def _apply_schema(
    df: DataFrame,
    schema: StructType,
    cells: list[tuple[Column, Column]],
    shape_error: Column,
) -> DataFrame:
    """Add ``error`` and ``fitted``, given a (raw, converted) pair for each schema field."""
    errors, values = [shape_error], []
    for field, (raw, converted) in zip(schema, cells, strict=True):
        field_label = "time" if field.dataType == TimestampType() else field.name
        cast_failed = raw.isNotNull() & col("fitted")[field.name].isNull()
        errors.append(when(cast_failed, f"bad {field_label}"))
        values.append(converted.alias(field.name))
    return (
        with_pushdown_barrier(df, "fitted", struct(*values))
        .withColumn("error", coalesce(*errors))
        .withColumn("fitted", when(col("error").isNull(), col("fitted")))
    )


def parse_text_cells(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the string array ``cells`` into ``schema``, reading timestamps as epoch seconds.

    Adds the ``fitted`` struct on success or an ``error`` on failure. Null cells are allowed.
    """
    raw_cells = [get("cells", position) for position in range(len(schema))]
    cells = [(text, _parse_cell(text, field)) for text, field in zip(raw_cells, schema)]
    cell_count_error = when(~array_size("cells").eqNullSafe(len(schema)), "cell count")
    return _apply_schema(df, schema, cells, cell_count_error)


def cast_columns_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns of ``df`` to the fields of ``schema``, matching them by position.

    Adds the ``fitted`` struct on success or an ``error`` on failure.
    """
    if len(df.columns) != len(schema):
        raise ValueError(f"Cannot fit the columns {df.columns} to {schema.names}.")
    cells = [
        (df[name], df[name].try_cast(f.dataType)) for name, f in zip(df.columns, schema)
    ]
    return _apply_schema(df, schema, cells, lit(None).cast("string"))
