"""Positional inserts. Rows that do not fit the schema are quarantined without raising an error."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wickline.operators.positional import cast_columns_by_position, parse_text_cells
from wickline.operators.ticks import find_new_ticks
from wickline.schemas import TICK_COLUMNS
from wickline.scratch import materialize
from wickline.sources.tables import Table


def insert_by_position(
    df: DataFrame, target: Table, quarantine: Table, tag: str | None = None
) -> None:
    """Append ``df`` to ``target``, matching columns by position rather than by name."""
    schema = target.schema
    if [field.dataType for field in df.schema] == [field.dataType for field in schema]:
        target.append(df.toDF(*schema.names), tag)
    else:
        _write_validated_rows(
            cast_columns_by_position(df, schema), target, quarantine, tag
        )


def insert_text_rows(
    df: DataFrame, target: Table, quarantine: Table, tag: str | None = None
) -> DataFrame:
    """Insert the string arrays in ``cells``; return rows with ``fitted`` values or an ``error``."""
    validated = materialize(parse_text_cells(df, target.schema))
    _write_validated_rows(validated, target, quarantine, tag)
    return validated


def _write_validated_rows(
    validated: DataFrame, target: Table, quarantine: Table, tag: str | None
) -> None:
    """Append invalid rows to ``quarantine`` and valid rows to ``target``.

    The target is written last so that its tag marks the whole insert as complete.
    """
    is_valid = col("error").isNull()
    quarantine.append(validated.filter(~is_valid).drop("fitted"), tag)
    target.append(validated.filter(is_valid).select("fitted.*"), tag)


def insert_new_ticks(deliveries: DataFrame, ticks: Table) -> DataFrame:
    """Idempotently append the delivered ticks missing from the table, and return them.

    Only the day partitions covered by the deliveries are scanned.
    """
    new_ticks = materialize(
        find_new_ticks(deliveries, ticks.read(ticks.partitions_of(deliveries)))
    )
    ticks.append(new_ticks.select(*TICK_COLUMNS))
    return new_ticks
