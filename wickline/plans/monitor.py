"""Metric publishing: table row counts, run times and externally supplied points."""

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    to_json,
    when,
)

from wickline.functions.line_protocol import format_point, point_rejection_reason
from wickline.operators.joins import union_all
from wickline.operators.metrics import to_metric_points, has_value
from wickline.schemas import (
    COUNTS_MEASUREMENT,
    METRIC_POINTS_SCHEMA,
    RUN_TIME_MEASUREMENT,
)
from wickline.scratch import materialize
from wickline.session import run_concurrently
from wickline.sources.journals import find_missing_rows
from wickline.sources.tables import new_write_tag
from wickline.sources.warehouse import Warehouse, partition_by_day


def get_table_stats(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` and ``newest`` timestamp of the tick table and each bar table."""
    return union_all(
        table.read().select(
            lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.max("created_at" if table is warehouse.ticks else "timestamp").alias(
                "newest"
            ),
        )
        for name, table in warehouse.monitored.items()
    )


def publish_row_counts(warehouse: Warehouse, tag: str | None = None) -> DataFrame:
    """Append one point with the seven row counts and return it as stored, one column per table.

    Only files added since the last count are opened, so historical data is not rescanned.
    """
    tag = f"counts-{tag}" if tag else new_write_tag("counts")
    tables = warehouse.monitored
    row_counts = run_concurrently(
        warehouse.spark, *(table.count for table in tables.values())
    )
    count_cols = {
        name: lit(count).cast("long") for name, count in zip(tables, row_counts)
    }
    _publish_now(warehouse, COUNTS_MEASUREMENT, count_cols, tag)
    fields = (col("fields")[name].alias(name) for name in count_cols)
    return warehouse.points.read_tagged(tag).select("measurement", *fields)


@contextmanager
def timed(warehouse: Warehouse) -> Iterator[None]:
    """Publish the block's elapsed time in milliseconds if it succeeds."""
    started = time.monotonic()
    yield
    elapsed_ms = int(1000 * (time.monotonic() - started))
    _publish_now(warehouse, RUN_TIME_MEASUREMENT, {"elapsed_time": lit(elapsed_ms)})


def _publish_now(
    warehouse: Warehouse,
    measurement: str,
    fields: dict[str, Column],
    tag: str | None = None,
) -> None:
    one_row = warehouse.spark.range(1, numPartitions=1)
    point = to_metric_points(
        one_row, measurement, warehouse.host, fields, current_timestamp()
    )
    warehouse.points.append(point, tag)


def append_points(
    points: DataFrame, warehouse: Warehouse, tag: str | None = None
) -> None:
    """Append points of any measurement, routing those without a value to ``empty_points``."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.points.append(points.filter(has_value()), tag),
        lambda: warehouse.table("empty_points", METRIC_POINTS_SCHEMA).append(
            points.filter(~has_value()), tag
        ),
    )


def export_points(
    points: DataFrame, warehouse: Warehouse, output_dir: str
) -> DataFrame:
    """Write points that have not been exported yet as line protocol, and return those lines.

    Each export appends text files to ``output_dir``. Points that the format cannot represent are
    reported in ``unexported_points``. Delivery is at-least-once: an interrupted run can cause a
    duplicate line, which a time-series database treats as the same point.
    """
    point_cols = (col("measurement"), col("tags"), col("fields"))
    reason = point_rejection_reason(*point_cols)
    line = when(reason.isNull(), format_point(*point_cols, col("time")))
    text = coalesce(line, to_json(struct(*point_cols)))
    validated = points.withColumns({"reason": reason, "text": text})
    schema = "time timestamp, reason string, text string"
    journal = warehouse.table(
        "export_journal", schema, partitioning=partition_by_day("time")
    )
    new_points = materialize(find_missing_rows(journal, validated))
    lines = new_points.filter("reason is null").select(col("text").alias("line"))
    lines.write.mode("append").text(output_dir)
    journal.append(new_points)
    warehouse.table("unexported_points", schema).replace(
        journal.read().filter("reason is not null")
    )
    return lines
