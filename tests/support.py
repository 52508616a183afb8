"""Test helpers for building small tables and comparing results."""

import json
import math
import shutil
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from unittest import mock
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from wickline.sources.tables import Table

NAN, INF = float("nan"), float("inf")
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us", "UTC")
_TICK_COLUMNS = {"symbol": _TEXT, "price": _DOUBLE, "created_at": _TIME}
_OHLC_COLUMNS = dict.fromkeys(["open", "high", "low", "close"], _DOUBLE)
TABLE_SCHEMAS = {
    "ticks": _TICK_COLUMNS,
    "tick_batches": {"batch_id": _LONG, "received_at": _TIME, **_TICK_COLUMNS},
    "quote_polls": {
        "poll_id": _LONG,
        "fetched_at": _TIME,
        "requested_ids": _TEXT,
        "body": _TEXT,
    },
    "pending_rows": {"request_id": _LONG, "row_no": _LONG, "cells": pa.list_(_TEXT)},
    "archive_bars": {"timestamp": _TIME, "symbol": _TEXT, **_OHLC_COLUMNS},
    "metric_points": {
        "measurement": _TEXT,
        "tags": pa.map_(_TEXT, _TEXT),
        "fields": pa.map_(_TEXT, _LONG),
        "time": _TIME,
    },
    "watchlist": {"asset_id": _TEXT, "symbol": _TEXT},
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "event_type": _TEXT,
        "value": _DOUBLE,
    },
}


def utc_time(text, seconds=0):
    """Parse ISO text as a UTC timestamp and add ``seconds``. The date defaults to 2024-01-01."""
    iso_text = text if "-" in text else f"2024-01-01 {text}"
    return datetime.fromisoformat(iso_text).replace(tzinfo=timezone.utc) + timedelta(
        seconds=seconds
    )


def body(**prices):
    """Build a JSON response body with a USD quote per symbol, using the symbol as the asset ID."""
    data = {
        symbol: {"symbol": symbol, "quote": {"USD": {"price": p}}}
        for symbol, p in prices.items()
    }
    return json.dumps({"data": data})


def create_arrow_table(name, rows):
    columns = TABLE_SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def create_df(spark, name, rows):
    """Create a DataFrame with the schema of the dataset table ``name``."""
    return spark.createDataFrame(create_arrow_table(name, rows))


def write_dataset(data_dir, **tables):
    """Write every dataset table as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_sql(data_dir, statement):
    """Run DuckDB SQL against a dataset directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def load_valid_series(data_dir):
    """Return (time, price) pairs per symbol for ticks that are valid for price calculations."""
    series = defaultdict(list)
    for symbol, price, time in collect_rows(pq.read_table(f"{data_dir}/ticks.parquet")):
        if None not in (symbol, price, time) and time >= EPOCH and 0 < price < INF:
            series[symbol].append((time, price))
    return series


def count_rows_read(spark, action):
    """Count the rows that the Spark jobs of ``action`` read from files, including temporary files."""
    context, tag = spark.sparkContext, uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    tracker = context.statusTracker()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_context.statusTracker().getJobIdsForTag(tag))
    # In a long-running session, Spark quickly evicts skipped stages from the status store.
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage).inputRecords()
        for stage in stages
    )


class Stopped(Exception):
    """Raised to simulate a job being killed externally."""


def fail_on_write(name):
    """Return a context manager that makes writes to the table ``name`` raise ``Stopped``."""
    original_write = Table._write

    def write_or_raise(table, *args):
        if name in table.path.split("/"):
            raise Stopped
        original_write(table, *args)

    return mock.patch.object(Table, "_write", write_or_raise)


def copy_without(source_dir, target_dir, excluded_paths):
    """Copy a directory tree, skipping ``excluded_paths``."""

    def get_ignored_names(parent, names):
        return [name for name in names if f"{parent}/{name}" in excluded_paths]

    return shutil.copytree(source_dir, str(target_dir), ignore=get_ignored_names)


def _to_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_rows(result):
    """Collect a DataFrame or Arrow table as tuples, in row order, with zoned timestamps in UTC."""
    columns = [
        column.cast(_TIME) if getattr(column.type, "tz", None) else column
        for column in _to_arrow(result).columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def _sort_key(row):
    """Return a sort key with non-float values first, so rounding errors do not reorder rows."""
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    floats = [
        (1, 0) if math.isnan(cell) else (0, cell)
        for cell in row
        if isinstance(cell, float)
    ]
    return non_floats, floats, [cell is None for cell in row]


def _cells_equal(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-5
        )
    return actual == expected


def assert_rows(result, expected, tolerance=0.0):
    """Assert that the result has exactly the expected rows, in any order. NaNs compare equal."""
    actual = sorted(collect_rows(result), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        cells = zip(actual_row, expected_row, strict=True)
        assert all(
            _cells_equal(*pair, tolerance) for pair in cells
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_results_equal(result, expected, tolerance=0.0):
    """Assert that two results have the same column names, column types and rows."""

    def normalize_schema(table):
        return [
            (f.name, _TIME if getattr(f.type, "tz", None) else f.type)
            for f in table.schema
        ]

    result = _to_arrow(result)
    expected = _to_arrow(expected)
    assert normalize_schema(result) == normalize_schema(
        expected
    ), f"{normalize_schema(result)} != {normalize_schema(expected)}"
    assert_rows(result, collect_rows(expected), tolerance)
