"""Test that upserts write only changed keys and that compaction preserves the merged rows."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import Stopped, assert_rows, utc_time, create_df, fail_on_write
from wickline.operators import joins
from wickline.schemas import TICKS
from wickline.sources.warehouse import partition_by_day

MONDAY = utc_time("2024-01-01")
TUESDAY = utc_time("2024-01-02")
INITIAL_ROWS = [("A", 1.0, MONDAY), ("B", 1.0, MONDAY), ("A", 1.0, TUESDAY)]
CHANGES = [("A", 10.0, MONDAY), ("C", 10.0, MONDAY)]
UPSERTED = [("A", 11.0, MONDAY), ("C", 10.0, MONDAY), *INITIAL_ROWS[1:]]
UPSERTED_TWICE = [("A", 21.0, MONDAY), ("C", 20.0, MONDAY), *INITIAL_ROWS[1:]]


def add_up(rows):
    """Merge rows by summing prices per key, so that double counting is detectable."""
    return (
        rows.groupBy("symbol", "created_at")
        .agg(F.sum("price").alias("price"))
        .to(rows.schema)
    )


@pytest.fixture
def table(spark, warehouse):
    key_columns = ["symbol", "created_at"]
    table = warehouse.keyed_table(
        "sums", TICKS, key_columns, add_up, partition_by_day("created_at")
    )
    table.upsert(create_df(spark, "ticks", INITIAL_ROWS))
    return table


@pytest.fixture
def changes(spark):
    return create_df(spark, "ticks", CHANGES)


def test_upsert_writes_only_changed_keys(spark, table, changes):
    for _ in range(2):
        table.upsert(changes, "feed.1")
    assert_rows(table.read(), UPSERTED)
    for tick in INITIAL_ROWS:
        version = table.parts.version
        table.upsert(create_df(spark, "ticks", [tick]))
        assert_rows(table.parts.read_since(version), [tick])


def test_read_merges_only_partitions_with_uncompacted_upserts(table, changes):
    table.upsert(changes)
    instrumented_table = replace(
        table, merge=lambda rows: add_up(rows).withColumn("price", lit(0.0))
    )
    assert_rows(instrumented_table.read().filter("price > 0"), [INITIAL_ROWS[2]])
    table.compact()
    assert_rows(instrumented_table.read(), UPSERTED)


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_read_keys_returns_only_matching_rows(
    table, changes, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    table.upsert(changes)
    assert_rows(table.read_keys(changes), UPSERTED[:2])


def test_compaction_applies_changes_exactly_once_despite_failure(table, changes):
    untouched_files = table.parts.read(["2024-01-02"]).inputFiles()
    table.upsert(changes, "feed.1")
    with fail_on_write("sums"), pytest.raises(Stopped):
        table.compact()
    assert_rows(table.read(), UPSERTED)
    for _ in range(2):
        table.compact()
        table.upsert(changes, "feed.1")
        assert_rows(table.parts.read(), UPSERTED)
    table.upsert(changes, "feed.2")
    assert_rows(table.read(), UPSERTED_TWICE)
    assert table.parts.read(["2024-01-02"]).inputFiles() == untouched_files
