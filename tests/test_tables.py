"""Tests for table storage: writes are atomic, safe to retry, and never delete files."""

import random
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, raise_error, when

from tests.support import (
    assert_rows,
    utc_time,
    copy_without,
    create_df,
    collect_rows,
    write_dataset,
)
from wickline.schemas import TICKS
from wickline.scratch import new_scratch_path
from wickline.sources.datasets import dataset_path
from wickline.sources.tables import NULL_PARTITION, ConcurrentWriteError, Table
from wickline.sources.warehouse import partition_by_day

MONDAY = ("A", 1.0, utc_time("2024-01-01"))
TUESDAY = ("B", 2.0, utc_time("2024-01-02"))
LATER_TUESDAY = ("C", 3.0, utc_time("2024-01-02", 60))
NULL_TIME_ROW = ("D", None, None)


@pytest.fixture
def ticks(spark):
    return lambda *rows: create_df(spark, "ticks", rows)


@pytest.fixture
def open_table(spark, tmp_path):
    def _open_table(partitioned=True, **options):
        partitioning = partition_by_day("created_at") if partitioned else None
        return Table(
            spark, str(tmp_path / "table"), TICKS, partitioning=partitioning, **options
        )

    return _open_table


def test_conflicting_concurrent_write_fails_and_can_be_retried(open_table, ticks):
    slow_table = open_table()
    original_parquet = DataFrameWriter.parquet

    def write_with_conflict(writer, path):
        original_parquet(writer, path)
        if path.endswith("slow.1"):
            open_table().append(ticks(TUESDAY), "quick.1")

    with mock.patch.object(DataFrameWriter, "parquet", write_with_conflict):
        with pytest.raises(ConcurrentWriteError):
            slow_table.append(ticks(MONDAY), "slow.1")
    assert_rows(open_table().read(), [TUESDAY])
    version_before_retry = open_table().version
    slow_table.append(ticks(MONDAY), "slow.1")
    assert_rows(open_table().read_since(version_before_retry), [MONDAY])


@pytest.mark.parametrize("partitioned", [False, True])
def test_append_adds_rows_and_replace_overwrites(open_table, ticks, partitioned):
    table = open_table(partitioned)
    assert_rows(table.read(), [])
    table.append(ticks(MONDAY, NULL_TIME_ROW))
    table.append(ticks())
    table.append(ticks(MONDAY).select("created_at", "price", "symbol"))
    snapshot = open_table(partitioned).read()
    table.replace(table.read().distinct())
    table.append(ticks(TUESDAY))
    assert_rows(open_table(partitioned).read(), [MONDAY, NULL_TIME_ROW, TUESDAY])
    assert_rows(snapshot, [MONDAY, MONDAY, NULL_TIME_ROW])


def test_tagged_writes_are_idempotent(open_table, ticks):
    open_table().append(ticks(MONDAY), "first")
    table = open_table()
    version = table.version
    table.append(ticks(TUESDAY), "first")
    table.append(ticks(LATER_TUESDAY), "second")
    assert_rows(table.read(), [MONDAY, LATER_TUESDAY])
    assert_rows(table.read_tagged("first"), [MONDAY])
    assert_rows(table.read_since(version), [LATER_TUESDAY])


@pytest.mark.parametrize("partitioned", [False, True])
def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    open_table, ticks, partitioned
):
    table = open_table(partitioned)
    table.replace(ticks(MONDAY))
    failing_price = when(col("symbol") == "C", raise_error("lost")).otherwise(
        col("price")
    )
    failing_df = (
        ticks(TUESDAY, LATER_TUESDAY).repartition(2).withColumn("price", failing_price)
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "t")
    assert_rows(open_table(partitioned).read(), [MONDAY])
    table.replace(ticks(TUESDAY), "t")
    assert_rows(open_table(partitioned).read(), [TUESDAY])


def test_files_without_success_marker_are_ignored(open_table, ticks):
    table = open_table(partitioned=False)
    table.append(ticks(MONDAY))
    table.replace(ticks(TUESDAY), "cut")
    next(Path(table.path).glob("*-cut/_SUCCESS")).unlink()
    assert not table.has("cut")
    assert_rows(open_table(partitioned=False).read(), [MONDAY])


def test_replace_partitions_clears_partitions_without_new_rows(open_table, ticks):
    table = open_table()
    table.append(ticks(MONDAY, TUESDAY, NULL_TIME_ROW))
    table.replace_partitions(ticks(LATER_TUESDAY), ["2024-01-01", "2024-01-02"])
    table.append(ticks(TUESDAY))
    assert_rows(open_table().read(), [TUESDAY, LATER_TUESDAY, NULL_TIME_ROW])


def test_read_prunes_unrequested_partitions(open_table, ticks):
    table = open_table()
    table.append(ticks(MONDAY, TUESDAY, NULL_TIME_ROW))
    pruned_df = table.read(table.partitions_of(ticks(LATER_TUESDAY, NULL_TIME_ROW)))
    assert_rows(pruned_df, [TUESDAY, NULL_TIME_ROW])
    assert not any("2024-01-01" in path for path in pruned_df.inputFiles())


def test_history_is_read_in_place_and_not_modified(open_table, ticks, tmp_path):
    history_path = dataset_path(
        write_dataset(tmp_path / "data", ticks=[MONDAY, TUESDAY]), "ticks"
    )
    original_bytes = Path(history_path).read_bytes()
    table = open_table(history=history_path)
    table.append(ticks(NULL_TIME_ROW))
    assert_rows(table.read(), [MONDAY, TUESDAY, NULL_TIME_ROW])
    assert_rows(table.read(["2024-01-02"]), [TUESDAY])
    table.replace_partitions(ticks(), ["2024-01-01"])
    assert_rows(open_table(history=history_path).read(), [TUESDAY, NULL_TIME_ROW])
    assert Path(history_path).read_bytes() == original_bytes


def test_schema_is_inferred_from_stored_files(open_table, ticks):
    open_table().replace(ticks(MONDAY).withColumn("price", col("price").cast("float")))
    assert open_table().schema["price"].dataType.simpleString() == "float"
    assert collect_rows(open_table().read()) == [MONDAY]


def test_compaction_rewrites_only_fragmented_partitions(open_table, ticks):
    table = open_table()
    table.append(ticks(MONDAY, TUESDAY))
    table.append(ticks(LATER_TUESDAY))
    monday_files = table.read(["2024-01-01"]).inputFiles()
    table.compact()
    table.compact()
    assert_rows(open_table().read(), [MONDAY, TUESDAY, LATER_TUESDAY])
    assert table.read(["2024-01-01"]).inputFiles() == monday_files
    assert len(table.read(["2024-01-02"]).inputFiles()) == 1
    assert table.version == 3


def test_superseded_lists_only_directories_unused_by_reads_and_jobs(open_table, ticks):
    table = open_table()
    table.append(ticks(MONDAY), "feed.old")
    table.append(ticks(MONDAY), "load.7")
    table.replace(ticks(MONDAY, TUESDAY), "feed.base")
    table.replace_partitions(ticks(MONDAY), ["2024-01-01"], "feed.outdated")
    table.replace_partitions(ticks(), ["2024-01-01"], "feed.removal")
    table.append(ticks(NULL_TIME_ROW), "feed.new")
    assert [path.rpartition(".")[2] for path in table.superseded()] == [
        "outdated",
        "old",
    ]
    assert table.last_step("load") == 7


def test_replace_is_not_superseded_while_it_masks_older_rows(open_table, ticks):
    table = open_table()
    table.append(ticks(TUESDAY), "load.1")
    table.replace(ticks(MONDAY))
    table.replace_partitions(ticks(MONDAY), ["2024-01-01"])
    assert table.superseded() == []


@pytest.mark.parametrize("seed", [1, 2])
def test_random_writes_and_cleanups_match_in_memory_model(spark, ticks, tmp_path, seed):
    rng = random.Random(seed)
    samples = [MONDAY, TUESDAY, NULL_TIME_ROW]
    partition_by_row = dict(zip(samples, ["2024-01-01", "2024-01-02", NULL_PARTITION]))
    history_path = dataset_path(
        write_dataset(tmp_path / "data", ticks=samples), "ticks"
    )
    table_options = {
        "partitioning": partition_by_day("created_at"),
        "history": history_path,
    }
    table, expected = (
        Table(spark, str(tmp_path / "table"), TICKS, **table_options),
        samples,
    )
    for step in range(14):
        rows, tag = (
            rng.sample(samples, rng.randint(0, 2)),
            f"{rng.choice('abc')}.{step}",
        )
        match rng.choice(["append", "append", "patch", "patch", "replace", "compact"]):
            case "append":
                table.append(ticks(*rows), tag)
                expected = expected + rows
            case "patch":
                replaced = {
                    partition_by_row[row] for row in [*rows, rng.choice(samples)]
                }
                table.replace_partitions(ticks(*rows), replaced, tag)
                expected = [
                    row for row in expected if partition_by_row[row] not in replaced
                ] + rows
            case "replace":
                table.replace(ticks(*rows), tag)
                expected = rows
            case "compact":
                table.compact()
        cleaned_path = copy_without(
            table.path, tmp_path / f"copy{step}", table.superseded()
        )
        table = Table(spark, cleaned_path, TICKS, **table_options)
        assert_rows(table.read(), expected)
        assert table.count() == len(expected)


def test_corrupt_manifest_is_ignored(open_table, ticks):
    table = open_table()
    table.append(ticks(MONDAY, NULL_TIME_ROW))
    assert table.count() == 2
    # Simulate a manifest truncated by an interrupted write.
    Path(table.path, "_manifest.json").write_text('{"names": {')
    assert open_table().count() == 2


def test_warehouse_discovers_tables_with_unknown_partitioning(spark, warehouse, ticks):
    partitioning = partition_by_day("created_at")
    daily_table = warehouse.table("daily", partitioning=partitioning)
    daily_table.append(ticks(MONDAY, TUESDAY))
    daily_table.replace_partitions(ticks(LATER_TUESDAY), ["2024-01-02"])
    daily_table.append(ticks(MONDAY))
    warehouse.table("blank", partitioning=partitioning).append(ticks())
    for row in (MONDAY, TUESDAY):
        warehouse.table("live/recent").replace(ticks(row))

    tables = warehouse.all_tables()
    assert tables.keys() - warehouse.standard_tables.keys() == {"daily", "live/recent"}
    assert len(tables["live/recent"].superseded()) == 1
    tables["daily"].compact()
    warehouse.create_views()
    assert_rows(spark.table("daily"), [MONDAY, MONDAY, LATER_TUESDAY])


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = master
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "x")
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert new_scratch_path(mock_spark, "x").startswith("hdfs:///shared/wickline/")
