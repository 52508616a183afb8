"""Test that shards of synthetic records are balanced, ordered and complete."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, write_dataset
from tests.support import assert_rows
from wickline.llm import sharding
from wickline.llm.queries import document_shards
from wickline.llm.sharding import assign_shards, write_shards

VARIABLE_LENGTH_ROWS = [
    (n, f"{n} " + generate_text(n % 7, 1 + n % 40)) for n in range(2000)
]


def collect_shards(assigned_df, rows):
    """Return each shard's records in slot order, asserting contiguous slots and no lost rows."""
    shards = defaultdict(list)
    actual = assigned_df.select("shard", "slot", "doc_id", "text").collect()
    for shard, slot, *record in sorted(actual, key=lambda row: row[:2]):
        assert slot == len(shards[shard])
        shards[shard].append(record)
    assert Counter(row[2:] for row in actual) == Counter(row[:2] for row in rows)
    return shards


def test_splits_hot_key_but_not_small_groups(spark):
    duplicates = [(-1 - n, text) for n, text in VARIABLE_LENGTH_ROWS[::40]]
    rows = (
        VARIABLE_LENGTH_ROWS
        + duplicates
        + [(5000 + n, "hot " * 25) for n in range(1200)]
    )
    shards = collect_shards(assign_shards(documents(spark, rows), 8), rows)
    sizes = [
        sum(len(text.encode()) + 8 for _, text in shards[shard]) for shard in range(8)
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)
    shards_per_text = Counter(
        text for records in shards.values() for text in {text for _, text in records}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [
        "hot " * 25
    ]


def test_small_shards_do_not_split_groups_within_max_record_size(spark):
    rows = [(n, generate_text(n % 20, 30)) for n in range(60)] + [
        (-1, generate_text("long", 150))
    ]
    shards = collect_shards(assign_shards(documents(spark, rows), 5), rows)
    assert sum(len({text for _, text in records}) for records in shards.values()) == 21


def test_range_partitions_by_key_regardless_of_input_order(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(sharding, "RANGE_ROWS", 20)
    assigned_df = assign_shards(
        documents(spark, VARIABLE_LENGTH_ROWS[::-1]), 3, key=col("text")
    )
    write_shards(assigned_df.select("shard", "slot", "text"), 3, str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/*/*.parquet"))
    actual = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert len(files) == 3 and actual == sorted(
        text for _, text in VARIABLE_LENGTH_ROWS
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS, [(None, None)] * 3])
def test_assigns_slots_to_all_edge_case_rows(spark, rows):
    assert set(collect_shards(assign_shards(documents(spark, rows), 4), rows)) <= {
        0,
        1,
        2,
        3,
    }


def test_shard_report_includes_sizes_and_checksums(spark, tmp_path):
    data_dir = write_dataset(tmp_path, documents=[(1, "é"), (2, None)])
    report = document_shards(spark, data_dir, shards=1).drop("slot")
    assert_rows(
        report, [(1, 10, 235179326, "bytes", 0, None), (2, 8, 0, "bytes", 0, None)]
    )
