"""Test word hashing, packed shuffles, sampling and connected components against plain Python."""

import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tests.llm.corpus import min_component_ids
from tests.support import assert_rows
from wickline.llm import components, frames, parcels
from wickline.llm.frames import bounded_sample
from wickline.llm.words import shingles

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "b" * 8, "c" * 31, "é", "\0", "\xa0", " ", "\n", "\x0b"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=30).map("".join), max_size=6
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_shingle_hashes_match_iff_words_match(texts):
    expected = []
    for words in ((text or "").lower().encode().split() for text in texts):
        count = max(len(words) - 2, bool(words))
        expected.append([tuple(words[start : start + 3]) for start in range(count)])
    hashes, offsets = shingles(pa.array(["skipped", *texts], pa.string())[1:], 3)
    assert np.diff(offsets).tolist() == list(map(len, expected))
    flattened = sum(expected, [])
    assert len(set(zip(flattened, hashes))) == len(set(flattened)) == len(set(hashes))


def make_table_producer():
    return lambda batches: (pa.Table.from_batches([batch]) for batch in batches)


@pytest.mark.parametrize(("fan_out", "tasks"), [(2, 1), (2, 8), (parcels.FAN_OUT, 8)])
def test_sums_and_shared_entries_in_one_or_more_shuffle_stages(
    spark, monkeypatch, fan_out, tasks
):
    monkeypatch.setattr(parcels, "TASKS_PER_PARTITION", tasks)
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "BULK_BYTES", 500)
    rng = random.Random(0)
    schema = "key long, doc_id long"
    keys = [rng.randint(-(2**63), 2**63 - 1) for _ in range(300)]
    entries = [(rng.choice(keys), rng.randint(-1, 2)) for _ in range(500)]
    totals = Counter()
    doc_ids_by_key = defaultdict(set)
    for key, doc_id in entries:
        totals[key] += doc_id
        doc_ids_by_key[key].add(doc_id)
    source_df = spark.createDataFrame(entries, schema)
    assert_rows(
        parcels.sums(source_df, make_table_producer(), 5, schema), totals.items()
    )
    shared = [entry for entry in entries if len(doc_ids_by_key[entry[0]]) > 1]
    assert_rows(
        parcels.find_shared_entries(source_df, make_table_producer(), 5, schema), shared
    )


def test_hot_key_is_distributed_across_all_shards(spark):
    source_df = spark.range(6000).selectExpr("7L as key", "id as doc_id")
    shared_df = parcels.find_shared_entries(
        source_df, make_table_producer(), 6, "key long, doc_id long"
    )
    sizes = [
        size for _, size in shared_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 6000 and max(sizes) < 1200


def test_finds_connected_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 25)
    rng = random.Random(0)
    edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(50)]
    expected = [
        pair
        for pair in min_component_ids(range(90), edges).items()
        if pair[0] != pair[1]
    ]
    assert_rows(
        components.find_connected_components(
            spark.createDataFrame(edges, components.LINKS)
        ),
        expected,
    )


def test_materialize_step_returns_freed_jvm_memory_to_os(spark, monkeypatch):
    monkeypatch.setattr(frames, "materialize", lambda df: df)
    df = spark.range(1)
    platform = spark._jvm.org.apache.spark.unsafe.Platform
    block_size = 100_000
    status_path = Path(
        f"/proc/{spark._jvm.java.lang.ProcessHandle.current().pid()}/status"
    )

    def read_rss_bytes():
        return 1024 * int(re.search(r"RssAnon:\s+(\d+)", status_path.read_text())[1])

    # Fragment memory with live blocks so the allocator cannot release the freed ones on its own.
    blocks = [platform.allocateMemory(block_size) for _ in range(1000)]
    live_blocks = set(blocks[::-20])
    for block in blocks:
        platform.copyMemory(None, blocks[0], None, block, block_size)
    for block in set(blocks) - live_blocks:
        platform.freeMemory(block)
    rss_before = read_rss_bytes()
    frames.materialize_step(df)
    released_bytes = rss_before - read_rss_bytes()
    for block in live_blocks:
        platform.freeMemory(block)
    assert released_bytes > block_size * len(blocks) / 2


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample = bounded_sample(spark.range(5000), 100, "id").collect()
    assert 70 <= len(sample) <= 100
    assert_rows(bounded_sample(spark.range(5000).repartition(2), 100, "id"), sample)
