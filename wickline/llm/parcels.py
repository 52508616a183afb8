"""Shuffle one small entry per word of a corpus without the overhead of one Spark row per word.

Each task sorts the entries from a batch of text by shard and serialises each shard's entries into a
block (the ``parcel`` column): a Parquet buffer with delta-encoded keys, a quarter of the size of
the equivalent shuffled rows. Spark shuffles the blocks, and each shard is read by a single task.
Entries are tables of integer or boolean columns, including ``key`` and ``shard``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, pmod, spark_partition_id

from wickline.llm.arrays import (
    columns_to_numpy,
    splitmix64,
    release_memory,
    find_run_bounds,
)
from wickline.session import get_shuffle_partitions

# Number of entries that one task holds in memory.
SHARD_ENTRIES = 1_000_000
BULK_BYTES = 8 * 2**20
# Maximum number of blocks per input table. Higher shard counts need multiple shuffle rounds.
FAN_OUT = 256
# Maximum tasks per configured shuffle partition. Above it, a task processes several shards.
TASKS_PER_PARTITION = 8
PARCELS = "shard int, parcel binary"

Producer = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]]


def shard_count(spark: SparkSession, entries: float) -> int:
    """Return a shard count high enough to bound task memory and use every core."""
    return max(ceil(entries / SHARD_ENTRIES), spark.sparkContext.defaultParallelism)


def get_shard_ids(keys: np.ndarray, shards: int) -> np.ndarray:
    """Hash each key to a shard id."""
    return (splitmix64(keys) % shards).astype(np.int32)


def pack_blocks(source: DataFrame, producer: Producer, shards: int) -> DataFrame:
    """Run ``producer`` on the batches of each source partition and pack its entries into blocks.

    A very high shard count would result in tiny blocks. In that case, entries are first shuffled by
    shard range and repacked with the entries of other batches, as in a radix sort.
    """
    num_rounds = next(n for n in count(1) if FAN_OUT**n >= shards)
    fan_out = next(n for n in count(1) if n**num_rounds >= shards)
    stride = fan_out ** (num_rounds - 1)
    blocks = source.mapInArrow(_make_pack_task(producer, stride), PARCELS)
    while stride > 1:
        width = least(lit(stride), shards - col("shard"))
        target_shard = col("shard") + pmod(F.hash(spark_partition_id()), width)
        stride //= fan_out
        repack = _make_pack_task(map_shards(unpack_in_bulk), stride)
        blocks = shuffle_blocks(blocks, shards, target_shard).mapInArrow(
            repack, PARCELS
        )
    return blocks


def shuffle_blocks(
    blocks: DataFrame, shards: int, target_shard: Column | None = None
) -> DataFrame:
    """Repartition blocks by ``target_shard`` (default: ``shard``), grouping them by shard."""
    num_tasks = min(
        shards, TASKS_PER_PARTITION * get_shuffle_partitions(blocks.sparkSession)
    )
    target_shard = col("shard") if target_shard is None else target_shard
    shuffled = blocks.repartitionById(
        num_tasks, (target_shard.cast("long") * num_tasks / shards).cast("int")
    )
    return shuffled if num_tasks == shards else shuffled.sortWithinPartitions("shard")


def merge(blocks: DataFrame, shards: int) -> DataFrame:
    """Compact each shard's entries into a few large blocks."""
    return shuffle_blocks(blocks, shards).mapInArrow(
        _make_pack_task(map_shards(unpack_in_bulk), 1), PARCELS
    )


def map_shards(handler: Callable[[Iterator[pa.RecordBatch]], Iterable]) -> Callable:
    """Return a partition function that applies ``handler`` to each shard's shuffled blocks."""

    def process_partition(batches):
        for _, shard_batches in group_batches_by(batches, "shard"):
            yield from handler(shard_batches)
        release_memory()

    return process_partition


def group_batches_by(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[object, Iterator]]:
    """Group consecutive rows by ``column`` into (value, batch iterator) pairs."""
    slices = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(find_run_bounds(*columns_to_numpy(batch, column)))
    )
    return groupby(slices, lambda batch_slice: batch_slice[column][0].as_py())


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deserialise each block into a table of entries."""
    for batch in batches:
        for block in batch["parcel"]:
            entries = pq.ParquetFile(pa.BufferReader(block.as_buffer())).read(
                use_threads=False
            )
            yield _with_keys(entries, np.cumsum(entries["key"].to_numpy()))


def unpack_in_bulk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deserialise blocks and concatenate their entries into tables of a few megabytes."""
    buffered, buffered_bytes = [], 0
    release_memory()
    for entries in unpack_blocks(batches):
        buffered.append(entries)
        buffered_bytes += entries.get_total_buffer_size()
        if buffered_bytes >= BULK_BYTES:
            yield pa.concat_tables(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_tables(buffered)
    release_memory()


def sum_by_key(entries: pa.Table) -> pa.Table:
    """Group by ``key`` and sum the other columns. The result is sorted by key."""
    keys = entries["key"].to_numpy()
    order = np.argsort(keys)
    starts = find_run_bounds(keys[order])[:-1]
    sums = {
        name: np.add.reduceat(entries[name].to_numpy()[order], starts)
        for name in entries.column_names
        if name != "key"
    }
    return pa.table({"key": keys[order[starts]], **sums})


def unpack_and_sum(batches: Iterable[pa.RecordBatch]) -> list[pa.Table]:
    """Apply ``sum_by_key`` incrementally to all blocks, so memory scales with the distinct keys.

    Returns a list with one table, or an empty list if there are no blocks.
    """
    totals = []
    for entries in unpack_in_bulk(batches):
        totals = [
            sum_by_key(pa.concat_tables([*totals, entries.drop_columns("shard")]))
        ]
    return totals


def with_shard_id(entries: pa.Table, shards: int, ignored_bits: int = 0) -> pa.Table:
    """Add a ``shard`` column by hashing each key without its lowest ``ignored_bits`` bits."""
    keys = entries["key"].to_numpy() >> ignored_bits
    return entries.append_column("shard", pa.array(get_shard_ids(keys, shards)))


def sums(source: DataFrame, producer: Producer, shards: int, schema: str) -> DataFrame:
    """Group all entries from ``producer`` by ``key`` and sum the other columns."""

    def compute_partial_sums(batches):
        return (
            with_shard_id(sum_by_key(entries), shards) for entries in producer(batches)
        )

    def compute_final_sums(batches):
        for totals in unpack_and_sum(batches):
            yield from totals.to_batches()

    shuffled = shuffle_blocks(pack_blocks(source, compute_partial_sums, shards), shards)
    return shuffled.mapInArrow(map_shards(compute_final_sums), schema)


def find_shared_entries(
    source: DataFrame, producer: Producer, shards: int, schema: str
) -> DataFrame:
    """Return the entries from ``producer`` whose ``key`` occurs with more than one ``doc_id``.

    Most keys in a corpus occur once and never become Spark rows. Hot keys are salted to avoid skew:
    if a key is already shared within one produced table, only its first entry goes to the key's
    shard and the rest are spread across all shards. ``source`` must have a deterministic row order
    so that a retried task produces the same tables.
    """

    def salt_entries(batches):
        for entries in producer(batches):
            is_shared, is_first = _flag_shared_keys(entries)
            salt = np.where(is_shared & ~is_first, np.arange(len(entries)), 0)
            shard_ids = get_shard_ids(entries["key"].to_numpy() + salt, shards)
            entries = entries.append_column("is_shared", pa.array(is_shared))
            yield entries.append_column("shard", pa.array(shard_ids))

    def filter_shared(batches):
        pending = []
        known_shared_keys = np.empty(0, np.int64)
        for entries in unpack_in_bulk(batches):
            keys, is_shared = columns_to_numpy(entries, "key", "is_shared")
            entries = entries.drop_columns(["is_shared", "shard"])
            known_shared_keys = np.union1d(known_shared_keys, keys[is_shared])
            pending.append(entries.filter(~is_shared))
            yield from entries.filter(is_shared).combine_chunks().to_batches()
        if pending:
            entries = pa.concat_tables(pending)
            is_shared = _flag_shared_keys(entries, known_shared_keys)[0]
            yield from entries.filter(is_shared).combine_chunks().to_batches()

    return shuffle_blocks(pack_blocks(source, salt_entries, shards), shards).mapInArrow(
        map_shards(filter_shared), schema
    )


def _flag_shared_keys(
    entries: pa.Table, known_shared_keys: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the entries with a shared key and of the first entry for each key.

    A key is shared if it occurs in multiple documents or is in ``known_shared_keys``.
    """
    keys, doc_ids = columns_to_numpy(entries, "key", "doc_id")
    order = np.argsort(keys)
    keys, doc_ids = keys[order], doc_ids[order]
    bounds = find_run_bounds(keys)
    starts = bounds[:-1]
    is_shared_key = np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(
        doc_ids, starts
    )
    if known_shared_keys is not None:
        is_shared_key |= np.isin(keys[starts], known_shared_keys, assume_unique=True)
    is_shared, is_first = np.zeros((2, len(keys)), bool)
    is_shared[order] = np.repeat(is_shared_key, np.diff(bounds))
    is_first[np.minimum.reduceat(order, starts)] = True
    return is_shared, is_first


def _make_pack_task(producer: Producer, stride: int) -> Callable:
    """Return a partition function that packs each table into one block per ``stride`` shards."""

    def pack_tables(batches):
        for entries in filter(len, producer(batches)):
            keys, shards = columns_to_numpy(entries, "key", "shard")
            ranges = shards // stride
            order = np.argsort(keys)
            order = order[
                np.argsort((ranges - ranges.min()).astype("u2")[order], kind="stable")
            ]
            entries, bounds = entries.take(order), find_run_bounds(ranges[order])
            blocks = [
                _serialize_entries(entries[start:stop])
                for start, stop in pairwise(bounds)
            ]
            first_shards = (ranges[order[bounds[:-1]]] * stride).astype(np.int32)
            yield pa.record_batch(
                {"shard": first_shards, "parcel": pa.array(blocks, pa.binary())}
            )

    return pack_tables


def _with_keys(entries: pa.Table, keys: np.ndarray) -> pa.Table:
    return entries.set_column(entries.column_names.index("key"), "key", pa.array(keys))


def _serialize_entries(entries: pa.Table) -> bytes:
    """Serialise entries to Parquet with delta-encoded keys.

    Key deltas and int32 columns use byte stream split encoding because their cardinality is too
    high for dictionary encoding.
    """
    sink = pa.BufferOutputStream()
    byte_split_cols = [
        field.name for field in entries.schema if field.type == pa.int32()
    ] + ["key"]
    pq.write_table(
        _with_keys(entries, np.diff(entries["key"].to_numpy(), prepend=0)),
        sink,
        use_dictionary=[
            name for name in entries.column_names if name not in byte_split_cols
        ],
        column_encoding=dict.fromkeys(byte_split_cols, "BYTE_STREAM_SPLIT"),
        compression="zstd",
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()
