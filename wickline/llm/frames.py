"""DataFrame utilities shared by several operators."""

import json
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    from_json,
    get,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from wickline.llm.arrays import BLOCK_BYTES, release_memory
from wickline.operators.joins import broadcast_if_small
from wickline.scratch import computed_meanwhile, materialize, materialized_meanwhile
from wickline.session import configured, release_driver_memory

_FREE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
# Typical bytes per word, including the space. Used only to size tasks; does not affect results.
_WORD_BYTES = 6


def materialize_step(rows: DataFrame, batch_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Write an intermediate DataFrame to shared scratch space and clean up its shuffle files.

    ``batch_bytes`` sets the Arrow batch size. The JVM and Python each hold several copies of a
    batch.
    """
    with _materialization_context(rows.sparkSession, batch_bytes):
        return materialize(rows)


@contextmanager
def stored_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame like ``materialize_step`` and delete its files on exit.

    The result must not be read after the ``with`` block.
    """
    with ExitStack() as stack:
        with _materialization_context(rows.sparkSession, BLOCK_BYTES):
            materialized = stack.enter_context(materialized_meanwhile(rows))
        yield materialized


def materialize_result(
    operator: Callable[..., DataFrame], *inputs: object
) -> DataFrame:
    """Materialize an operator's result and delete the files of its intermediate steps."""
    with computed_meanwhile(lambda: operator(*inputs)) as rows:
        return materialize_step(rows)


@contextmanager
def _materialization_context(spark: SparkSession, batch_bytes: int) -> Iterator[None]:
    with configured(spark, _FREE_SHUFFLE_FILES, "true"), configured(
        spark, _BATCH, batch_bytes
    ):
        yield
    release_memory()
    release_driver_memory(spark)


def sanitize_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid column name conflicts."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text(), *extra_columns
    )


def deduplicate_by_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and deterministically keep one row per id.

    Uniqueness is checked first, so a table with unique ids is not shuffled.
    """
    rows = rows.filter(col(key).isNotNull())
    if rows.select(count(key) == count_distinct(key)).first()[0]:
        return rows
    selected_row = max_by(struct("*"), xxhash64(to_json(struct("*"))))
    return (
        rows.groupBy(col(key).alias("id"))
        .agg(selected_row.alias("row"))
        .select("row.*")
    )


def exclude_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``, preserving all columns of ``docs``."""
    ids = broadcast_if_small(materialize_step(excluded.select("doc_id")))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count from the text size in bytes, adding two words per row."""
    total_bytes, n_rows = docs.select(F.sum(octet_length("text")), count("*")).first()
    return (total_bytes or 0) // _WORD_BYTES + 2 * n_rows


def lookup_by_index(values: Iterable[int | None], index: Column) -> Column:
    """Return ``values[index]``, or null if out of range, using one literal in the query plan."""
    return get(
        from_json(lit(json.dumps(list(values))), "array<long>"), index.cast("int")
    )


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)


def bounded_sample(
    rows: DataFrame, limit: int, *hash_columns: Column | str
) -> DataFrame:
    """Sample at most ``limit`` distinct rows, independent of row order and partitioning."""
    sample_hash = uniform_hash(*hash_columns)
    fraction = limit / max(rows.count(), 1)
    while (
        sample := materialize_step(rows.filter(sample_hash < fraction).distinct())
    ).count() > limit:
        fraction *= 0.95
    return sample
