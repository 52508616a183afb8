"""Parquet tables with atomic, idempotent writes.

Overwriting Parquet in place corrupts the table if a job fails midway. Instead, each write goes to a
new directory, ``write=<number>-<mode>-<tag>``, and is committed by a ``_SUCCESS`` marker. A write
whose tag is already committed is skipped, so job retries and micro-batch replays are safe. Tags
have the form ``<job>.<step>``. Files are never renamed or deleted. Each table supports one writer
at a time, enforced optimistically: a write fails if another starts while it is in progress, so a
stopped job leaves no stale lock.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import chain, takewhile
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, ifnull, lit, when
from pyspark.sql.types import StructType

from wickline.folders import list_names, make_folder, get_path_fingerprint, write_text
from wickline.sources.manifests import Manifest

APPEND = "append"
REPLACE = "replace"
PATCH = "patch"
# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_JOINT = "joint_"


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer starts during a write. The failed write is not committed."""


def new_write_tag(job: str) -> str:
    """Generate a unique write tag for ``job``."""
    return f"{job}.{uuid4().hex[:16]}"


def transaction_tag(name: str | None = None) -> str:
    """Return a tag for writes that commit together. See ``confirmed_by`` on ``Table``."""
    return f"{_JOINT}{name or uuid4().hex[:16]}"


class Partitioning(NamedTuple):
    """A derived partition column, such as a day or a hash bucket."""

    name: str
    value: Column

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate matching rows in ``partitions``. It never evaluates to null."""
        is_listed = self.value.isin(
            [value for value in partitions if value != NULL_PARTITION]
        )
        return when(self.value.isNull(), NULL_PARTITION in partitions).otherwise(
            is_listed
        )


class _Write(NamedTuple):
    number: int
    mode: str
    tag: str
    folder: str

    @property
    def name(self) -> str:
        return self.folder.rpartition("/write=")[2]


class _PartitionFragment(NamedTuple):
    """The output of one write to a single partition, or to an unpartitioned table."""

    write: _Write
    partition: str | None
    folder: str


class Table:
    """A versioned Parquet table stored in a directory.

    ``schema`` applies while the table has no data; afterwards it is inferred from the stored files.
    ``partitioning`` is required to write a partitioned table, but not for a full scan.
    ``history`` is the path of existing Parquet data that seeds the table. It is read in place and
    never modified; the first replace copies its remaining rows into the table directory.
    A write with a ``transaction_tag`` is committed only once the ``confirmed_by`` table commits
    the same tag, so rows can move atomically from that table to this one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        partitioning: Partitioning | None = None,
        sort_by: Sequence[str] = (),
        history: str | None = None,
        confirmed_by: "Table | None" = None,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._initial_schema = schema
        self._sort_by = sort_by
        self._history = history
        self._confirmed_by = confirmed_by
        self._schema: StructType | None = None

    @property
    def schema(self) -> StructType:
        """The table schema, with columns in their stored order."""
        if self._schema is None:
            data_paths = chain(
                (frag.folder for frag in self._pieces()), self._history_paths()
            )
            if path := next(data_paths, None):
                self._schema = self.spark.read.parquet(path).schema
            elif self._initial_schema:
                self._schema = StructType.fromDDL(self._initial_schema)
            else:
                raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        return self._schema

    @property
    def version(self) -> int:
        """The sequence number of the latest committed write, or 0 if there is none."""
        return next((write.number for write in self._writes()), 0)

    @property
    def has_files(self) -> bool:
        """Whether the table directory contains any active data files."""
        return next(self._pieces(), None) is not None

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return any(write.tag == tag for write in self._writes(tag))

    def last_append(self) -> str | None:
        """Return the tag of the latest committed append."""
        return next(
            (write.tag for write in self._writes() if write.mode == APPEND), None
        )

    def last_step(self, job: str) -> int | None:
        """Return the latest committed step of a job whose tags have numeric steps."""
        return next(
            (int(write.tag.partition(".")[2]) for write in self._writes(f"{job}.")),
            None,
        )

    def replaced_since(self, version: int | None) -> set[str] | None:
        """Return the partitions overwritten after ``version``; ``None`` if all may be affected."""
        if version is None:
            return None
        writes = list(takewhile(lambda write: write.number > version, self._writes()))
        if any(write.mode == REPLACE for write in writes):
            return None
        return set().union(*map(self._replaced_by, writes))

    def writes_per_partition(self) -> Counter:
        """Count the writes that contribute current rows to each partition."""
        return Counter(frag.partition for frag in self._pieces())

    def count(self) -> int:
        """Return the current row count, scanning only files without a cached count."""
        cache = self._manifest.rows
        fragments = list(self._pieces())
        keys = [(frag.write.name, frag.partition or "") for frag in fragments]
        if uncached := [
            f
            for f, (name, part) in zip(fragments, keys)
            if part not in cache.get(name, {})
        ]:
            part = col(self.partitioning.name) if self.partitioning else lit("")
            grouped = self._scan(uncached, "write").groupBy(
                "write", ifnull(part, lit(NULL_PARTITION))
            )
            counts = {
                (name, part): count for name, part, count in grouped.count().collect()
            }
            for name, part in keys:
                cache.setdefault(name, {}).setdefault(part, counts.get((name, part), 0))
        for path in self._history_paths():
            keys.append((fingerprint := get_path_fingerprint(self.spark, path), ""))
            if fingerprint not in cache:
                cache[fingerprint] = {
                    "": self.spark.read.schema(self.schema).parquet(path).count()
                }
        self._manifest.rows = {name: cache[name] for name, _ in keys}
        self._manifest.save(self.spark, self.path)
        return sum(cache[name][part] for name, part in keys)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or of the given partitions, isolated from later writes."""
        fragments = (
            f for f in self._pieces() if partitions is None or f.partition in partitions
        )
        df = self._scan(fragments).select(*self.schema.names)
        for path in self._history_paths() if partitions is None or partitions else []:
            history_df = self.spark.read.schema(self.schema).parquet(path)
            if partitions is not None:
                history_df = history_df.filter(self.partitioning.is_in(partitions))
            df = df.unionByName(history_df)
        return df

    def read_partitioned(self) -> DataFrame:
        """Read the rows stored in the table directory, including the partition column."""
        return self._scan(self._pieces()).select(
            *self.schema.names, self.partitioning.name
        )

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows written with ``tag``."""
        writes = (write for write in self._writes(tag) if write.tag == tag)
        return self._scan(chain(*map(self._pieces_of, writes))).select(
            *self.schema.names
        )

    def read_since(self, version: int) -> DataFrame:
        """Read the current rows that were written or rewritten after ``version``."""
        fragments = takewhile(lambda frag: frag.write.number > version, self._pieces())
        return self._scan(fragments).select(*self.schema.names)

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``, one short string per partition."""
        values_df = rows.select(self.partitioning.value.alias("value")).distinct()
        values = values_df.select(col("value").cast("string")).collect()
        return [value or NULL_PARTITION for (value,) in values]

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows, matching columns by name."""
        has_schema = self._initial_schema or self._history or self.version
        self._write(
            rows.to(self.schema.toNullable()) if has_schema else rows, APPEND, tag
        )

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(rows, REPLACE, tag)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        tag: str | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``. Any that receive no rows become empty.

        ``kept`` holds existing rows to retain from these partitions, written without a shuffle.
        """
        rows = rows.select(*self.schema.names)
        if self._history_paths():
            unaffected_df = self.read().filter(~self.partitioning.is_in(partitions))
            rows = rows if kept is None else rows.unionByName(kept)
            self._write(unaffected_df.unionByName(rows), REPLACE, tag)
        else:
            self._write(rows, PATCH, tag, partitions, kept)

    def compact(self) -> None:
        """Rewrite partitions fragmented across multiple writes, without changing their rows."""
        fragmented = [
            name for name, count in self.writes_per_partition().items() if count > 1
        ]
        if self._history_paths() or fragmented == [None]:
            self.replace(self.read())
        elif fragmented and self.partitioning:
            self.replace_partitions(self.read(fragmented), fragmented)

    def superseded(self) -> list[str]:
        """List the directories that new reads no longer need, for external cleanup.

        Each job's latest write is always excluded, because the job resumes from its tag.
        """
        latest_by_job = {
            write.tag.partition(".")[0]: write for write in sorted(self._writes())
        }
        retained = {frag.write for frag in self._pieces()} | set(latest_by_job.values())
        # A write with no current rows may still be the only tombstone for older rows.
        retained |= {
            write
            for write, overwritten in self._current_writes()
            if write.mode == REPLACE or self._replaced_by(write) - overwritten
        }
        version = self.version
        return [
            w.folder
            for w in self._attempts()
            if w.number < version and w not in retained
        ]

    @cached_property
    def _manifest(self) -> Manifest:
        return Manifest.load(self.spark, self.path)

    def _attempts(self) -> list[_Write]:
        """List all writes, committed or not, newest first."""
        writes = []
        for name in _suffixes_for_prefix("write=", list_names(self.spark, self.path)):
            number, mode, tag = name.split("-", 2)
            writes.append(_Write(int(number), mode, tag, f"{self.path}/write={name}"))
        return sorted(writes, reverse=True)

    def _writes(self, tag_prefix: str = "") -> Iterator[_Write]:
        """Yield committed writes, newest first. They are immutable, so file listings are cached."""
        for write in self._attempts():
            if write.tag.startswith(tag_prefix) and self._is_finished(write):
                yield write

    def _is_finished(self, write: _Write) -> bool:
        committed = self._manifest.names
        if write.name not in committed:
            names = list_names(self.spark, write.folder)
            in_transaction = self._confirmed_by and write.tag.startswith(_JOINT)
            if "_SUCCESS" in names and (
                not in_transaction or self._confirmed_by.has(write.tag)
            ):
                collapsed_names = {
                    "part-" if name.startswith("part-") else name for name in names
                }
                committed[write.name] = sorted(collapsed_names - {"_SUCCESS"})
        return write.name in committed

    def _pieces_of(self, write: _Write) -> list[_PartitionFragment]:
        names = self._manifest.names[write.name]
        if any(name.startswith("part-") for name in names):
            return [_PartitionFragment(write, None, write.folder)]
        partition_dirs = sorted(name for name in names if "=" in name)
        return [
            _PartitionFragment(write, name.partition("=")[2], f"{write.folder}/{name}")
            for name in partition_dirs
        ]

    def _replaced_by(self, write: _Write) -> set[str]:
        return set(_suffixes_for_prefix("_replaces-", self._manifest.names[write.name]))

    def _current_writes(self) -> Iterator[tuple[_Write, set[str]]]:
        """Yield writes back to the last replace, each with the partitions overwritten after it."""
        overwritten = set()
        for write in self._writes():
            yield write, overwritten
            if write.mode == REPLACE:
                return
            overwritten = overwritten | self._replaced_by(write)

    def _pieces(self) -> Iterator[_PartitionFragment]:
        """Yield the partition fragments in the current snapshot, newest first."""
        for write, overwritten in self._current_writes():
            yield from (
                f for f in self._pieces_of(write) if f.partition not in overwritten
            )

    def _history_paths(self) -> list[str]:
        uses_history = self._history and not any(
            write.mode == REPLACE for write in self._writes()
        )
        return [self._history] if uses_history else []

    def _scan(
        self, fragments: Iterable[_PartitionFragment], *partition_cols: str
    ) -> DataFrame:
        paths = [frag.folder for frag in fragments]
        schema = StructType(list(self.schema))
        for column in (
            (*partition_cols, self.partitioning.name)
            if self.partitioning
            else partition_cols
        ):
            schema.add(column, "string")
        if not paths:
            # The always-false filter lets the optimizer prune unions and joins with this DataFrame.
            return self.spark.createDataFrame([], schema).filter("false")
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        tag: str | None,
        replaced_partitions: Collection[str] = (),
        kept: DataFrame | None = None,
    ) -> None:
        if tag and self.has(tag):
            return
        attempts = self._attempts()
        number = max((write.number for write in attempts), default=0) + 1
        folder = (
            f"{self.path}/write={number:08d}-{mode}-{tag or new_write_tag('untagged')}"
        )
        make_folder(self.spark, folder)
        for partition in replaced_partitions:
            make_folder(self.spark, f"{folder}/_replaces-{partition}")
        if self.partitioning is None:
            writer = rows.write
        else:
            column = self.partitioning.name
            # Rebalancing splits skewed partitions across tasks and coalesces small ones.
            df = rows.withColumn(column, self.partitioning.value).hint(
                "rebalance", column
            )
            if kept is not None:
                df = df.unionByName(kept.withColumn(column, self.partitioning.value))
            writer = df.sortWithinPartitions(column, *self._sort_by).write.partitionBy(
                column
            )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.mode("append").parquet(folder)
        if any(
            write.number >= number and write.folder != folder
            for write in self._attempts()
        ):
            raise ConcurrentWriteError(f"Another job is writing to {self.path}.")
        write_text(self.spark, f"{folder}/_SUCCESS", "")
        self._schema = rows.schema
        self._manifest.forget_all_but({write.name for write in attempts})
        self._manifest.save(self.spark, self.path)


def _suffixes_for_prefix(prefix: str, names: Iterable[str]) -> list[str]:
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )
