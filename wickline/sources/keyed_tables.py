"""Merge-on-read tables that support upserts by key.

Late ticks span nearly every day partition, so rewriting the affected partitions would rewrite the
whole table on every batch. Instead, an upsert only appends its own rows. Partitions with multiple
writes are merged on read until ``compact`` rewrites them.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickline.operators.joins import prefilter_by_keys
from wickline.sources.tables import Table


@dataclass(frozen=True)
class KeyedTable:
    """A table that uses ``merge`` to resolve rows with the same ``key``.

    Merging incrementally must produce the same result as merging all rows at once. Each write to
    ``parts`` is pre-merged, so a partition with a single write needs no merge on read.
    """

    parts: Table
    key: Sequence[str]
    merge: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Return the current rows. Only uncompacted partitions are shuffled."""
        uncompacted = self._scattered()
        compacted_rows = self.parts.read(
            self.parts.writes_per_partition().keys() - uncompacted
        )
        return compacted_rows.unionByName(self.merge(self.parts.read(uncompacted)))

    def read_keys(self, rows: DataFrame) -> DataFrame:
        """Return the current rows matching the keys in ``rows``, scanning only their partitions."""
        key_cols = list(self.key)
        candidates = prefilter_by_keys(
            self.parts.read(self.parts.partitions_of(rows)), rows, key_cols
        )
        return (
            self.merge(candidates)
            .join(rows.select(*key_cols), key_cols, "left_semi")
            .select(candidates.columns)
        )

    def upsert(self, changes: DataFrame, tag: str | None = None) -> None:
        """Upsert ``changes`` by key in a single append, without rewriting existing rows."""
        self.parts.append(self.merge(changes), tag)

    def compact(self) -> None:
        """Merge and rewrite partitions with multiple writes. Query results are unchanged."""
        if uncompacted := self._scattered():
            self.parts.replace_partitions(
                self.merge(self.parts.read(uncompacted)), uncompacted
            )

    def _scattered(self) -> set[str]:
        return {
            name
            for name, count in self.parts.writes_per_partition().items()
            if count > 1
        }
