"""The table catalog for one deployment, stored under a single root directory."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from wickline import schemas
from wickline.folders import list_names
from wickline.functions.clock import DAY_S, bar_day, bar_label, utc_date
from wickline.sources.keyed_tables import KeyedTable
from wickline.sources.tables import Partitioning, Table

DEFAULT_HOST = "wickline"


def partition_by_day(timestamp_col: str) -> Partitioning:
    """Partition by the UTC date of a timestamp column."""
    return Partitioning("day", utc_date(timestamp_col))


def partition_by_date(date_col: str) -> Partitioning:
    """Partition by the value of a date column."""
    return Partitioning("date", col(date_col))


def partition_ticks_by_bar_day(timestamp_col: str) -> Partitioning:
    """Partition ticks by daily bar, so each day's bars can be built from a single partition."""
    return Partitioning("day", bar_day(timestamp_col))


def partition_bars_by_bar_day() -> Partitioning:
    """Partition bars by their enclosing daily bar, matching the partitioning of their ticks."""
    return Partitioning("day", utc_date(bar_label("timestamp", DAY_S, offset_s=0)))


def partition_by_symbol(num_buckets: int) -> Partitioning:
    """Hash-partition by symbol into a fixed number of buckets."""
    return Partitioning("bucket", pmod(xxhash64("symbol"), lit(num_buckets)))


class Warehouse:
    """A catalog of the tick, bar, metric and auxiliary ingestion tables.

    ``history`` is the path of existing Parquet data that seeds the tick table. ``host`` tags this
    deployment's metric points. ``tick_schema`` is the initial schema for a new tick table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: str | None = None,
        host: str = DEFAULT_HOST,
        tick_schema: str = schemas.TICKS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.host = host
        # Sorting files by symbol lets single-symbol jobs skip the row groups of other symbols.
        self.ticks = self.table(
            "ticks",
            tick_schema,
            partitioning=partition_ticks_by_bar_day("created_at"),
            sort_by=["symbol"],
            history=history,
        )
        # Expired ticks are archived as bars: one table covers all ticks, the other usable ticks.
        archive_options = {
            "partitioning": partition_ticks_by_bar_day("opened_at"),
            "confirmed_by": self.ticks,
        }
        self.archive = self.table(
            "archive_bars", schemas.ARCHIVED_BARS_SCHEMA, **archive_options
        )
        self.usable_archive = self.table(
            "archive_usable_bars", schemas.ARCHIVED_BARS_SCHEMA, **archive_options
        )
        # Bars for the tracked symbol, for all symbols, and from another deployment's archive.
        self.bars = self._bar_tables("", schemas.BARS_SCHEMA)
        daily_options = {
            "partitioning": partition_bars_by_bar_day(),
            "sort_by": ["symbol", "timestamp"],
        }
        self.market_bars = self._bar_tables(
            "market_", schemas.COUNTED_BARS_SCHEMA, **daily_options
        )
        self.rolled_up_bars = self._bar_tables(
            "rollup_", f"{schemas.BARS_SCHEMA}, bars bigint", **daily_options
        )
        self.points = self.table("metric_points", schemas.METRIC_POINTS_SCHEMA)
        self.journal = self.table(
            "poll_journal",
            schemas.POLL_JOURNAL_SCHEMA,
            partitioning=partition_by_day("fetched_at"),
        )
        self.failed_polls = self.table("failed_polls", schemas.FAILED_POLLS_SCHEMA)
        self.refused_ticks = self.table("refused_ticks")

    def _bar_tables(self, prefix: str, schema: str, **options) -> dict[int, Table]:
        names = schemas.BAR_TABLES.items()
        return {
            width_s: self.table(prefix + name, schema, **options)
            for width_s, name in names
        }

    def bars_of(self, symbol: str | None) -> dict[int, Table]:
        """Return the single-symbol bar tables, or the market-wide ones if ``symbol`` is None."""
        return self.market_bars if symbol is None else self.bars

    def delivery_journal(self, job: str) -> Table:
        """Return the table of deliveries ingested by ``job``."""
        by_day = partition_by_day("received_at")
        return self.table(
            f"{job}_deliveries", schemas.TICK_BATCHES_SCHEMA, partitioning=by_day
        )

    def table(self, name: str, schema: str | None = None, **options) -> Table:
        """Return the named table under the root, passing ``options`` through to ``Table``."""
        return Table(self.spark, f"{self.root}/{name}", schema, **options)

    def keyed_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        partitioning: Partitioning,
    ) -> KeyedTable:
        """Return a table that is upserted by ``key``. A row's key must determine its partition."""
        parts_table = self.table(
            f"{name}/parts", schema, partitioning=partitioning, sort_by=key
        )
        return KeyedTable(parts_table, key, merge)

    @property
    def monitored(self) -> dict[str, Table]:
        """The tick table and the six bar tables, by name."""
        bars = {
            schemas.BAR_TABLES[width_s]: table for width_s, table in self.bars.items()
        }
        return {"ticks": self.ticks, **bars}

    @property
    def standard_tables(self) -> dict[str, Table]:
        """The tables common to every warehouse, by name."""
        return self.monitored | {
            "archive_bars": self.archive,
            "archive_usable_bars": self.usable_archive,
            "metric_points": self.points,
            "poll_journal": self.journal,
            "failed_polls": self.failed_polls,
        }

    def all_tables(self) -> dict[str, Table]:
        """Return the standard tables and any others found up to two levels below the root."""

        def list_subdirs(path: str) -> list[str]:
            return [
                name
                for name in list_names(self.spark, path)
                if re.fullmatch(r"\w+", name)
            ]

        top_level = list_subdirs(self.root)
        nested = [
            f"{name}/{child}"
            for name in top_level
            for child in list_subdirs(f"{self.root}/{name}")
        ]
        tables = {
            name: self.table(name, confirmed_by=self.ticks)
            for name in top_level + nested
        }
        return {
            name: t for name, t in tables.items() if t.has_files
        } | self.standard_tables

    def create_views(self) -> None:
        """Register a snapshot of each top-level table as a temporary view with the same name."""
        for name, table in self.all_tables().items():
            if "/" not in name:
                table.read().createOrReplaceTempView(name)
