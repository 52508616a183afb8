"""Live tables maintained by streaming upserts that accept arbitrarily late ticks.

With unbounded lateness, streaming state could never be evicted. These queries are therefore
stateless: each batch is aggregated and upserted into the target table, which holds the state.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wickline.operators import live
from wickline.operators.bars import live_bars
from wickline.operators.ticks import filter_keyed_ticks, filter_usable_ticks
from wickline.plans.bar_tables import live_bar_table
from wickline.schemas import BAR_COLUMNS
from wickline.scratch import materialize
from wickline.sources.keyed_tables import KeyedTable
from wickline.sources.warehouse import (
    Warehouse,
    partition_by_date,
    partition_by_day,
    partition_by_symbol,
)
from wickline.streaming.runner import Run

Transform = Callable[[DataFrame], DataFrame]

SYMBOL_BUCKETS = 8


@dataclass(frozen=True)
class LiveTable:
    """A persisted aggregate of deliveries, updated by applying ``summarize`` to each batch."""

    table: KeyedTable
    summarize: Transform
    present: Transform = lambda df: df

    def absorb(self, deliveries: DataFrame, tag: str | None = None) -> None:
        """Aggregate and upsert one batch, unless its tag is already committed."""
        self.table.upsert(self.summarize(deliveries), tag)

    def start(self, deliveries: DataFrame, run: Run) -> StreamingQuery:
        """Start a query that upserts each micro-batch into the table."""
        return run.each_batch(deliveries, self.absorb)

    def read(self) -> DataFrame:
        """Read the table with the ``present`` output transform applied."""
        return self.present(self.table.read())

    def compact(self) -> None:
        """Compact the upserted batches so they no longer need to be merged on read."""
        self.table.compact()


@dataclass(frozen=True, kw_only=True)
class AlertTable(LiveTable):
    """A live table that also persists its output rows to ``alerts``. Alerts are never retracted."""

    alerts: KeyedTable

    def absorb(self, deliveries: DataFrame, tag: str | None = None) -> None:
        """Aggregate and upsert one batch, then upsert any alerts for the affected keys."""
        updates_df = materialize(self.summarize(deliveries))
        self.table.upsert(updates_df, tag)
        self.alerts.upsert(self.present(self.table.read_keys(updates_df)), tag)

    def read(self) -> DataFrame:
        """Read the persisted alerts."""
        return self.alerts.read()

    def compact(self) -> None:
        """Compact both the aggregate and alert tables."""
        self.table.compact()
        self.alerts.compact()


def bars(warehouse: Warehouse, width_s: int = 900) -> LiveTable:
    """Return a live table of bars for all symbols, including incomplete bars."""
    return LiveTable(
        live_bar_table(warehouse, f"feed_bars_{width_s}s"),
        summarize=lambda batch: live_bars(filter_keyed_ticks(batch), width_s),
        present=lambda df: df.select(*BAR_COLUMNS),
    )


def latest_prices(warehouse: Warehouse) -> LiveTable:
    """Return a live table of each symbol's latest usable price, which late ticks cannot revert."""
    table = warehouse.keyed_table(
        "latest_prices",
        live.LATEST_PRICES_SCHEMA,
        key=["symbol"],
        merge=live.latest_prices,
        partitioning=partition_by_symbol(SYMBOL_BUCKETS),
    )
    return LiveTable(
        table, summarize=lambda batch: live.latest_prices(filter_usable_ticks(batch))
    )


def feed_sessions(warehouse: Warehouse, gap_s: int = 600) -> LiveTable:
    """Return a live table of per-symbol feed sessions, split at gaps longer than ``gap_s``.

    Stored sessions are also split at midnight, so a tick updates only one day for its symbol
    rather than the full history.
    """
    table = warehouse.keyed_table(
        f"feed_sessions_{gap_s}s",
        live.DAILY_SESSIONS_SCHEMA,
        key=["symbol", "day"],
        merge=lambda partial_sessions: live.merge_daily_sessions(
            partial_sessions, gap_s
        ),
        partitioning=partition_by_date("day"),
    )
    return LiveTable(
        table,
        summarize=lambda batch: live.build_partial_sessions(
            filter_keyed_ticks(batch), gap_s
        ),
        present=lambda df: live.merge_sessions_across_days(df, gap_s),
    )


def move_alerts(
    warehouse: Warehouse,
    length_s: int = 1800,
    slide_s: int = 600,
    max_ratio: float = 1.02,
) -> LiveTable:
    """Return a live table of sliding windows where a symbol's high/low ratio exceeds ``max_ratio``.

    Price ranges for the other windows are also stored, since a late tick may still raise an alert.
    """

    def build_range_table(name: str) -> KeyedTable:
        return warehouse.keyed_table(
            f"{name}_{length_s}s_{slide_s}s",
            live.PRICE_RANGES_SCHEMA,
            key=["symbol", "window_start"],
            merge=live.merge_price_ranges,
            partitioning=partition_by_day("window_start"),
        )

    return AlertTable(
        build_range_table("price_ranges"),
        summarize=lambda batch: live.price_ranges(
            filter_usable_ticks(batch), length_s, slide_s
        ),
        present=lambda df: df.filter(col("high") / col("low") > max_ratio),
        alerts=build_range_table(f"move_alerts_{max_ratio}".replace(".", "_")),
    )
