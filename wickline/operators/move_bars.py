"""Price-move bars, which close on a price threshold instead of a fixed time interval.

Each bar starts after the previous one ends, so boundaries depend on a symbol's entire history.
To avoid processing a hot symbol in a single task, this runs as a three-pass parallel prefix scan:

1. Range partitioning splits each symbol's ordered ticks into partitions, at most one per task. A
   bar carried into a partition can only close on one of the few ticks that set a new high or low
   within it. For each such tick, the partition's *transition* records how many bars would finish
   and which open price would be carried forward.
2. A scan of each symbol's transitions, without its ticks, resolves every partition's entry state.
3. Partitions are split into bars in parallel, and bars that span partitions are merged.

Ticks are packed into *segments* of at most one Arrow batch, so no partition is buffered in full.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    struct,
    timestamp_micros,
    unix_micros,
)

from wickline.operators.joins import union_all
from wickline.operators.ticks import distinct_ticks
from wickline.scratch import materialize
from wickline.session import register_module_by_value

register_module_by_value(__name__)

Batches = Iterator[pa.RecordBatch]

# A partition is identified by its first tick.
_PARTITION_KEYS = ("symbol", "first_time", "first_price")
_PARTITION_FIELDS = "symbol string, first_time long, first_price double"
_PACKED_SCHEMA = (
    f"{_PARTITION_FIELDS}, place long, times array<long>, prices array<double>, ends array<long>,"
    " exits array<double>, bars array<long>, opens array<double>"
)
_ENTRY_STATE_SCHEMA = f"{_PARTITION_FIELDS}, bar_no long, open double"
_PARTIAL_BARS_SCHEMA = (
    "symbol string, bar_no long, started_at long, ended_at long, open double, high double,"
    " low double, close double, ticks long, finished boolean"
)
# Sentinel ``place`` for the packed row that holds a partition's transition instead of a segment.
_TRANSITION_MARKER = -1


class _Band(NamedTuple):
    down: float
    up: float

    def holds(self, low, high, open_price):
        """Return whether ``low`` and ``high`` are strictly within the band around the open."""
        return (low / open_price > self.down) & (high / open_price < self.up)


class _Transition(NamedTuple):
    """For each price in ``exits`` that could close the incoming bar, the number of finished
    ``bars`` and the open price of the remaining unfinished bar (NaN if there is none).
    """

    exits: np.ndarray
    bars: np.ndarray
    opens: np.ndarray


def move_bars(ticks: DataFrame, down: float = 0.99, up: float = 1.01) -> DataFrame:
    """Group each symbol's distinct valid ticks, ordered by time and price, into numbered bars.

    A bar closes on the first tick whose price divided by the bar's open is at most ``down`` or at
    least ``up``. A symbol's last bar may be unfinished.
    """
    if not 0 < down < 1 < up:
        raise ValueError(f"Need 0 < down < 1 < up, not {down} and {up}.")
    band = _Band(down, up)
    sort_cols = ("symbol", "time", "price")
    packed = materialize(
        distinct_ticks(ticks)
        .select("symbol", unix_micros("created_at").alias("time"), "price")
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(partial(_pack_partitions, band), _PACKED_SCHEMA)
    )
    entry_states = (
        packed.filter(col("place") == _TRANSITION_MARKER)
        .select(*_PARTITION_KEYS, *_Transition._fields)
        .repartition("symbol")
        .sortWithinPartitions(*_PARTITION_KEYS)
        .mapInArrow(partial(_resolve_entry_states, band), _ENTRY_STATE_SCHEMA)
    )
    segments = packed.filter(col("place") != _TRANSITION_MARKER).drop(
        *_Transition._fields
    )
    return (
        union_all([entry_states, segments])
        .repartition(*_PARTITION_KEYS)
        .sortWithinPartitions(*_PARTITION_KEYS, asc_nulls_first("place"))
        .mapInArrow(partial(_build_partial_bars, band), _PARTIAL_BARS_SCHEMA)
        .groupBy("symbol", "bar_no")
        .agg(
            timestamp_micros(F.min("started_at")).alias("started_at"),
            timestamp_micros(F.max("ended_at")).alias("ended_at"),
            F.min("open").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max(struct("ended_at", "close"))["close"].alias("close"),
            F.sum("ticks").alias("ticks"),
            bool_or("finished").alias("finished"),
        )
    )


def _pack_partitions(band: _Band, batches: Batches) -> Batches:
    """Pass 1: yield each partition's segments, followed by its transition."""
    no_ints = np.empty(0, np.int64)
    no_floats = np.empty(0)
    for symbol, segments in groupby(_iter_symbol_segments(batches), itemgetter(0)):
        key = transition = None
        for index, (_, times, prices) in enumerate(segments):
            key = key or {
                "symbol": symbol,
                "first_time": times[0],
                "first_price": prices[0],
            }
            ends = _find_bar_ends(prices, band)
            current = _compute_transition(prices, ends, band)
            transition = (
                _compose_transitions(transition, current, band)
                if transition
                else current
            )
            ticks = {"place": index, "times": times, "prices": prices, "ends": ends}
            yield _single_row_batch(
                **key, **ticks, exits=no_floats, bars=no_ints, opens=no_floats
            )
        no_ticks = {
            "place": _TRANSITION_MARKER,
            "times": no_ints,
            "prices": no_floats,
            "ends": no_ints,
        }
        yield _single_row_batch(**key, **no_ticks, **transition._asdict())


def _resolve_entry_states(band: _Band, batches: Batches) -> Batches:
    """Pass 2: yield the bar number and open price at the start of each partition."""
    for _, rows in groupby(_iter_packed_rows(batches), itemgetter("symbol")):
        bar_no, opens = 1, np.array([np.nan])
        for row in rows:
            yield _single_row_batch(
                **{name: row[name] for name in _PARTITION_KEYS},
                bar_no=bar_no,
                open=opens[0],
            )
            transition = _Transition(row["exits"], row["bars"], row["opens"])
            bar_counts, opens = _apply_transition(transition, opens, band)
            bar_no += bar_counts[0]


def _build_partial_bars(band: _Band, batches: Batches) -> Batches:
    """Pass 3: yield each segment's bars, of which the first and last may be partial."""
    for (symbol, *_), rows in groupby(
        _iter_packed_rows(batches), itemgetter(*_PARTITION_KEYS)
    ):
        bar_no, open_price = itemgetter("bar_no", "open")(next(rows))
        for times, prices, ends in map(itemgetter("times", "prices", "ends"), rows):
            open_price = prices[0] if np.isnan(open_price) else open_price
            bar_ends = [
                np.append(band.holds(prices, prices, open_price), False).argmin()
            ]
            while bar_ends[-1] + 1 < len(prices):
                bar_ends.append(ends[bar_ends[-1] + 1])
            last_idx = np.minimum(bar_ends, len(prices) - 1)
            finished = np.less(bar_ends, len(prices))
            first_idx = np.append(0, last_idx[:-1] + 1)
            opens = np.append(open_price, prices[first_idx[1:]])
            yield pa.record_batch(
                {
                    "symbol": pa.repeat(symbol, len(first_idx)),
                    "bar_no": bar_no + np.arange(len(first_idx)),
                    "started_at": times[first_idx],
                    "ended_at": times[last_idx],
                    "open": opens,
                    "high": np.maximum.reduceat(prices, first_idx),
                    "low": np.minimum.reduceat(prices, first_idx),
                    "close": prices[last_idx],
                    "ticks": last_idx - first_idx + 1,
                    "finished": finished,
                }
            )
            bar_no = bar_no + finished.sum()
            open_price = np.nan if finished[-1] else opens[-1]


def _find_bar_ends(prices: np.ndarray, band: _Band) -> np.ndarray:
    """Return the closing index of a bar opened at each tick, or ``len(prices)`` if it stays open.

    Uses vectorized binary lifting, skipping successively smaller blocks that stay in the band.
    """
    count = len(prices)
    sparse_table = [(1, prices, prices)]
    while 2 * sparse_table[-1][0] <= count:
        size, lows, highs = sparse_table[-1]
        next_idx = np.minimum(np.arange(count) + size, count - 1)
        sparse_table.append(
            (
                2 * size,
                np.minimum(lows, lows[next_idx]),
                np.maximum(highs, highs[next_idx]),
            )
        )
    ends = np.arange(count)
    for size, lows, highs in reversed(sparse_table):
        idx = np.minimum(ends, count - 1)
        ends = np.minimum(
            ends + size * band.holds(lows[idx], highs[idx], prices), count
        )
    return ends


def _compute_transition(
    prices: np.ndarray, ends: np.ndarray, band: _Band
) -> _Transition:
    """Compute a segment's transition by pointer doubling over the bars that follow each tick."""
    count = len(prices)
    finishes = np.append(ends < count, False)
    last_open = np.where(finishes, np.append(ends + 1, count), np.arange(count + 1))
    bar_counts = finishes.astype(np.int64)
    while finishes[last_open].any():
        bar_counts = bar_counts + bar_counts[last_open]
        last_open = last_open[last_open]
    return _prune_unreachable_exits(
        prices, 1 + bar_counts[1:], np.append(prices, np.nan)[last_open[1:]], band
    )


def _prune_unreachable_exits(
    exits: np.ndarray, bar_counts: np.ndarray, opens: np.ndarray, band: _Band
) -> _Transition:
    """Keep only new highs and lows, until the price range is too wide for any bar to stay open."""
    lows = np.minimum.accumulate(exits)
    highs = np.maximum.accumulate(exits)
    is_extreme = (highs[1:] > highs[:-1]) | (lows[1:] < lows[:-1])
    may_be_open = highs[:-1] / lows[:-1] <= band.up / band.down * (1 + 1e-9)
    mask = np.append(True, is_extreme & may_be_open)
    return _Transition(exits[mask], bar_counts[mask], opens[mask])


def _apply_transition(
    transition: _Transition, opens: np.ndarray, band: _Band
) -> tuple[np.ndarray, np.ndarray]:
    """Find the finished bar count and outgoing open for each incoming open by binary search."""
    count = len(transition.exits)
    lows = np.minimum.accumulate(transition.exits)
    highs = np.maximum.accumulate(transition.exits)
    opens = np.where(np.isnan(opens), transition.exits[0], opens)
    num_in_band = np.zeros(len(opens), np.int64)
    for bit in reversed(range(count.bit_length())):
        idx = np.minimum(num_in_band + 2**bit, count) - 1
        num_in_band = np.where(
            band.holds(lows[idx], highs[idx], opens), idx + 1, num_in_band
        )
    exit_idx = np.minimum(num_in_band, count - 1)
    has_ended = num_in_band < count
    return transition.bars[exit_idx] * has_ended, np.where(
        has_ended, transition.opens[exit_idx], opens
    )


def _compose_transitions(
    first: _Transition, second: _Transition, band: _Band
) -> _Transition:
    bar_counts, opens = _apply_transition(second, first.opens, band)
    extended = (first.exits, first.bars + bar_counts, opens)
    return _prune_unreachable_exits(*map(np.append, extended, second), band)


def _iter_symbol_segments(
    batches: Batches,
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield ``(symbol, times, prices)`` for each contiguous run of a symbol within a batch."""
    for batch in batches:
        symbols = pc.run_end_encode(batch["symbol"])
        offsets = symbols.run_ends.to_numpy()[:-1]
        times, prices = (
            np.split(batch[name].to_numpy(), offsets) for name in ("time", "price")
        )
        yield from zip(symbols.values.to_pylist(), times, prices)


def _iter_packed_rows(batches: Batches) -> Iterator[dict]:
    """Yield packed rows as dicts, converting lists to NumPy arrays and omitting null fields."""
    for batch in batches:
        for cells in zip(*batch.columns):
            yield {
                name: (
                    cell.values.to_numpy()
                    if pa.types.is_list(cell.type)
                    else cell.as_py()
                )
                for name, cell in zip(batch.schema.names, cells)
                if cell.is_valid
            }


def _single_row_batch(**cells) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([cells])
