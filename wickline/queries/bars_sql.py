"""DuckDB reference queries for ``wickline.queries.bars``."""

from wickline.queries.shared_sql import (
    TICKS_AND_DELIVERIES,
    WIDTHS,
    bars,
    bars_for_all_widths,
    keyed_ticks,
    label,
    prices,
    usable_ticks,
)

_BTC_TICKS = "(FROM ticks WHERE symbol = 'BTC')"
_TICKS_WITH_SYMBOL = "(FROM ticks WHERE symbol IS NOT NULL)"
_ARCHIVE = "(FROM archive_bars WHERE symbol IS NOT NULL AND timestamp IS NOT NULL)"

OHLC_5M = f"SELECT * EXCLUDE (ticks) FROM {bars(_BTC_TICKS, 300)}"
OHLC_15M = f"SELECT * EXCLUDE (ticks) FROM {bars(_BTC_TICKS, 900)}"
OHLC_30M = f"SELECT * EXCLUDE (ticks) FROM {bars(_BTC_TICKS, 1800)}"
OHLC_1H = f"SELECT * EXCLUDE (ticks) FROM {bars(_BTC_TICKS, 3600)}"
OHLC_4H = f"SELECT * EXCLUDE (ticks) FROM {bars(_BTC_TICKS, 14400)}"
OHLC_1D = f"SELECT * EXCLUDE (ticks) FROM {bars(_BTC_TICKS, 86400)}"
OHLC_5M_ALL_SYMBOLS = f"SELECT * FROM {bars(_TICKS_WITH_SYMBOL, 300)}"
OHLC_ALL_WIDTHS = f"SELECT * FROM {bars_for_all_widths(_TICKS_WITH_SYMBOL)}"

ROLLUP_ARCHIVE_BARS = f"""
    SELECT width_s, {label("width_s", 0, "stored")} AS timestamp, symbol,
           first(open ORDER BY stored, open NULLS FIRST) AS open,
           max(high) AS high,
           CASE WHEN bool_or(isnan(low)) THEN 'NaN'::DOUBLE ELSE min(low) END AS low,
           last(close ORDER BY stored, close NULLS FIRST) AS close,
           count(DISTINCT stored) AS bars
    FROM (SELECT * RENAME (timestamp AS stored) FROM {_ARCHIVE}), {WIDTHS}
    WHERE width_s > 300 GROUP BY 1, 2, 3"""

OHLC_OFFSET_CHOICES = f"""
    SELECT offset_s, {label(3600, "offset_s")} AS timestamp, symbol, {prices()}, count(*) AS ticks
    FROM {keyed_ticks()}, (VALUES (0), (1800)) offsets(offset_s) GROUP BY 1, 2, 3"""

OHLC_CALENDAR = f"""
    SELECT period, date_trunc(period, day)::DATE AS period_start, symbol, {prices()},
           count(DISTINCT day) AS days
    FROM (SELECT *, {label(86400)}::DATE AS day FROM {keyed_ticks()}),
         (VALUES ('week'), ('month')) periods(period)
    GROUP BY 1, 2, 3"""

OHLC_FROM_EVENTS = f"""
    SELECT {label(900, time="ts")}::TIMESTAMP AS timestamp, symbol, {prices("ts, event_id")}
    FROM (SELECT event_type AS symbol, value AS price, ts, event_id FROM events)
    WHERE symbol IS NOT NULL GROUP BY 1, 2"""

LATEST_BARS = f"""
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC)::INT AS position,
           timestamp, open, high, low, close
    FROM {bars(keyed_ticks(), 900)} QUALIFY position <= 100"""

FILLED_HOURLY_BARS = f"""
    WITH real AS {bars(usable_ticks(), 3600)},
    carried AS (
        SELECT symbol, timestamp + to_hours(age) AS timestamp, arg_min(close, age) AS close
        FROM real, range(1, 25) ages(age) GROUP BY 1, 2)
    SELECT symbol, timestamp, open, high, low, close, false AS filled FROM real
    UNION ALL
    SELECT symbol, timestamp, close, close, close, close, true
    FROM carried ANTI JOIN real USING (symbol, timestamp)
    WHERE timestamp < (SELECT max(timestamp) FROM real WHERE symbol = carried.symbol)"""

REFRESH_BARS_INCREMENTAL = (
    f"SELECT * EXCLUDE (ticks) FROM {bars(keyed_ticks(TICKS_AND_DELIVERIES), 300)}"
)

BAR_REVISIONS = f"""
    SELECT timestamp, symbol, CASE WHEN o.ticks IS NULL THEN 'insert' ELSE 'update' END AS change,
           n.open, n.high, n.low, n.close,
           o.open AS old_open, o.high AS old_high, o.low AS old_low, o.close AS old_close
    FROM {bars(keyed_ticks(TICKS_AND_DELIVERIES), 3600)} n
    LEFT JOIN {bars(keyed_ticks(), 3600)} o USING (timestamp, symbol)
    WHERE o.ticks IS NULL
       OR [n.open, n.high, n.low, n.close] IS DISTINCT FROM [o.open, o.high, o.low, o.close]"""

_BACKFILLED_TICKS = f"""(
    FROM ticks UNION ALL
    SELECT symbol, price, created_at FROM tick_batches
    WHERE {label(1800)} >= '2024-03-01' AND {label(1800)} < '2024-03-08')"""
BACKFILL_BAR_RANGE = f"SELECT * FROM {bars(keyed_ticks(_BACKFILLED_TICKS), 1800)}"

MERGE_ARCHIVE_BARS = f"""
    SELECT * FROM (
        SELECT * EXCLUDE (ticks), 'ticks' AS source FROM {bars(keyed_ticks(), 300)}
        UNION ALL SELECT *, 'archive' FROM {_ARCHIVE})
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol, timestamp
        ORDER BY source DESC, open DESC, high DESC, low DESC, close DESC)"""
