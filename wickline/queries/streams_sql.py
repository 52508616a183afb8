"""DuckDB SQL equivalents of the final results of ``wickline.queries.streams``."""

from wickline.queries.shared_sql import (
    DISTINCT_POLLS_CTES,
    bars,
    bars_for_all_widths,
    floor_timestamp,
    keyed_ticks,
    usable_ticks,
)

_KEYED_DELIVERIES = keyed_ticks("tick_batches")
_USABLE_DELIVERIES = usable_ticks("tick_batches")

STREAM_INGEST_QUOTES = f"""
    WITH {DISTINCT_POLLS_CTES} SELECT poll_id, asset_id, symbol, price, created_at FROM good_records"""

STREAM_RUN_CYCLE = f"""
    WITH {DISTINCT_POLLS_CTES}, followed AS (FROM good_records WHERE symbol = 'BTC')
    SELECT * EXCLUDE (ticks) FROM {bars_for_all_widths("followed")}"""

STREAM_BARS_UPSERT = f"SELECT * EXCLUDE (ticks) FROM {bars(_KEYED_DELIVERIES, 900)}"

STREAM_LATEST_PRICES = f"""
    SELECT symbol, created_at, price, received_at FROM {_USABLE_DELIVERIES}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY symbol ORDER BY created_at DESC, price DESC, received_at)"""

STREAM_FEED_SESSIONS = f"""
    WITH marked AS (
        SELECT symbol, created_at,
               created_at > lag(created_at) OVER (PARTITION BY symbol ORDER BY created_at)
                            + INTERVAL 600 SECOND AS breaks
        FROM {_KEYED_DELIVERIES})
    SELECT symbol, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS ticks
    FROM (
        SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY symbol ORDER BY created_at) AS spell
        FROM marked)
    GROUP BY symbol, spell"""

STREAM_MOVE_ALERTS = f"""
    SELECT symbol, {floor_timestamp("created_at", 600)} - to_seconds(back) AS window_start,
           max(price) AS high, min(price) AS low
    FROM {_USABLE_DELIVERIES}, (VALUES (0), (600), (1200)) slides(back)
    GROUP BY 1, 2 HAVING high / low > 1.02"""

STREAM_CLOSED_BARS = f"""
    WITH accepted AS (
        FROM {_KEYED_DELIVERIES}
        WHERE epoch_us(created_at) >= 0
          AND received_at BETWEEN created_at AND created_at + INTERVAL 600 SECOND)
    SELECT * EXCLUDE (ticks) FROM {bars("accepted", 300)}
    WHERE timestamp + INTERVAL 450 SECOND <= (SELECT max(created_at) FROM accepted)"""

STREAM_DEDUPE_TICKS = f"""
    SELECT DISTINCT symbol, price, created_at FROM {_KEYED_DELIVERIES}
    WHERE received_at BETWEEN created_at AND created_at + INTERVAL 3600 SECOND"""
