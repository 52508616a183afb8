"""DuckDB reference queries for ``wickline.queries.flows``."""

from wickline.queries.shared_sql import (
    COUNT_COLUMNS,
    DISTINCT_POLLS_CTES,
    ALL_POLLS_CTES,
    TICKS_AND_DELIVERIES,
    bars,
    bars_for_all_widths,
    table_stats,
    usable_ticks,
)
from wickline.schemas import BAR_TABLES

_STORED_TICKS_CTE = "stored AS (FROM ticks UNION ALL SELECT symbol, price, created_at FROM good_records)"

RUN_CYCLE = f"""
    WITH {ALL_POLLS_CTES}, {_STORED_TICKS_CTE}
    SELECT (SELECT count(*) FROM good_records) AS appended, {COUNT_COLUMNS}
    FROM {table_stats("stored")}"""

RUN_CYCLE_RESUME = f"WITH {DISTINCT_POLLS_CTES}, {_STORED_TICKS_CTE} SELECT * FROM {table_stats('stored')}"

HOURLY_INIT_RUN = (
    f"SELECT *, table_name <> 'ticks' AS created FROM {table_stats('ticks')}"
)

HOURLY_LOAD_THEN_CALCULATE = f"""
    SELECT symbol, day, arg_min(open, timestamp) AS open, max(high) AS high, min(low) AS low,
           arg_max(close, timestamp) AS close, sum(ticks)::BIGINT AS ticks,
           count(r) AS returns, sqrt(sum(r * r)) AS volatility
    FROM (
        SELECT *, timestamp::DATE AS day,
               ln(close / lag(close) OVER (PARTITION BY symbol, day ORDER BY timestamp)) AS r
        FROM {bars(usable_ticks(TICKS_AND_DELIVERIES), 300)})
    GROUP BY 1, 2"""

PUBLISH_TABLES = f"""
    SELECT MAP {BAR_TABLES}[width_s] AS table_name, * EXCLUDE (width_s, ticks)
    FROM {bars_for_all_widths(TICKS_AND_DELIVERIES)} WHERE symbol = 'BTC'"""
