"""DuckDB SQL equivalents of the results of ``wickline.queries.upkeep``."""

from string import ascii_lowercase, ascii_uppercase

from wickline.queries.shared_sql import bars, bars_for_all_widths, keyed_ticks, label

DEDUPE_TICKS = f"""
    SELECT symbol, created_at, max(price) AS price, count(*) AS copies,
           count(DISTINCT price) AS prices
    FROM {keyed_ticks()} GROUP BY 1, 2"""

CLEAN_TICKS = f"""
    SELECT clean AS symbol,
           CASE WHEN clean IS NULL THEN 'no symbol'
                WHEN created_at IS NULL THEN 'no time'
                WHEN isfinite(price) AND price > 0 THEN 'kept'
                ELSE 'bad price' END AS outcome,
           count(*) AS ticks, count(DISTINCT spelling) AS spellings
    FROM (
        SELECT symbol AS spelling, price, created_at,
               nullif(translate(trim(symbol, ' '), '{ascii_lowercase}', '{ascii_uppercase}'), '')
                   AS clean
        FROM ticks)
    GROUP BY 1, 2"""

PARTITION_TICKS_BY_DAY = f"""
    SELECT {label(86400)}::DATE AS day, count(*) AS ticks, count(DISTINCT symbol) AS symbols,
           min(created_at) AS first_at, max(created_at) AS last_at
    FROM ticks GROUP BY 1"""

EXPIRE_OLD_TICKS = f"""
    SELECT symbol, count(*) - count(bar) AS kept, count(bar) AS expired,
           count(DISTINCT bar) AS archived_bars
    FROM (
        SELECT symbol, CASE WHEN symbol IS NOT NULL AND {label(300)} < '2024-03-04'
                            THEN {label(300)} END AS bar
        FROM ticks)
    GROUP BY 1"""

RETRACT_FALSE_TICKS = f"""
    WITH priced AS (FROM {keyed_ticks()} WHERE isfinite(price) AND price > 0),
    sound AS (
        FROM (SELECT DISTINCT * FROM priced)
        WINDOW bar AS (PARTITION BY symbol, {label(3600)})
        QUALIFY count(*) OVER bar < 3
             OR price / quantile_disc(price, 0.5) OVER bar BETWEEN 0.5 AND 1.5),
    remaining AS (FROM priced SEMI JOIN sound USING (symbol, price, created_at))
    SELECT width_s, timestamp, symbol, new.open, new.high, new.low, new.close,
           coalesce(new.ticks, 0) AS ticks, old.ticks - coalesce(new.ticks, 0) AS removed
    FROM {bars_for_all_widths(keyed_ticks())} old
    LEFT JOIN {bars_for_all_widths("remaining")} new USING (width_s, timestamp, symbol)
    WHERE removed > 0"""

VALIDATE_ARCHIVE_BARS = """
    WITH checked AS (
        SELECT *, symbol IS NOT NULL AND timestamp IS NOT NULL AS has_key,
               count(*) OVER (PARTITION BY symbol, timestamp) AS copies,
               len([p FOR p IN [open, high, low, close] IF isfinite(p) AND p > 0]) = 4 AS priced
        FROM archive_bars)
    SELECT * FROM (
        SELECT timestamp, symbol, open, high, low, close, unnest([
            CASE WHEN NOT has_key THEN 'no key' END,
            CASE WHEN epoch_us(timestamp) % 300000000 <> 0 THEN 'off grid' END,
            CASE WHEN NOT priced THEN 'bad price' END,
            CASE WHEN priced AND (least(open, close) < low OR greatest(open, close) > high)
                 THEN 'out of range' END,
            CASE WHEN has_key AND copies > 1 THEN 'repeated key' END]) AS rule
        FROM checked)
    WHERE rule IS NOT NULL"""

AUDIT_ARCHIVE_OVERLAP = f"""
    WITH greatest_stored AS (
        FROM archive_bars QUALIFY 1 = row_number() OVER (
            PARTITION BY symbol, timestamp ORDER BY open DESC, high DESC, low DESC, close DESC))
    SELECT symbol, timestamp::DATE AS day, count(*) AS bars,
           count(*) FILTER (
               [n.open, n.high, n.low, n.close] IS DISTINCT FROM [o.open, o.high, o.low, o.close])
               AS changed,
           max(abs(n.close / o.close - 1))
               FILTER (isfinite(n.close) AND n.close > 0 AND isfinite(o.close) AND o.close > 0)
               AS largest_shift
    FROM greatest_stored o JOIN {bars(keyed_ticks(), 300)} n USING (timestamp, symbol) GROUP BY 1, 2"""
