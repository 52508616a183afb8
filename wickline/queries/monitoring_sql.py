"""DuckDB reference queries for ``wickline.queries.monitoring``."""

from wickline.queries.shared_sql import (
    COUNT_COLUMNS,
    WIDTHS,
    epoch_to_timestamp,
    table_stats,
    keyed_ticks,
    label,
    seconds,
)

_READINGS = """(
    SELECT * FROM (
        SELECT measurement, tags, tags['host'] AS host, time,
               unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS value
        FROM metric_points)
    WHERE value IS NOT NULL)"""

ROW_COUNT_MONITOR = f"""
    SELECT 'rates_monitor' AS measurement, {COUNT_COLUMNS} FROM {table_stats("ticks")}"""

BAR_COUNTS_BY_SYMBOL = f"""
    SELECT symbol, width_s, count(*) AS ticks, count(DISTINCT bar) AS bars,
           min(bar) AS first_bar, max(bar) AS last_bar,
           (epoch(last_bar) - epoch(first_bar))::BIGINT // width_s + 1 - bars AS missing
    FROM (SELECT symbol, width_s, {label("width_s")} AS bar FROM {keyed_ticks()}, {WIDTHS})
    GROUP BY 1, 2"""

APPEND_METRIC_POINTS = f"""
    SELECT measurement,
           coalesce(array_to_string(
               [t.key || '=' || t.value FOR t IN list_sort(map_entries(tags))
                IF t.value IS NOT NULL], ','), '') AS tag_set,
           time, field, value
    FROM {_READINGS}"""

METRIC_ROLLUP_HOURLY = f"""
    SELECT measurement, host, field, date_trunc('hour', time) AS hour, count(*) AS readings,
           min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
           last(value ORDER BY time, value) AS last_value
    FROM {_READINGS} GROUP BY 1, 2, 3, 4"""

ROW_COUNT_ALERTS = f"""
    SELECT * FROM (
        SELECT host, field, time, max(value) AS value,
               lag(max(value)) OVER (PARTITION BY host, field ORDER BY time) AS previous,
               CASE WHEN max(value) < previous THEN 'shrank'
                    WHEN max(value) = previous AND field = 'ticks' THEN 'stalled' END AS alert
        FROM {_READINGS} WHERE measurement = 'rates_monitor' AND host IS NOT NULL GROUP BY 1, 2, 3)
    WHERE alert IS NOT NULL"""

LOST_ROWS_BY_CYCLE = f"""
    WITH highest AS (
        SELECT measurement, field, host, time, max(value) AS value
        FROM {_READINGS} WHERE host IS NOT NULL GROUP BY ALL),
    cycles AS (
        SELECT host, time, lag(time) OVER w AS since, value - lag(value) OVER w AS grown
        FROM highest WHERE measurement = 'rates_monitor' AND field = 'ticks'
        WINDOW w AS (PARTITION BY host ORDER BY time)),
    attempts AS (FROM highest WHERE measurement = 'crypto_rows' AND field = 'rows')
    SELECT c.host, c.time, coalesce(sum(a.value), 0)::BIGINT AS attempted, grown,
           attempted - grown AS lost
    FROM cycles c LEFT JOIN attempts a ON a.host = c.host AND a.time > since AND a.time <= c.time
    GROUP BY c.host, c.time, grown HAVING lost <> 0"""

MISSED_CYCLES = f"""
    SELECT host, {epoch_to_timestamp("s - gap_s")} AS gap_start, {epoch_to_timestamp("s")} AS gap_end, gap_s,
           (gap_s - 60) // 120 AS missed_cycles
    FROM (
        SELECT tags['host'] AS host, {seconds("time")} AS s,
               s - lag(s) OVER (PARTITION BY host ORDER BY s) AS gap_s
        FROM metric_points WHERE measurement = 'rates_monitor' AND host IS NOT NULL)
    WHERE gap_s > 180"""

RUN_TIMES_DAILY = f"""
    SELECT host, time::DATE AS day, count(*) AS runs,
           list(value ORDER BY value)[(50 * runs + 99) // 100] AS median,
           list(value ORDER BY value)[(95 * runs + 99) // 100] AS p95, max(value) AS longest
    FROM (
        SELECT host, time, max(value) AS value FROM {_READINGS}
        WHERE measurement = 'cluster_run_time' AND field = 'elapsed_time' AND host IS NOT NULL
        GROUP BY 1, 2)
    GROUP BY 1, 2"""
