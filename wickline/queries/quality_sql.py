"""DuckDB reference queries for ``wickline.queries.quality``."""

from wickline.queries.shared_sql import (
    DISTINCT_POLLS_CTES,
    ALL_POLLS_CTES,
    floor_timestamp,
    epoch_to_timestamp,
    keyed_ticks,
    label,
    seconds,
    usable_ticks,
)

TICK_QUALITY_DAILY = """
    SELECT symbol, created_at::DATE AS day, count(*) AS ticks,
           count(*) - count(price) AS null_prices,
           count(*) FILTER (NOT isfinite(price) OR price <= 0) AS bad_prices,
           count(*) - count(DISTINCT (created_at, price)) AS repeats,
           count(DISTINCT created_at) FILTER (rivals > 1) AS conflicts
    FROM (
        SELECT *, count(DISTINCT price) OVER (PARTITION BY symbol, created_at) AS rivals FROM ticks)
    GROUP BY 1, 2"""

TICK_GAPS = f"""
    SELECT symbol, {epoch_to_timestamp("s - gap_s")} AS gap_start, {epoch_to_timestamp("s")} AS gap_end, gap_s,
           (gap_s - 60) // 120 AS missed_polls
    FROM (
        SELECT symbol, {seconds("created_at")} AS s,
               s - lag(s) OVER (PARTITION BY symbol ORDER BY s) AS gap_s
        FROM {keyed_ticks()})
    WHERE gap_s > 180"""

FROZEN_PRICE_RUNS = f"""
    SELECT symbol, min(created_at) AS run_start, max(created_at) AS run_end, price,
           count(*) AS times
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY created_at)
                - row_number() OVER (PARTITION BY symbol, price ORDER BY created_at) AS run
        FROM (SELECT symbol, created_at, max(price) AS price FROM {usable_ticks()} GROUP BY 1, 2))
    GROUP BY symbol, price, run HAVING times >= 5"""

PRICE_SPIKES = f"""
    SELECT symbol, created_at, price, quantile_disc(price, 0.5) OVER bar AS median
    FROM (SELECT DISTINCT * FROM {usable_ticks()})
    WINDOW bar AS (PARTITION BY symbol, {label(3600)})
    QUALIFY count(*) OVER bar >= 3 AND (price / median > 1.5 OR price / median < 0.5)"""

ARRIVAL_LAG_HOURLY = f"""
    SELECT {floor_timestamp("received_at", 3600)} AS hour, count(*) AS ticks,
           count(DISTINCT batch_id) AS batches,
           count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 600) AS late,
           list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS p50_s,
           list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_s, max(lag) AS max_s
    FROM (SELECT *, {seconds("received_at")} - {seconds("created_at")} AS lag FROM tick_batches)
    WHERE created_at IS NOT NULL GROUP BY 1"""

POLL_HEALTH_HOURLY = f"""
    WITH {ALL_POLLS_CTES}
    SELECT {floor_timestamp("fetched_at", 3600)} AS hour, count(*) AS polls,
           sum(copies - 1)::BIGINT AS repeats, count(*) FILTER (NOT readable) AS no_data,
           count(*) FILTER (valid < size) AS spoiled,
           count(*) FILTER (readable AND valid = size) AS good,
           sum(if(valid = size, valid, 0))::BIGINT AS ticks,
           sum(if(valid < size, valid, 0))::BIGINT AS lost_ticks
    FROM (SELECT * EXCLUDE (landed), count(*) AS copies FROM verdicts GROUP BY ALL)
    GROUP BY 1"""

MISSING_QUOTES = f"""
    WITH {DISTINCT_POLLS_CTES},
    answered AS (FROM documents WHERE data IS NOT NULL AND requested_ids IS NOT NULL),
    wanted AS (
        SELECT DISTINCT poll_id, fetched_at, trim(item, ' ') AS asset_id
        FROM answered, unnest(string_split(requested_ids, ',')) items(item) WHERE asset_id <> ''),
    sent AS (SELECT poll_id, unnest(json_keys(data)) AS asset_id FROM answered)
    SELECT asset_id, count(wanted.poll_id) AS asked,
           count(*) FILTER (sent.poll_id IS NULL) AS missing,
           count(*) FILTER (wanted.poll_id IS NULL) AS unasked,
           max(fetched_at) FILTER (sent.poll_id IS NULL) AS last_missing_at
    FROM wanted FULL JOIN sent USING (poll_id, asset_id) GROUP BY 1"""

QUOTE_FIELD_PROFILE = f"""
    WITH RECURSIVE {DISTINCT_POLLS_CTES},
    members AS (
        SELECT NULL::VARCHAR AS dotted, record AS content, fetched_at FROM records
        UNION ALL
        SELECT concat_ws('.', dotted, member.key), member.value, fetched_at
        FROM members, json_each(content) AS member WHERE json_type(content) = 'OBJECT')
    SELECT dotted AS path,
           CASE coalesce(json_type(content), 'NULL')
                WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number'
           END AS json_type,
           count(*) AS occurrences, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
    FROM members WHERE dotted IS NOT NULL GROUP BY 1, 2"""

SYMBOL_HISTORY = f"""
    WITH {DISTINCT_POLLS_CTES},
    marked AS (
        SELECT *, symbol IS DISTINCT FROM lag(symbol) OVER (
            PARTITION BY asset_id ORDER BY fetched_at, poll_id) AS changed
        FROM records WHERE symbol IS NOT NULL),
    numbered AS (
        SELECT *, sum(changed::INT) OVER (
            PARTITION BY asset_id ORDER BY fetched_at, poll_id)::INT AS version
        FROM marked)
    SELECT asset_id, version, symbol, min(fetched_at) AS valid_from,
           lead(min(fetched_at)) OVER (PARTITION BY asset_id ORDER BY version) AS valid_to,
           count(*) AS sightings
    FROM numbered GROUP BY 1, 2, 3"""

SYMBOL_FAMILIES = f"""
    WITH RECURSIVE {DISTINCT_POLLS_CTES},
    links AS MATERIALIZED (SELECT DISTINCT asset_id, symbol FROM records WHERE symbol IS NOT NULL),
    reach AS (
        SELECT asset_id, asset_id AS other FROM links
        UNION
        SELECT reach.asset_id, b.asset_id
        FROM reach JOIN links a ON a.asset_id = other JOIN links b ON b.symbol = a.symbol)
    SELECT reach.asset_id, min(other) AS family, count(DISTINCT other) AS assets,
           count(DISTINCT symbol) AS symbols
    FROM reach JOIN links ON links.asset_id = other GROUP BY 1"""
