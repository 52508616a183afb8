"""DuckDB reference queries for ``wickline.queries.ingest``."""

from wickline.queries.shared_sql import (
    DECIMAL_PATTERN,
    DISTINCT_POLLS_CTES,
    ALL_POLLS_CTES,
    epoch_to_timestamp,
    json_price,
)

INGEST_QUOTES = (
    f"WITH {ALL_POLLS_CTES} SELECT symbol, price, created_at FROM good_records"
)

INGEST_WITH_QUARANTINE = f"""
    WITH {DISTINCT_POLLS_CTES}
    SELECT poll_id, asset_id, symbol, price, created_at,
           CASE WHEN symbol IS NULL THEN 'no symbol'
                WHEN price IS NULL THEN 'bad price' END AS reason
    FROM records
    UNION ALL
    SELECT poll_id, NULL, NULL, NULL, created_at, 'no data' FROM documents WHERE data IS NULL"""

POLL_FAILURE_REASONS = f"""
    WITH {DISTINCT_POLLS_CTES},
    failed AS (
        SELECT DISTINCT poll_id, fetched_at, body, readable,
               trim(body, ' ' || chr(9) || chr(10) || chr(13)) AS text,
               CASE WHEN json_valid(body) THEN body END::JSON -> '$.status' AS status
        FROM quote_polls JOIN verdicts USING (poll_id, fetched_at)
        WHERE NOT readable OR valid < size),
    reported AS (
        SELECT *,
               CASE WHEN json_type(status -> '$.error_code') IN ('BIGINT', 'UBIGINT')
                    THEN try_cast(status ->> '$.error_code' AS BIGINT) END AS error_code,
               CASE WHEN json_type(status -> '$.error_message') = 'VARCHAR'
                    THEN status ->> '$.error_message' END AS error_message
        FROM failed)
    SELECT poll_id, fetched_at,
           CASE WHEN coalesce(text, '') = '' THEN 'no reply'
                WHEN NOT json_valid(body) AND text[1] = '{{' THEN 'broken json'
                WHEN NOT json_valid(body) THEN 'not json'
                WHEN error_code <> 0 THEN 'refused'
                WHEN NOT readable THEN 'no data'
                ELSE 'bad record' END AS cause,
           error_code, error_message, body
    FROM reported"""

INGEST_WATCHLIST = f"""
    WITH {DISTINCT_POLLS_CTES}
    SELECT poll_id, asset_id, symbol, price, created_at FROM records
    WHERE symbol IS NOT NULL AND price IS NOT NULL
      AND asset_id IN (SELECT asset_id FROM watchlist)"""

INGEST_ALL_CURRENCIES = f"""
    WITH {DISTINCT_POLLS_CTES}
    SELECT * FROM (
        SELECT poll_id, asset_id, quote.key AS currency, symbol,
               {json_price("(quote.value -> '$.price')")} AS price, created_at
        FROM records, json_each(record -> '$.quote') AS quote
        WHERE json_type(record -> '$.quote') = 'OBJECT')
    WHERE symbol IS NOT NULL AND price IS NOT NULL"""

INGEST_ROW_POINTS = f"""
    WITH {ALL_POLLS_CTES}
    SELECT poll_id, 'crypto_rows' AS measurement, size AS rows, fetched_at AS time
    FROM verdicts WHERE readable AND size = valid"""

APPEND_ROWS_BY_POSITION = f"""
    WITH judged AS (
        SELECT *, CASE
            WHEN len(cells) IS DISTINCT FROM 3 THEN 'cell count'
            WHEN NOT regexp_full_match(cells[2], {DECIMAL_PATTERN}) THEN 'bad price'
            WHEN NOT regexp_full_match(cells[3], {DECIMAL_PATTERN})
              OR try_cast(cells[3] AS DOUBLE) < 0
              OR try_cast(cells[3] AS DOUBLE) >= 253402300800 THEN 'bad time' END AS error,
            CASE WHEN error IS NULL THEN cells END AS taken
        FROM pending_rows)
    SELECT request_id, row_no, taken[1] AS symbol, taken[2]::DOUBLE AS price,
           {epoch_to_timestamp("floor(taken[3]::DOUBLE)")} AS created_at, error
    FROM judged"""

APPEND_NEW_TICKS = """
    SELECT symbol, price, created_at, min(batch_id) AS batch_id FROM tick_batches b
    WHERE NOT EXISTS (
        FROM ticks t
        WHERE t.symbol IS NOT DISTINCT FROM b.symbol AND t.price IS NOT DISTINCT FROM b.price
          AND t.created_at IS NOT DISTINCT FROM b.created_at)
    GROUP BY ALL"""
