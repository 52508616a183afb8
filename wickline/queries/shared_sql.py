"""SQL fragments shared by the DuckDB reference queries. All assume a UTC session time zone."""

from wickline.schemas import BAR_TABLES

WIDTHS = f"(SELECT unnest({list(BAR_TABLES)}) AS width_s)"
DECIMAL_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def seconds(time: str) -> str:
    """Return an expression that floors a timestamp to epoch seconds."""
    micros = f"epoch_us({time})"
    return f"(({micros} - ({micros} % 1000000 + 1000000) % 1000000) // 1000000)"


def epoch_to_timestamp(epoch_seconds: str) -> str:
    """Return an expression that converts epoch seconds to a timestamp."""
    return f"make_timestamptz(({epoch_seconds})::BIGINT * 1000000)"


def floor_timestamp(time: str, step_s: int = 1) -> str:
    """Return an expression that floors a timestamp to a multiple of ``step_s`` seconds."""
    return epoch_to_timestamp(f"floor({seconds(time)} / {step_s}) * {step_s}")


def label(width: int | str, offset: int | str = 450, time: str = "created_at") -> str:
    """Return an expression for the timestamp label of the bar containing ``time``."""
    return epoch_to_timestamp(f"{width} * (({seconds(time)} + {offset}) // {width})")


def keyed_ticks(ticks: str = "ticks") -> str:
    """Return a subquery selecting ticks with a non-null symbol and timestamp."""
    return f"(FROM {ticks} WHERE symbol IS NOT NULL AND created_at IS NOT NULL)"


def usable_ticks(ticks: str = "ticks") -> str:
    """Return a subquery selecting ticks that are valid for price calculations."""
    return f"""(
        FROM {keyed_ticks(ticks)} WHERE epoch_us(created_at) >= 0 AND isfinite(price) AND price > 0)"""


def prices(order_by: str = "created_at") -> str:
    """Return the open, high, low and close aggregate expressions."""
    return f"""
        first(price ORDER BY {order_by} NULLS FIRST, price NULLS FIRST) AS open,
        max(price) AS high,
        CASE WHEN bool_or(isnan(price)) THEN 'NaN'::DOUBLE ELSE min(price) END AS low,
        last(price ORDER BY {order_by} NULLS FIRST, price NULLS FIRST) AS close"""


def bars(ticks: str, width_s: int) -> str:
    """Return a subquery computing OHLC bars and tick counts for one bar width."""
    return f"""(
        SELECT {label(width_s)} AS timestamp, symbol, {prices()}, count(*) AS ticks
        FROM {ticks} GROUP BY 1, 2)"""


def bars_for_all_widths(ticks: str) -> str:
    """Return a subquery computing OHLC bars and tick counts for all six bar widths."""
    return f"""(
        SELECT width_s, {label("width_s")} AS timestamp, symbol, {prices()}, count(*) AS ticks
        FROM {ticks}, {WIDTHS} GROUP BY 1, 2, 3)"""


def returns(width_s: int) -> str:
    """Return a subquery computing close-to-close log returns ``r`` for adjacent bars."""
    return f"""(
        SELECT symbol, timestamp, ln(close / lag(close) OVER w) AS r
        FROM {bars(usable_ticks(), width_s)}
        WINDOW w AS (PARTITION BY symbol ORDER BY timestamp)
        QUALIFY epoch(timestamp) - epoch(lag(timestamp) OVER w) = {width_s})"""


def json_price(value: str) -> str:
    """Return an expression that casts a JSON number or decimal string to a double."""
    text = f"({value} ->> '$')"
    return f"""CASE
        WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          OR (json_type({value}) = 'VARCHAR' AND regexp_full_match({text}, {DECIMAL_PATTERN}))
        THEN try_cast({text} AS DOUBLE) END"""


def quote_ctes(polls: str) -> str:
    """Return the ``documents``, ``records``, ``verdicts`` and ``good_records`` CTEs."""
    return f"""
    parsed AS MATERIALIZED (
        SELECT row_number() OVER () AS landed, poll_id, fetched_at, requested_ids,
               {floor_timestamp("fetched_at")} AS created_at,
               CASE WHEN json_valid(body) THEN body END::JSON -> '$.data' AS data
        FROM {polls}),
    documents AS (
        SELECT * REPLACE (CASE WHEN json_type(data) = 'OBJECT' THEN data END AS data) FROM parsed),
    records AS (
        SELECT landed, poll_id, fetched_at, created_at,
               entry.key AS asset_id, entry.value AS record,
               CASE WHEN json_type(entry.value -> '$.symbol') = 'VARCHAR'
                    THEN entry.value ->> '$.symbol' END AS symbol,
               {json_price("(entry.value -> '$.quote.USD.price')")} AS price
        FROM documents, json_each(data) AS entry),
    verdicts AS (
        SELECT d.landed, d.poll_id, d.fetched_at, d.data IS NOT NULL AS readable,
               count(asset_id) AS size,
               count(*) FILTER (symbol IS NOT NULL AND price IS NOT NULL) AS valid
        FROM documents d LEFT JOIN records USING (landed) GROUP BY ALL),
    good_records AS (
        FROM records WHERE landed IN (SELECT landed FROM verdicts WHERE size = valid))"""


ALL_POLLS_CTES = quote_ctes("quote_polls")
DISTINCT_POLLS_CTES = quote_ctes("(SELECT DISTINCT * FROM quote_polls)")
TICKS_AND_DELIVERIES = (
    "(FROM ticks UNION ALL SELECT symbol, price, created_at FROM tick_batches)"
)


def table_stats(ticks: str) -> str:
    """Return SQL for the row count and latest timestamp of ``ticks`` and its six BTC bar tables."""
    bar_stats_queries = (
        f"""SELECT '{name}', count(*), max(timestamp)
            FROM (SELECT DISTINCT {label(width_s)} AS timestamp
                  FROM {ticks} WHERE symbol = 'BTC')"""
        for width_s, name in BAR_TABLES.items()
    )
    return f"""(
        SELECT 'ticks' AS table_name, count(*) AS row_count, max(created_at) AS newest FROM {ticks}
        UNION ALL {" UNION ALL ".join(bar_stats_queries)})"""


COUNT_COLUMNS = ", ".join(
    f"max(row_count) FILTER (table_name = '{name}') AS {name}"
    for name in ("ticks", *BAR_TABLES.values())
)
