"""Schemas and names of the tables that the library reads and writes."""

TICKS = "symbol string, price double, created_at timestamp"
TICKS_WITH_LINEAGE = f"{TICKS}, poll_id bigint, asset_id string"
TICK_BATCHES_SCHEMA = f"batch_id bigint, received_at timestamp, {TICKS}"
POLLS_SCHEMA = "poll_id bigint, fetched_at timestamp, requested_ids string, body string"
POLL_JOURNAL_SCHEMA = (
    "poll_id bigint, fetched_at timestamp, outcome string,"
    " records array<struct<asset_id: string, symbol: string, price: double>>, body string"
)
POLL_FAILURES_SCHEMA = (
    "poll_id bigint, fetched_at timestamp, cause string, error_code bigint, error_message string,"
    " body string"
)
FAILED_POLLS_SCHEMA = (
    f"{POLL_FAILURES_SCHEMA}, outcome string, invalid_ids array<string>"
)
PENDING_ROWS_SCHEMA = "request_id bigint, row_no bigint, cells array<string>"
BARS_SCHEMA = "timestamp timestamp, symbol string, open double, high double, low double, close double"
COUNTED_BARS_SCHEMA = f"{BARS_SCHEMA}, ticks bigint"
# Open and close timestamps allow merging late ticks into a bar without rereading its other ticks.
LIVE_BARS_SCHEMA = f"{BARS_SCHEMA}, opened_at timestamp, closed_at timestamp"
ARCHIVED_BARS_SCHEMA = f"{LIVE_BARS_SCHEMA}, ticks bigint"
DAILY_STATS_SCHEMA = (
    "symbol string, day date, open double, high double, low double, close double,"
    " ticks bigint, returns bigint, volatility double"
)
METRIC_POINTS_SCHEMA = "measurement string, tags map<string,string>, fields map<string,bigint>, time timestamp"
WATCHLIST_SCHEMA = "asset_id string, symbol string"

TICK_COLUMNS = ("symbol", "price", "created_at")
BAR_KEY = ("timestamp", "symbol")
PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = (*BAR_KEY, *PRICE_COLUMNS)
COUNTED_BAR_COLUMNS = (*BAR_COLUMNS, "ticks")
LIVE_BAR_COLUMNS = (*BAR_COLUMNS, "opened_at", "closed_at")

# Maps bar width in seconds to table name. Each width evenly divides the next.
BAR_TABLES = {
    300: "ohlc5m",
    900: "ohlc15m",
    1800: "ohlc30m",
    3600: "ohlc1h",
    14400: "ohlc4h",
    86400: "ohlc1d",
}
FINEST_WIDTH_S, *COARSE_WIDTHS_S = BAR_TABLES

# Default symbol for single-symbol jobs.
BASE_SYMBOL = "BTC"

# Measurement names for rows attempted per ingest, table row counts, and run duration.
INGEST_MEASUREMENT = "crypto_rows"
COUNTS_MEASUREMENT = "rates_monitor"
RUN_TIME_MEASUREMENT = "cluster_run_time"
