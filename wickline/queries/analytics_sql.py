"""DuckDB reference queries for the ``wickline.queries.analytics`` jobs expressible in SQL."""

from wickline.queries.shared_sql import bars, label, returns, seconds, usable_ticks

_HOURLY_BARS = bars(usable_ticks(), 3600)

MARKET_SNAPSHOT = f"""
    SELECT symbol, max(created_at) AS last_at,
           last(price ORDER BY created_at, price) AS last_price,
           max(price) FILTER (created_at > cut) AS high_24h,
           min(price) FILTER (created_at > cut) AS low_24h,
           last(price ORDER BY created_at, price) FILTER (created_at <= cut) AS earlier_price,
           last_price / earlier_price AS ratio
    FROM (SELECT *, max(created_at) OVER () - INTERVAL 24 HOUR AS cut FROM {usable_ticks()})
    GROUP BY 1"""

MOVING_BANDS = f"""
    SELECT symbol, timestamp, close,
           CASE WHEN count(*) OVER w = 20 THEN avg(close) OVER w END AS mean_20,
           mean_20 + 2 * stddev_pop(close) OVER w AS upper,
           mean_20 - 2 * stddev_pop(close) OVER w AS lower
    FROM {_HOURLY_BARS} WINDOW w AS (PARTITION BY symbol ORDER BY timestamp ROWS 19 PRECEDING)"""

MAX_DRAWDOWN = f"""
    WITH closes AS (
        SELECT symbol, timestamp, close,
               max(close) OVER (PARTITION BY symbol ORDER BY timestamp) AS peak
        FROM {_HOURLY_BARS}),
    troughs AS (
        SELECT symbol, close / peak AS ratio, peak, if(ratio < 1, timestamp, NULL) AS trough_at
        FROM closes QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ratio, timestamp) = 1)
    SELECT symbol, ratio, min(timestamp) FILTER (ratio < 1 AND close = t.peak) AS peak_at,
           trough_at,
           min(timestamp) FILTER (timestamp > trough_at AND close >= t.peak) AS recovered_at
    FROM troughs t JOIN closes USING (symbol) GROUP BY symbol, ratio, trough_at"""

DAILY_VOLATILITY = f"""
    SELECT symbol, day, count(r) AS returns, sqrt(sum(r * r)) AS volatility
    FROM (
        SELECT symbol, timestamp::DATE AS day,
               ln(close / lag(close) OVER (PARTITION BY symbol, day ORDER BY timestamp)) AS r
        FROM {bars(usable_ticks(), 300)})
    GROUP BY 1, 2"""

TIME_WEIGHTED_PRICE = f"""
    SELECT symbol, timestamp, sum(held)::BIGINT AS seconds,
           sum(price * held) / sum(held) AS mean_price
    FROM (
        SELECT *, coalesce(lead(s) OVER (PARTITION BY symbol, timestamp ORDER BY s),
                           epoch(timestamp)::BIGINT + 85950) - s AS held
        FROM (
            SELECT symbol, {label(86400)} AS timestamp, {seconds("created_at")} AS s,
                   max(price) AS price
            FROM {usable_ticks()} GROUP BY 1, 2, 3))
    GROUP BY 1, 2"""

PRICES_IN_BTC = f"""
    WITH base AS (
        SELECT created_at AS quoted_at, max(price) AS rate
        FROM {usable_ticks()} WHERE symbol = 'BTC' GROUP BY 1)
    SELECT symbol, created_at, price,
           if(created_at <= quoted_at + INTERVAL 600 SECOND, quoted_at, NULL) AS base_at,
           if(base_at IS NULL, NULL, price / rate) AS price_in_base
    FROM (SELECT DISTINCT * FROM {usable_ticks()} WHERE symbol <> 'BTC')
    ASOF LEFT JOIN base ON created_at >= quoted_at"""

TOP_MOVERS_DAILY = f"""
    SELECT timestamp, side,
           row_number() OVER (
               PARTITION BY timestamp, side
               ORDER BY if(side = 'gainer', -ratio, ratio), symbol)::INT AS position,
           symbol, open, close, ratio
    FROM (
        SELECT *, close / open AS ratio, if(ratio > 1, 'gainer', 'loser') AS side
        FROM {bars(usable_ticks(), 86400)})
    WHERE ratio <> 1 QUALIFY position <= 10"""

BETA_TO_BTC = f"""
    WITH returns AS {returns(14400)}
    SELECT own.symbol, count(*) AS pairs,
           if(min(base.r) < max(base.r), regr_slope(own.r, base.r), NULL) AS beta,
           if(min(base.r) < max(base.r) AND min(own.r) < max(own.r), corr(own.r, base.r), NULL)
               AS correlation
    FROM returns own JOIN returns base USING (timestamp)
    WHERE own.symbol <> 'BTC' AND base.symbol = 'BTC' GROUP BY 1 HAVING pairs >= 10"""

WATCHLIST_CORRELATIONS = f"""
    WITH returns AS (FROM {returns(86400)} WHERE symbol IN (SELECT symbol FROM watchlist))
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS days,
           if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
    FROM returns a JOIN returns b USING (timestamp)
    WHERE a.symbol < b.symbol GROUP BY 1, 2 HAVING days >= 3"""

# The two features used to cluster symbols; the cluster assignments come from a trained model.
SYMBOL_TRAITS = f"""
    SELECT symbol, ln(0.0001 + median(abs(r))) AS size, avg((sign(r) * balance > 0)::INT) AS follow
    FROM (SELECT *, sum(sign(r)) OVER (PARTITION BY timestamp) AS balance FROM {returns(3600)})
    GROUP BY 1 HAVING count(*) >= 10"""

# Capped absolute hourly returns, used to train and evaluate the volatility forecast.
HOURLY_MOVES = (
    f"SELECT symbol, timestamp, least(abs(r), 0.1) AS actual FROM {returns(3600)}"
)
