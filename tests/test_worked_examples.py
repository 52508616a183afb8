"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from tests.support import NAN, assert_rows, utc_time, load_valid_series, write_dataset
from wickline.queries import analytics, bars, monitoring, upkeep

HOUR, DAY = 3600, 86400


@pytest.fixture
def result(spark, tmp_path):
    return lambda query, **tables: query(spark, write_dataset(tmp_path, **tables))


def hour(offset):
    return utc_time("00:00", offset * HOUR)


def make_series(symbol, prices, step_s=HOUR):
    return [
        (symbol, float(price), utc_time("00:00", n * step_s))
        for n, price in enumerate(prices)
    ]


def make_power_of_two_series(symbol, exponents, step_s):
    return make_series(symbol, [2**exponent for exponent in exponents], step_s)


def test_market_snapshot(result):
    ticks = [
        ("A", 4.0, hour(1)),
        ("A", 5.0, hour(1)),
        ("A", 3.0, hour(2)),
        ("A", 10.0, hour(25)),
    ]
    ticks += [("OLD", 2.0, hour(0)), ("NEW", 7.0, hour(9)), ("NEW", NAN, hour(99))]
    expected = [
        ("A", hour(25), 10.0, 10.0, 3.0, 5.0, 2.0),
        ("OLD", hour(0), 2.0, None, None, 2.0, 1.0),
        ("NEW", hour(9), 7.0, 7.0, 7.0, None, None),
    ]
    assert_rows(result(analytics.market_snapshot, ticks=ticks), expected)


def test_max_drawdown(result):
    ticks = (
        make_series("A", [8, 8, 4, 6, 4, 8, 9])
        + make_series("UP", [1, 2])
        + make_series("DOWN", [4, 1])
    )
    expected = [
        ("A", 0.5, hour(0), hour(2), hour(5)),
        ("UP", 1.0, None, None, None),
        ("DOWN", 0.25, hour(0), hour(1), None),
    ]
    assert_rows(result(analytics.max_drawdown, ticks=ticks), expected)


def test_moving_bands(result):
    bands = result(
        analytics.moving_bands, ticks=make_series("A", [9, 11] * 10, 2 * HOUR)
    )
    assert bands.count() == 20
    assert_rows(
        bands.dropna(), [("A", hour(38), 11.0, 10.0, 12.0, 8.0)], tolerance=1e-12
    )


def test_time_weighted_price(result):
    ticks = [
        ("A", 1.0, utc_time("23:52:00")),
        ("A", 2.0, utc_time("23:52:00.5")),
        ("A", 5.0, utc_time("23:52:20")),
    ]
    twap = result(
        analytics.time_weighted_price, ticks=[*ticks, ("A", 9.0, utc_time("23:52:30"))]
    )
    assert_rows(twap, [("A", hour(0), 30, 3.0), ("A", hour(24), DAY, 9.0)])


def test_beta_to_btc(result):
    btc_exponents = [0, 1, 3, 2, 2, 4, 1, 0, 2, 3, 5]
    exponents = {
        "BTC": btc_exponents,
        "TWICE": [2 * exponent for exponent in btc_exponents],
        "AGAINST": [-exponent for exponent in btc_exponents],
        "FLAT": [0] * 11,
        "SHORT": btc_exponents[1:],
    }
    ticks = [
        tick
        for symbol, values in exponents.items()
        for tick in make_power_of_two_series(symbol, values, 4 * HOUR)
    ]
    expected = [
        ("TWICE", 10, 2.0, 1.0),
        ("AGAINST", 10, -1.0, -1.0),
        ("FLAT", 10, 0.0, None),
    ]
    assert_rows(result(analytics.beta_to_btc, ticks=ticks), expected, tolerance=1e-9)


def test_watchlist_correlations(result):
    # The returns are proportional to (1, 2, 3) and (1, 3, 2), so their correlation is 0.5.
    exponents = {
        "A": [0, 1, 3, 6],
        "B": [0, 1, 4, 6],
        "SHORT": [0, 1, 3],
        "UNLISTED": [0, 2, 1, 3],
    }
    ticks = [
        tick
        for symbol, values in exponents.items()
        for tick in make_power_of_two_series(symbol, values, DAY)
    ]
    watchlist = [("1", "B"), ("2", "A"), ("2", "A"), ("3", "SHORT"), ("4", None)]
    correlations = result(
        analytics.watchlist_correlations, ticks=ticks, watchlist=watchlist
    )
    assert_rows(correlations, [("A", "B", 3, 0.5)], tolerance=1e-9)


def test_backtest_breakout(result):
    ticks = make_series("A", [10] * 20 + [11, 12, 13, 9, 6, 14, 15, 1])
    ticks += make_series("EARLY", [10] * 19 + [11, 11, 11]) + make_series(
        "LAPSED", [10] * 20 + [11]
    )
    expected = [
        ("A", hour(21), 12.0, hour(24), 6.0, 0.5),
        ("A", hour(26), 15.0, None, None, None),
    ]
    assert_rows(result(analytics.backtest_breakout, ticks=ticks), expected)


def test_backtest_breakout_matches_bar_by_bar_replay(spark, datasets):
    expected = []
    for symbol, ticks in load_valid_series(datasets["typical"]).items():
        prices_by_bar = {}
        for time, price in sorted(ticks):
            bar_time = utc_time("1970-01-01", (time.timestamp() + 450) // HOUR * HOUR)
            prices_by_bar.setdefault(bar_time, []).append(price)
        closes, position, has_signal = [], None, False
        for bar_time, (open_price, *rest) in prices_by_bar.items():
            if has_signal and position:
                expected.append(
                    (symbol, *position, bar_time, open_price, open_price / position[1])
                )
                position = None
            elif has_signal:
                position = (bar_time, open_price)
            close = rest[-1] if rest else open_price
            is_breakout = len(closes) >= 20 and close > max(closes[-20:])
            has_signal = close < min(closes[-10:]) if position else is_breakout
            closes.append(close)
        if position:
            expected.append((symbol, *position, None, None, None))
    assert expected
    assert_rows(analytics.backtest_breakout(spark, datasets["typical"]), expected)


def test_filled_hourly_bars(result):
    ticks = [("A", 1.0, hour(0)), ("A", 2.0, utc_time("00:01")), ("A", 5.0, hour(30))]
    expected = [
        ("A", hour(0), 1.0, 2.0, 1.0, 2.0, False),
        ("A", hour(30), *[5.0] * 4, False),
    ]
    expected += [("A", hour(n), *[2.0] * 4, True) for n in range(1, 25)]
    assert_rows(result(bars.filled_hourly_bars, ticks=ticks), expected)


def test_bar_revisions(result):
    ticks = [("A", 2.0, utc_time("00:10")), ("SAME", NAN, utc_time("00:10"))]
    incoming_ticks = [("A", 1.0, utc_time("00:05")), ("A", 3.0, hour(1)), ticks[1]]
    tick_batches = [(1, hour(9), *tick) for tick in incoming_ticks]
    expected = [
        (hour(0), "A", "update", 1.0, 2.0, 1.0, 2.0, *[2.0] * 4),
        (hour(1), "A", "insert", *[3.0] * 4, *[None] * 4),
    ]
    assert_rows(
        result(bars.bar_revisions, ticks=ticks, tick_batches=tick_batches), expected
    )


def test_ohlc_calendar(result):
    ticks = [
        ("A", 1.0, utc_time("2024-01-31 23:52:29")),
        ("A", 2.0, utc_time("2024-01-31 23:52:30")),
    ]
    expected = [
        ("week", date(2024, 1, 29), "A", 1.0, 2.0, 1.0, 2.0, 2),
        ("month", date(2024, 1, 1), "A", *[1.0] * 4, 1),
        ("month", date(2024, 2, 1), "A", *[2.0] * 4, 1),
    ]
    assert_rows(result(bars.ohlc_calendar, ticks=ticks), expected)


def test_missed_cycles(result):
    times = ("00:00", "00:02", "00:10", "00:12")
    points = [
        ("rates_monitor", {"host": "h"}, {"ticks": 1}, utc_time(time)) for time in times
    ]
    points.append(("crypto_rows", {"host": "h"}, {"rows": 1}, utc_time("00:06")))
    gaps = result(monitoring.missed_cycles, metric_points=points)
    actual = gaps.select(*gaps.columns[:3], "missed_cycles")
    assert_rows(actual, [("h", utc_time("00:02"), utc_time("00:10"), 3)])


def test_run_times_daily(result):
    elapsed = [(n, n) for n in range(1, 21)] + [(20, 40), (21, None)]
    points = [
        ("cluster_run_time", {"host": "h"}, {"elapsed_time": e}, hour(n))
        for n, e in elapsed
    ]
    daily_stats = result(monitoring.run_times_daily, metric_points=points)
    assert_rows(daily_stats, [("h", date(2024, 1, 1), 20, 10, 19, 40)])


def test_audit_archive_overlap(result):
    ticks = [
        ("A", 2.0, utc_time("00:00")),
        ("A", 3.0, utc_time("00:05")),
        ("A", 9.0, utc_time("00:10")),
    ]
    archive = [
        (utc_time(bar_time), "A", *[2.0] * 4)
        for bar_time in ("00:05", "00:10", "00:30")
    ]
    audit = result(upkeep.audit_archive_overlap, ticks=ticks, archive_bars=archive)
    assert_rows(audit, [("A", date(2024, 1, 1), 2, 1, 0.5)])
