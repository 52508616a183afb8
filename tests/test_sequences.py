"""Compare operators that slice long series against sequential reference implementations."""

import math
import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import lit

from tests.support import (
    NAN,
    assert_rows,
    utc_time,
    create_df,
    load_valid_series,
    write_dataset,
)
from wickline.functions.clock import floor_time
from wickline.operators import identity, sequences, slices
from wickline.operators.move_bars import move_bars
from wickline.operators.ranks import exact_percentiles
from wickline.queries.analytics import ema_and_rsi, price_move_bars, prices_in_btc
from wickline.queries.quality import frozen_price_runs

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Slice widths in seconds, sized to hold one row, a few rows, and an entire series.
SLICES_S = [1, 60, 10**6]


@pytest.fixture(scope="module")
def series():
    rng = random.Random(1)
    return {
        symbol: [
            (
                symbol,
                float(rng.random() < probability),
                utc_time("1969-12-31 23:50:00", s / 2),
            )
            for s in sorted(rng.sample(range(4000), length))
        ]
        for symbol, length, probability in [
            ("A", 400, 0.1),
            ("B", 60, 0.5),
            ("C", 90, 0),
            ("D", 1, 0),
        ]
    }


@pytest.fixture
def ticks(spark, series):
    return create_df(
        spark, "ticks", [row for rows in series.values() for row in reversed(rows)]
    )


@pytest.mark.parametrize("known_every", [1, 25])
@pytest.mark.parametrize("slice_s", SLICES_S)
def test_with_previous_returns_previous_non_null_value(
    spark, series, slice_s, known_every
):
    expected = []
    for rows in series.values():
        previous = (None, None)
        for row_number, (symbol, price, time) in enumerate(rows, 1):
            has_value = row_number % known_every == 0
            expected.append((symbol, price if has_value else None, time, *previous))
            previous = (price, time) if has_value else previous
    ticks = create_df(spark, "ticks", [row[:3] for row in reversed(expected)])
    slice_key = floor_time("created_at", slice_s)
    assert_rows(
        sequences.with_previous(ticks, ["symbol"], "created_at", "price", slice_key),
        expected,
    )


@pytest.mark.parametrize("max_age_s", [0, 45, 10**6])
def test_as_of_join_across_many_slices_with_skewed_timestamps(
    spark, monkeypatch, max_age_s
):
    monkeypatch.setattr(slices, "SMALLEST_SLICE_ROWS", 1)
    monkeypatch.setattr(slices, "SLICES_PER_TASK", 10)
    rng = random.Random(10)
    seconds = [rng.randint(0, 2000) for _ in range(600)] + [700] * 300
    rows = [
        (f"S{rng.randint(0, 200)}", 1.0, utc_time("00:00", second))
        for second in seconds
    ]
    quotes = [
        (utc_time("00:00", second), rng.random())
        for second in [*seconds[:25], 700, 700, 701]
    ]
    expected = []
    for row in set(rows):
        candidates = [
            quote
            for quote in quotes
            if 0 <= (row[2] - quote[0]).total_seconds() <= max_age_s
        ]
        expected.append((*row, *reversed(max(candidates, default=(None, None)))))
    rates = spark.createDataFrame(quotes, "created_at timestamp, rate double")
    ticks = create_df(spark, "ticks", rows)
    assert_rows(
        sequences.join_as_of(ticks, rates, "created_at", "rate", max_age_s), expected
    )


@pytest.mark.parametrize("slice_rows", [1, 1000])
def test_prices_in_btc_with_null_duplicate_and_skewed_ticks(
    spark, monkeypatch, tmp_path, slice_rows
):
    monkeypatch.setattr(slices, "SMALLEST_SLICE_ROWS", slice_rows)
    now = utc_time("12:00")
    conflicting = [("BTC", float(price), now) for price in range(1, 101)]
    matched = [
        (f"S{n}", 50.0, utc_time("12:00", age_s))
        for n in range(40)
        for age_s in (0, 600)
    ]
    unmatched = [("btc", 1.0, utc_time("12:00", -1)), ("", 1.0, utc_time("12:00", 601))]
    invalid = [
        ("BTC", NAN, now),
        ("BTC", None, utc_time("12:01")),
        (None, 1.0, now),
        ("S1", 1.0, None),
    ]
    data_dir = write_dataset(
        tmp_path, ticks=(conflicting + matched + unmatched + invalid) * 2
    )
    expected = [(symbol, time, price, now, 0.5) for symbol, price, time in matched]
    expected += [(symbol, time, price, None, None) for symbol, price, time in unmatched]
    assert_rows(prices_in_btc(spark, data_dir), expected)


@pytest.mark.parametrize("min_length", [1, 4])
@pytest.mark.parametrize("slice_s", SLICES_S)
def test_find_value_runs(ticks, series, slice_s, min_length):
    expected = []
    for symbol, rows in series.items():
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[1])]
        start_times = [run[0][2] for run in runs] + [None]
        expected += [
            (
                symbol,
                run_number,
                run[0][1],
                run[0][2],
                run[-1][2],
                len(run),
                start_times[run_number],
            )
            for run_number, run in enumerate(runs, 1)
            if len(run) >= min_length
        ]
    slice_key = floor_time("created_at", slice_s)
    result = sequences.find_value_runs(
        ticks, ["symbol"], ["created_at"], "price", slice_key, min_length
    )
    assert_rows(result, expected)


@pytest.mark.parametrize("slice_rows", [1, 1000])
def test_frozen_price_runs_with_null_and_duplicate_ticks(
    spark, monkeypatch, tmp_path, slice_rows
):
    monkeypatch.setattr(slices, "SMALLEST_SLICE_ROWS", slice_rows)
    times = [utc_time("12:00", second) for second in range(5)]
    frozen = [(symbol, 2.0, time) for symbol in ("", None) for time in times]
    too_short = [("B", 2.0, time) for time in times[:4]]
    ignored = [("", price, utc_time("12:00", 2.5)) for price in (None, NAN, 0.0)]
    ignored += [("", 1.0, times[2]), ("", 2.0, None)]
    data_dir = write_dataset(tmp_path, ticks=(frozen + too_short + ignored) * 2)
    assert_rows(frozen_price_runs(spark, data_dir), [("", times[0], times[-1], 2.0, 5)])


@pytest.mark.parametrize("sort_limit", [2, 10**6])
def test_percentiles_are_exact_for_skewed_groups(spark, sort_limit):
    rng = random.Random(2)
    groups = {
        "outliers": [1 + rng.random() * 1e-9 for _ in range(500)] + [1e12, -1e6],
        "ties": [float(rng.randint(0, 3)) for _ in range(200)],
        "flat": [7.0] * 50,
        "single": [3.0],
    }
    df = create_df(
        spark, "ticks", [(name, v, None) for name, vs in groups.items() for v in vs]
    )
    percentiles = {f"p{percent}": percent for percent in (0, 1, 50, 95, 100)}
    expected = []
    for name, values in groups.items():
        ranks = (max(math.ceil(p * len(values) / 100), 1) for p in percentiles.values())
        expected.append(
            (name, len(values), *(sorted(values)[rank - 1] for rank in ranks))
        )
    assert_rows(
        exact_percentiles(df, ["symbol"], "price", percentiles, sort_limit), expected
    )


def test_percentiles_are_exact_for_integers_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 9).withColumn("key", lit("huge"))
    result = exact_percentiles(df, ["key"], "id", {"median": 50}, sort_limit=2)
    assert_rows(result, [("huge", 9, 2**62 + 4)])


def test_asset_families_with_long_chains_and_skewed_symbols(spark):
    rng = random.Random(3)
    chain = [str(number) for number in rng.sample(range(1000), 40)]
    edges = [
        (asset, f"S{index + offset}")
        for index, asset in enumerate(chain)
        for offset in (0, 1)
    ]
    hot_key_assets = [f"c{number}" for number in range(200)] + ["😀", "ﬁ"]
    edges += [(asset, "HOT") for asset in hot_key_assets] * 2
    # An asset ID and a symbol are not connected just because their strings are equal.
    edges += [("HOT", "c0"), ("", "")]
    expected = [(asset, min(chain), 40, 41) for asset in chain]
    expected += [(asset, "c0", 202, 1) for asset in hot_key_assets] + [
        ("HOT", "HOT", 1, 1),
        ("", "", 1, 1),
    ]
    asset_symbols = spark.createDataFrame(edges, "asset_id string, symbol string")
    assert_rows(identity.asset_families(asset_symbols), expected)


def reference_move_bars(series_by_symbol):
    expected = []
    for symbol, ticks in series_by_symbol.items():
        bars = [[]]
        for time, price in sorted(set(ticks)):
            bars[-1].append((time, price))
            if not 0.99 < price / bars[-1][0][1] < 1.01:
                bars.append([])
        for bar_number, bar in enumerate(filter(None, bars), 1):
            times, prices = zip(*bar)
            bar_stats = (prices[0], max(prices), min(prices), prices[-1], len(bar))
            expected.append(
                (
                    symbol,
                    bar_number,
                    times[0],
                    times[-1],
                    *bar_stats,
                    bar_number < len(bars),
                )
            )
    return expected


@pytest.mark.parametrize("tasks", [1, 23])
@pytest.mark.parametrize("batch_rows", [1, 7, 64, 10000])
def test_move_bars_are_independent_of_batch_size_and_partitioning(
    spark, settings, batch_rows, tasks
):
    settings(
        {
            ARROW_BATCH_SIZE_KEY: batch_rows,
            "spark.sql.shuffle.partitions": tasks,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(4)
    log_returns = {
        "calm": [rng.gauss(0, 0.0008) for _ in range(900)],
        "wild": [rng.gauss(0, 0.02) for _ in range(300)],
        "rising": [0.0003] * 400,
        "flat": [0.0] * 150,
    }
    price_paths = {
        name: [math.exp(log_price) for log_price in accumulate(r)]
        for name, r in log_returns.items()
    }
    price_paths["edges"] = [
        rng.choice([99.0, 100.0, 101.0, 100.99999999999999]) for _ in range(200)
    ]
    series = {
        name: [
            (utc_time("00:00", index // 2), price) for index, price in enumerate(prices)
        ]
        for name, prices in price_paths.items()
    }
    rows = [
        (name, price, time) for name, ticks in series.items() for time, price in ticks
    ]
    assert_rows(move_bars(create_df(spark, "ticks", rows)), reference_move_bars(series))


@pytest.mark.parametrize("dataset", ["typical", "rough", "empty"])
def test_price_move_bars_match_reference(spark, datasets, dataset):
    expected = reference_move_bars(load_valid_series(datasets[dataset]))
    assert_rows(price_move_bars(spark, datasets[dataset]), expected)


@pytest.mark.parametrize(
    ("dataset", "batch_rows"), [("typical", 10000), ("rough", 37), ("empty", 10000)]
)
def test_ema_and_rsi_match_reference(spark, datasets, settings, dataset, batch_rows):
    settings({ARROW_BATCH_SIZE_KEY: batch_rows})

    def update_ema(ema, value, alpha):
        return value if ema is None else ema + alpha * (value - ema)

    expected = []
    for symbol, ticks in load_valid_series(datasets[dataset]).items():
        closes = {
            (int(time.timestamp()) + 450) // 3600: price
            for time, price in sorted(ticks)
        }
        fast_ema = slow_ema = avg_gain = avg_loss = prev_close = None
        for hour, close in closes.items():
            fast_ema = update_ema(fast_ema, close, 2 / 13)
            slow_ema = update_ema(slow_ema, close, 2 / 27)
            if prev_close is not None:
                avg_gain = update_ema(avg_gain, max(close - prev_close, 0), 1 / 14)
                avg_loss = update_ema(avg_loss, max(prev_close - close, 0), 1 / 14)
            rsi = (
                100 * avg_gain / (avg_gain + avg_loss) if avg_gain or avg_loss else None
            )
            expected.append(
                (
                    symbol,
                    utc_time("1970-01-01", hour * 3600),
                    close,
                    fast_ema,
                    slow_ema,
                    rsi,
                )
            )
            prev_close = close
    assert_rows(ema_and_rsi(spark, datasets[dataset]), expected, tolerance=1e-10)
