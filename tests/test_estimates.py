"""Tests for the error bounds of sketches and the quality of trained models."""

import math
import random
from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.support import (
    NAN,
    assert_rows,
    assert_results_equal,
    utc_time,
    create_df,
    collect_rows,
    run_sql,
    write_dataset,
)
from wickline.operators import anomalies
from wickline.operators.clusters import assign_clusters
from wickline.queries import analytics, monitoring, quality
from wickline.queries.analytics_sql import HOURLY_MOVES, SYMBOL_TRAITS
from wickline.queries.shared_sql import keyed_ticks, label, usable_ticks
from wickline.schemas import BAR_TABLES


@pytest.fixture(params=["typical", "rough", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_bar_counts_are_within_tolerance(spark, data_dir):
    estimates = dict(collect_rows(monitoring.approx_bar_counts(spark, data_dir)))
    assert list(estimates) == list(BAR_TABLES)
    for width_s, estimate in estimates.items():
        exact_sql = (
            f"SELECT count(DISTINCT (symbol, {label(width_s)})) FROM {keyed_ticks()}"
        )
        assert is_close(estimate, collect_rows(run_sql(data_dir, exact_sql))[0][0])


def assert_active_symbols_are_close(spark, data_dir):
    exact_sql = f"""
        WITH seen AS (
            SELECT created_at::DATE AS day, symbol, count(*) AS n FROM {keyed_ticks()} GROUP BY ALL)
        SELECT day, sum(n)::BIGINT, count(*), (
            SELECT count(DISTINCT symbol) FROM seen past WHERE seen.day - past.day BETWEEN 0 AND 6)
        FROM seen GROUP BY day ORDER BY day"""
    estimates = sorted(collect_rows(monitoring.approx_active_symbols(spark, data_dir)))
    for actual, expected in zip(
        estimates, collect_rows(run_sql(data_dir, exact_sql)), strict=True
    ):
        assert (
            actual[:2] == expected[:2]
            and is_close(actual[2], expected[2])
            and is_close(actual[3], expected[3])
        )


def test_approx_active_symbols_are_within_tolerance(spark, data_dir):
    assert_active_symbols_are_close(spark, data_dir)


def test_approx_active_symbols_at_high_cardinality(spark, tmp_path):
    ticks = [
        (f"S{day * 4000 + i}", None, utc_time("12:00", day * 86400))
        for day in (0, 1, 2, 6, 7, 15)
        for i in range(12000)
    ]
    assert_active_symbols_are_close(spark, write_dataset(tmp_path, ticks=ticks))


def test_approx_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    exact_sql = f"""
        SELECT symbol, {label(86400)}, list(price ORDER BY price) FROM {usable_ticks()} GROUP BY ALL"""
    prices_by_bar = {
        (symbol, day): prices
        for symbol, day, prices in collect_rows(run_sql(data_dir, exact_sql))
    }
    for symbol, day, tick_count, *quantiles in collect_rows(
        analytics.approx_price_quantiles(spark, data_dir)
    ):
        prices = prices_by_bar.pop((symbol, day))
        assert tick_count == len(prices) and quantiles == sorted(quantiles)
        for probability, price in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect_left(prices, price) + 1, bisect_right(prices, price) + 1
            )
            assert any(
                abs(rank - probability * tick_count) <= 0.01 * tick_count + 1
                for rank in ranks
            )
    assert not prices_by_bar


def test_forecasts_every_move_after_training_cutoff(spark, data_dir):
    result = analytics.forecast_volatility(spark, data_dir).toArrow()
    moves = run_sql(data_dir, f"FROM ({HOURLY_MOVES}) WHERE timestamp >= '2024-03-11'")
    assert_results_equal(result.drop_columns("forecast"), moves, tolerance=1e-9)
    assert all(0 <= forecast <= 0.1 for forecast in result["forecast"].to_pylist())


def test_forecast_beats_mean_baseline_on_held_out_moves(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    baseline_sql = (
        f"SELECT avg(actual) FROM ({HOURLY_MOVES}) WHERE timestamp < '2024-03-11'"
    )
    train_mean = collect_rows(run_sql(data_dir, baseline_sql))[0][0]
    result = analytics.forecast_volatility(spark, data_dir).select("actual", "forecast")
    actual, forecast = np.array(collect_rows(result)).T
    assert np.mean((actual - forecast) ** 2) <= 0.9 * np.mean(
        (actual - train_mean) ** 2
    )


def random_walk(symbol, volatility, steps, step_s, rng, start="2024-03-08"):
    price = 50.0
    for step in range(steps):
        price *= math.exp(rng.gauss(0, volatility))
        yield symbol, price, utc_time(start, step * step_s)


def test_forecast_has_no_leakage_from_current_or_future_bars(spark, tmp_path):
    rng = random.Random(5)
    cutoff = utc_time("2024-03-11 05:00:00")
    ticks = [
        t for n in range(1, 6) for t in random_walk(f"S{n}", n / 300, 120, 3600, rng)
    ]
    perturbed_ticks = [
        (s, p * rng.uniform(0.5, 2) if t >= cutoff else p, t) for s, p, t in ticks
    ]

    def run_forecast(name, rows):
        result = analytics.forecast_volatility(
            spark, write_dataset(tmp_path / name, ticks=rows)
        )
        return result.where(result["timestamp"] <= cutoff).drop("actual")

    expected = collect_rows(run_forecast("original", ticks))
    assert len(expected) == 30
    assert_rows(run_forecast("altered", perturbed_ticks), expected, tolerance=1e-9)


@pytest.mark.parametrize(
    ("start", "volatility"),
    [("2024-03-12", 0.01), ("2024-03-10 22:00:00", 0.01), ("2024-03-10", 0.0)],
    ids=["no training move", "one training move", "constant prices"],
)
def test_forecast_handles_degenerate_training_data(spark, tmp_path, start, volatility):
    ticks = list(random_walk("A", volatility, 40, 3600, random.Random(6), start))
    result = analytics.forecast_volatility(spark, write_dataset(tmp_path, ticks=ticks))
    forecasts = [forecast for *_, forecast in collect_rows(result)]
    assert forecasts and all(0 <= forecast <= 0.1 for forecast in forecasts)


def test_clusters_explain_most_of_the_variance(spark, data_dir):
    result = analytics.cluster_symbols(spark, data_dir).toArrow()
    assert_results_equal(
        result.drop_columns("cluster"), run_sql(data_dir, SYMBOL_TRAITS), tolerance=1e-9
    )
    result_pdf = result.to_pandas()
    features = result_pdf[["size", "follow"]]
    z_scores = (features - features.mean()) / features.std()
    residuals = z_scores - z_scores.groupby(result_pdf["cluster"]).transform("mean")
    assert set(result_pdf["cluster"]) <= {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.5 * (z_scores**2).sum().sum()


@pytest.mark.parametrize(
    ("sizes", "wanted"),
    [([1.0], [0]), ([2.0] * 3, [0] * 3), ([3.0, 1.0, 3.0], [1, 0, 1])],
)
def test_fewer_distinct_symbols_than_clusters(spark, sizes, wanted):
    rows = [(str(i), size, 0.5) for i, size in enumerate(sizes)]
    features = spark.createDataFrame(rows, "symbol string, size double, follow double")
    assert [
        row[-1] for row in sorted(collect_rows(assign_clusters(features)))
    ] == wanted


def test_detects_injected_anomalies_using_per_symbol_scales(spark, tmp_path):
    rng = random.Random(8)
    # A 5% move is an anomaly for the pegged symbol, but a normal hourly move for the volatile one.
    symbol_params = {"PEG": (0.00002, 1.05), "MID": (0.002, 0.5), "WILD": (0.01, 10.0)}
    ticks = [("MID", NAN, utc_time("2024-03-08")), (None, 1.0, None)]
    injected = set()
    for symbol, (volatility, factor) in symbol_params.items():
        for _, price, time in random_walk(symbol, volatility, 1500, 120, rng):
            if rng.random() < 0.01:
                price *= factor
                injected.add((symbol, time))
            ticks.append((symbol, price, time))
    ticks.append(("ONCE", 1.0, utc_time("2024-03-08")))
    result = quality.learn_tick_anomalies(spark, write_dataset(tmp_path, ticks=ticks))
    assert set(collect_rows(result.select("symbol", "created_at"))) == injected


def test_learned_scales_generalize_to_held_out_ticks(spark):
    ticks = list(random_walk("A", 0.002, 2000, 120, random.Random(9)))
    train_ticks = ticks[:1000]
    test_ticks = ticks[1000:]
    outlier = ("A", test_ticks[500][1] * 2, test_ticks[500][2])
    scales = anomalies.estimate_scales(
        anomalies.compute_bar_levels(create_df(spark, "ticks", train_ticks))
    )
    held_out = create_df(spark, "ticks", [*test_ticks, outlier])
    flagged_ticks = anomalies.score_ticks(
        held_out, anomalies.compute_bar_levels(held_out), scales, min_score=10
    )
    assert_rows(flagged_ticks.select("symbol", "price", "created_at"), [outlier])
