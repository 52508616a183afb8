"""Tests for bar boundaries and OHLC price rules, using hand-computed expected rows."""

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.support import (
    EPOCH,
    INF,
    NAN,
    assert_rows,
    assert_results_equal,
    utc_time,
    create_df,
    collect_rows,
)
from wickline.functions.clock import bar_label
from wickline.operators import bars
from wickline.operators.ticks import filter_keyed_ticks, filter_by_symbol
from wickline.queries import bars as queries
from wickline.schemas import BAR_TABLES, COUNTED_BAR_COLUMNS, PRICE_COLUMNS
from wickline.sources.datasets import read_dataset

EDGE_TICKS = [
    ("BTC", 100.0, utc_time("00:00:00")),
    ("BTC", 110.0, utc_time("00:02:29")),
    ("BTC", 90.0, utc_time("00:02:30")),
    ("BTC", 95.0, utc_time("00:07:29")),
    ("BTC", 120.0, utc_time("00:07:30")),
    ("BTC", 80.0, utc_time("00:22:30")),
    ("BTC", 70.0, utc_time("23:52:29")),
    ("BTC", 75.0, utc_time("23:52:30")),
    ("ETH", 5.0, utc_time("00:03:00")),
]
# Expected (label, open, high, low, close), newest first. Omits the next day's bar, which sorts first.
EDGE_BARS = {
    300: [
        ("23:55", 70, 70, 70, 70),
        ("00:30", 80, 80, 80, 80),
        ("00:15", 120, 120, 120, 120),
        ("00:10", 90, 95, 90, 95),
        ("00:05", 100, 110, 100, 110),
    ],
    900: [
        ("23:45", 70, 70, 70, 70),
        ("00:30", 80, 80, 80, 80),
        ("00:15", 120, 120, 120, 120),
        ("00:00", 100, 110, 90, 95),
    ],
    1800: [
        ("23:30", 70, 70, 70, 70),
        ("00:30", 80, 80, 80, 80),
        ("00:00", 100, 120, 90, 120),
    ],
    3600: [("23:00", 70, 70, 70, 70), ("00:00", 100, 120, 80, 80)],
    14400: [("20:00", 70, 70, 70, 70), ("00:00", 100, 120, 80, 80)],
    86400: [("00:00", 100, 120, 70, 70)],
}


@pytest.fixture
def rough_ticks(spark, datasets):
    return read_dataset(spark, datasets["rough"], "ticks")


@pytest.mark.parametrize("width_s", BAR_TABLES)
def test_ticks_on_bar_boundaries(spark, width_s):
    ticks = filter_by_symbol(create_df(spark, "ticks", EDGE_TICKS), "BTC")
    result = bars.sort_newest_first(bars.ohlc(ticks, width_s)).select(
        "timestamp", *PRICE_COLUMNS
    )
    expected = [("2024-01-02", 75, 75, 75, 75), *EDGE_BARS[width_s]]
    assert collect_rows(result) == [
        (utc_time(label), *prices) for label, *prices in expected
    ]


@pytest.mark.parametrize(
    ("ticks", "wanted"),
    [
        ([(None, 0), (1.0, 1), (NAN, 2)], (None, NAN, NAN, NAN)),
        ([(1.0, 0), (None, 1)], (1.0, 1.0, 1.0, None)),
        ([(None, 0)], (None, None, None, None)),
        ([(2.0, 0), (None, 0), (1.0, 0)], (None, 2.0, 1.0, 2.0)),
        ([(INF, 0), (0.0, 1), (-INF, 2)], (INF, INF, -INF, -INF)),
        ([(6.0, None), (5.0, None)], (5.0, 6.0, 5.0, 6.0)),
    ],
    ids=["null and NaN", "null close", "only null", "tie", "infinite", "null times"],
)
def test_edge_case_prices_and_timestamps(spark, ticks, wanted):
    rows = [
        ("X", price, None if s is None else utc_time("00:00", s)) for price, s in ticks
    ]
    assert_rows(
        bars.ohlc(create_df(spark, "ticks", rows), 900).select(*PRICE_COLUMNS), [wanted]
    )


def test_pre_epoch_labels_truncate_toward_zero(spark):
    seconds = [-750.0, -749.5, -749.0, -450.0, -150.5, -150.0]
    ticks = create_df(
        spark, "ticks", [("X", 1.0, utc_time("1970-01-01", s)) for s in seconds]
    )
    labels = [
        label for (label,) in collect_rows(ticks.select(bar_label("created_at", 300)))
    ]
    assert [(label - EPOCH).total_seconds() for label in labels] == [
        -300,
        -300,
        0,
        0,
        0,
        300,
    ]


@pytest.mark.parametrize("width_s", BAR_TABLES)
def test_rolled_up_bars_match_direct_aggregation(rough_ticks, width_s):
    rolled_up = bars.roll_up_bars(bars.ohlc(rough_ticks, 300), width_s, ["ticks"])
    assert_results_equal(
        rolled_up, bars.ohlc(rough_ticks, width_s).select(*COUNTED_BAR_COLUMNS)
    )


def test_merging_overlapping_partial_bars_matches_full_aggregation(rough_ticks):
    ticks = filter_keyed_ticks(rough_ticks)
    bucket = pmod(xxhash64("price", "created_at"), lit(3))
    first, second = (
        bars.live_bars(ticks.filter(bucket != excluded), 900) for excluded in (0, 1)
    )
    assert_results_equal(
        bars.merge_live_bars(second.unionByName(first)), bars.live_bars(ticks, 900)
    )


def test_rejects_offsets_outside_bar_width(rough_ticks):
    with pytest.raises(ValueError, match="Offsets"):
        bars.ohlc_by_offset(rough_ticks, 300, [450])


@pytest.mark.parametrize("query", [queries.ohlc_15m, queries.latest_bars])
def test_bars_are_sorted_by_symbol_then_timestamp_descending(spark, datasets, query):
    keys = collect_rows(query(spark, datasets["rough"]).select("symbol", "timestamp"))
    assert keys == sorted(
        keys, key=lambda key: (key[0], -key[1].timestamp() if key[1] else INF)
    )
