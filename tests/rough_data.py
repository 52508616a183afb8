"""A small dataset of mostly edge cases. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import timedelta

from tests.support import EPOCH, INF, NAN, utc_time

SYMBOLS = [
    "BTC",
    "ETH",
    "btc",
    " BTC",
    "BTC ",
    "",
    "  ",
    "ВТС",
    "straße",
    "ﬁ",
    "😀",
    "\tX",
    None,
]
FIELD_NAMES = ["ticks", "rows", "ohlc5m", "Ticks", "elapsed_time"]
EDGE_CASE_PRICES = [None, NAN, -NAN, INF, -INF, 0.0, -0.0, -3.5, 1e-9, 1e9]
# Cover both sides of the Unix epoch, the leap day, the default retention cutoff and a DST transition.
START_TIMES = [
    EPOCH,
    utc_time("1969-12-29"),
    utc_time("2024-03-01"),
    utc_time("2024-03-04"),
    utc_time("2024-03-10 02:30:00"),
]


def _random_time(rng):
    """Return a random timestamp on or near a bar boundary, or occasionally None."""
    if rng.random() < 0.02:
        return None
    boundary_s = 150 * rng.randint(-40, 40)
    offset_s = rng.choice([0, 0, 0, -1, 1, -1e-6, 0.5, rng.randint(0, 149)])
    return rng.choice(START_TIMES) + timedelta(seconds=boundary_s + offset_s)


def _random_price(rng):
    return rng.choice(
        EDGE_CASE_PRICES if rng.random() < 0.15 else [100.0] * 6 + [99.0, 101.0, 103.0]
    )


def _random_tick(rng):
    return rng.choice(SYMBOLS + ["BTC"] * 6), _random_price(rng), _random_time(rng)


def _random_walks(rng):
    """Generate two weeks of valid prices, with gaps, for jobs that need price history."""
    rows = []
    for i, symbol in enumerate(["BTC", "ETH", "PEG", "UP", *"ABCDEFGHIJKLMNOPQRSTUVW"]):
        price = 10.0 ** (i % 5 - 2)
        for step in range(14 * 24):
            log_return = {"PEG": 0.0, "UP": 0.001 + step * 1e-6}.get(
                symbol, rng.gauss(0, 0.01)
            )
            price *= math.exp(log_return)
            if rng.random() < 0.9 and not (symbol == "ETH" and 100 < step < 130):
                rows.append(
                    (
                        symbol,
                        price,
                        utc_time("2024-03-02", 3600 * step + rng.randint(0, 900)),
                    )
                )
    return rows


def _deliveries(rng, ticks):
    rows = []
    for i in range(1500):
        symbol, price, time = (
            rng.choice(ticks) if rng.random() < 0.2 else _random_tick(rng)
        )
        for _ in range(rng.choice([1, 1, 2])):
            lag_s = rng.choice(
                [0, 0, 3, 599.5, 600, 600.000001, 3600, 3600.5, -0.5, -30, 900_000]
            )
            received_at = (time or START_TIMES[2]) + timedelta(seconds=lag_s)
            rows.append(
                (i // 4 + rng.choice([0, 1000]), received_at, symbol, price, time)
            )
    return rows


def _random_record(rng):
    symbol = rng.choice(["BTC"] * 8 + SYMBOLS[:-1])
    numeric_prices = [101.25, 7, 0, -2.5, 1.5e-7, 0.1 + 0.2, 10**25]
    price = rng.choice([*numeric_prices, "250.25", " -1.2E-05 ", ".5"])
    record = {
        "symbol": symbol,
        "quote": {"USD": {"price": price}, "€ x.y": {"price": "+3."}},
    }
    if rng.random() < 0.2:
        record["a.b"] = {
            "": {"list": [{"hidden": 1}], "c": {"d": {"e": {"f": None, "g": True}}}}
        }
    if rng.random() < 0.85:
        return record
    invalid_prices = ["n/a", "", "1,204.50", "NaN", "Infinity", "0x10", "1f", "1\n"]
    invalid_prices += [None, True, [1], {"v": 1}]
    return rng.choice(
        [
            rng.choice([None, 5, [record], json.dumps(record), {}]),
            record | {"symbol": rng.choice([None, 5, True, ["BTC"], {"a": 1}])},
            record
            | {"quote": rng.choice([None, [], {"usd": {"price": 1}}, {"USD": 5}])},
            record
            | {
                "quote": {
                    "USD": {"price": rng.choice(invalid_prices)},
                    "EUR": {"price": 2},
                }
            },
            {"Symbol": "BTC", "quote": record["quote"]},
        ]
    )


def _random_polls(rng):
    asset_ids = ["11", "27", "011", " 11", "", "x.y", "é"]
    rows = []
    for poll_id in range(400):
        data = {
            asset_id: _random_record(rng)
            for asset_id in rng.sample(asset_ids, rng.randint(0, 4))
        }
        payload = json.dumps(
            {"data": data}, indent=rng.choice([None, 2]), ensure_ascii=poll_id % 2
        )
        malformed = [
            None,
            "",
            "<html>",
            payload[:-1],
            f"{payload} x",
            f"{payload},{payload}",
            f"[{payload}]",
            "null",
        ]
        malformed += [
            '{"data":null}',
            '{"data":[]}',
            '{"data":"{}"}',
            '{"Data":{}}',
            "{'data':{}}",
        ]
        payload = rng.choice(malformed) if rng.random() < 0.15 else payload
        requested_ids = rng.choice([None, "", "11,27", " 11 , ,11,,é", "99,\t27"])
        rows += [
            (poll_id, _random_time(rng) or EPOCH, requested_ids, payload)
        ] * rng.choice([1, 1, 1, 3])
    return rows


def _random_pending_rows(rng):
    prices = [
        "1.5",
        " 2e3 ",
        "-.5",
        "+7.",
        None,
        "",
        "n/a",
        "1,5",
        "NaN",
        "1d",
        "\t1",
        "1e",
        "١",
    ]
    times = [
        "1710634257.0",
        "1710634257.999",
        " 1.7e9 ",
        "0",
        "-0",
        "0.4",
        "-0.1",
        None,
        "x",
    ]
    times += [
        "253402300799.5",
        "253402300800",
        "1710634257000",
        "2024-03-17T00:00:00",
        "1e-300",
    ]
    cells = [[rng.choice(SYMBOLS), price, time] for price in prices for time in times]
    cells += [None, [], ["BTC", "1"], ["BTC", "1", "2", "3"], [None, None, None]]
    rows = [(i // 10, i % 10, row) for i, row in enumerate(cells)]
    return rows + rows[:20]


def _random_archive_bars(rng):
    rows = [
        (
            _random_time(rng),
            rng.choice(SYMBOLS),
            *(_random_price(rng) for _ in range(4)),
        )
        for _ in range(1500)
    ]
    return rows + rows[:50]


def _random_metric_points(rng):
    tags = [{"host": "a"}] * 6 + [
        {"zone": "z", "host": "b", "Z": "1", "zone1": "x", "é": None}
    ] * 3
    tags += [None, {}, {"host": None}, {"Host": "a"}, {"host": ""}]
    rows = []
    for _ in range(1500):
        names = rng.sample(FIELD_NAMES, rng.randint(0, len(FIELD_NAMES)))
        fields = {name: rng.choice([None, 0, 1, 2, 2, -1, 10**12]) for name in names}
        measurement = rng.choice(["rates_monitor", "crypto_rows", "cluster_run_time"])
        time = _random_time(rng) or EPOCH
        tag_set = rng.choice(tags)
        rows.append(
            (measurement, tag_set, None if rng.random() < 0.05 else fields, time)
        )
    return rows + rows[:50]


def _random_events(rng):
    ticks = (_random_tick(rng) for _ in range(1500))
    return [
        (rng.randint(0, 3), time and time.replace(tzinfo=None), symbol, price)
        for symbol, price, time in ticks
    ]


def tables(seed=7):
    """Generate the rows of every dataset table, keyed by table name."""
    rng = random.Random(seed)
    ticks = [_random_tick(rng) for _ in range(3000)] + _random_walks(rng)
    ticks += rng.sample(ticks, 200)
    rng.shuffle(ticks)
    watchlist = [
        ("11", "BTC"),
        ("11", "BTC"),
        ("é", "ETH"),
        ("", None),
        ("9", "PEG"),
        ("8", "A"),
    ]
    return {
        "ticks": ticks,
        "tick_batches": _deliveries(rng, ticks),
        "quote_polls": _random_polls(rng),
        "pending_rows": _random_pending_rows(rng),
        "archive_bars": _random_archive_bars(rng),
        "metric_points": _random_metric_points(rng),
        "watchlist": watchlist,
        "events": _random_events(rng),
    }
