"""Fuzz quote parsing against Python's JSON parser, using duplicate keys and random corruption.

All documents and their corruptions are synthetic.
"""

import json
import random
import re
from collections import Counter

import pytest

from tests.support import EPOCH, assert_rows, create_df
from wickline.operators import poll_quality, quotes

DECIMAL_PATTERN = re.compile(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII)
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    float: "number",
}
# Candidate keys for each nesting depth, and values that can appear at any depth.
KEYS_BY_DEPTH = [
    ["data"],
    ["1", "2", "\\u0031"],
    ["symbol", "quote"],
    ["USD", "EUR"],
    ["price"],
]
VALUES = [
    '"A"',
    '"2.5"',
    '" 1e3 "',
    '"\\u00e9\\n"',
    "7",
    "-0.125",
    "3e-7",
    "null",
    "true",
    "[{}]",
]


def document(rng, depth=0, key=""):
    if depth == len(KEYS_BY_DEPTH) or rng.random() < (
        0.95 if key == "symbol" else 0.08
    ):
        return rng.choice(VALUES)
    keys = rng.choices(
        KEYS_BY_DEPTH[depth], k=rng.randint(1, len(KEYS_BY_DEPTH[depth]) + 1)
    )
    return (
        "{"
        + ", ".join(f'"{key}":{document(rng, depth + 1, key)}' for key in keys)
        + "}"
    )


def corrupt_text(rng, text):
    for _ in range(rng.randint(0, 2)):
        start = rng.randint(0, len(text))
        inserted = rng.choice(["", *"{}[],:\"'\\/+-.0e \t\n\f\0\xa0"])
        text = text[:start] + inserted + text[start + rng.randint(0, 1) :]
    return text


def get_members(value, *path):
    for key in path:
        value = get_members(value).get(key)
    return value if isinstance(value, dict) else {}


def extract_price(quote):
    price = get_members(quote).get("price")
    is_numeric_string = isinstance(price, str) and DECIMAL_PATTERN.fullmatch(price)
    return float(price) if is_numeric_string or isinstance(price, float) else None


def iter_json_paths(value, parent_path=()):
    for key, member in get_members(value).items():
        yield ".".join((*parent_path, key)), JSON_TYPES.get(type(member), "null")
        yield from iter_json_paths(member, (*parent_path, key))


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(11)
    return [corrupt_text(rng, document(rng)) for _ in range(4000)]


@pytest.fixture
def polls(spark, bodies):
    return create_df(
        spark, "quote_polls", [(n, EPOCH, None, text) for n, text in enumerate(bodies)]
    )


@pytest.fixture
def records(bodies):
    """Return (poll_id, asset_id, symbol, record) for each record parsed by Python's JSON parser."""
    parsed_records = []
    for poll_id, text in enumerate(bodies):
        try:
            data = get_members(json.loads(text, parse_int=float), "data")
        except ValueError:
            continue
        for asset_id, record in data.items():
            symbol = get_members(record).get("symbol")
            parsed_records.append(
                (poll_id, asset_id, symbol if isinstance(symbol, str) else None, record)
            )
    return parsed_records


def test_valid_ticks_match_reference_parser(polls, records):
    ticks = [
        (*key, extract_price(get_members(record, "quote", "USD")))
        for *key, record in records
    ]
    invalid_poll_ids = {tick[0] for tick in ticks if None in tick}
    result = quotes.extract_valid_ticks(quotes.parse_polls(polls))
    expected = [tick for tick in ticks if tick[0] not in invalid_poll_ids]
    assert expected
    assert_rows(result.select("poll_id", "asset_id", "symbol", "price"), expected)


def test_all_currency_ticks_match_reference_parser(polls, records):
    ticks = [
        (poll_id, asset_id, currency, symbol, extract_price(quote), EPOCH)
        for poll_id, asset_id, symbol, record in records
        for currency, quote in get_members(record, "quote").items()
    ]
    assert_rows(
        quotes.extract_all_currency_ticks(polls),
        [tick for tick in ticks if None not in tick],
    )


def test_field_profile_matches_reference_parser(polls, records):
    counts = Counter(path for *_, record in records for path in iter_json_paths(record))
    result = poll_quality.field_profile(polls).select(
        "path", "json_type", "occurrences"
    )
    assert_rows(result, [(*path, count) for path, count in counts.items()])
