"""Test quote payload parsing. All payloads, including the malformed ones, are synthetic."""

import pytest

from tests.support import assert_rows, utc_time, body, create_df, collect_rows
from wickline.operators import poll_quality, quotes


def polls(spark, *bodies):
    rows = [
        (poll_id, utc_time("00:00:01.75"), None, text)
        for poll_id, text in enumerate(bodies)
    ]
    return create_df(spark, "quote_polls", rows)


def make_quote_json(price_text):
    return '{"data":{"1":{"symbol":"A","quote":{"USD":{"price":' + price_text + "}}}}}"


def test_prices_are_parsed_to_nearest_double(spark):
    literals = [
        "0.1",
        "1e-320",
        "1e400",
        "9007199254740993",
        "0." + "3" * 50,
        "1" * 45,
        "-5",
        "2e23",
    ]
    bodies = [make_quote_json(text) for text in literals] + [
        make_quote_json(f'" {text} "') for text in literals
    ]
    ticks = quotes.extract_valid_ticks(quotes.parse_polls(polls(spark, *bodies)))
    expected = [
        (poll_id, float(text), utc_time("00:00:01"))
        for poll_id, text in enumerate(literals * 2)
    ]
    assert_rows(ticks.select("poll_id", "price", "created_at"), expected)


def test_duplicate_keys_use_last_value_at_every_depth(spark):
    payload = """{"data": {"0": null},
               "data": {"1": null,
                        "1": {"symbol": 5, "symbol": "A", "quote": {"USD": {"price": 1}},
                              "quote": {"USD": [], "USD": {"price": "x", "price": 3}}}}}"""
    no_data_payload = '{"data": {}, "data": []}'
    parsed = quotes.parse_polls(polls(spark, payload, no_data_payload))
    assert_rows(parsed.select("poll_id", "outcome"), [(0, "good"), (1, "no data")])
    assert_rows(
        quotes.extract_valid_ticks(parsed).select("asset_id", "symbol", "price"),
        [("1", "A", 3.0)],
    )


@pytest.mark.parametrize("junk", [" x", "}", "]", ",1", '{"data":{}}', ',"end"]'])
def test_json_with_trailing_content_is_rejected(spark, junk):
    assert collect_rows(
        quotes.parse_polls(polls(spark, body(A=1) + junk)).select("outcome")
    ) == [("no data",)]


def test_invalid_record_fails_entire_poll_and_is_reported(spark):
    parsed = quotes.parse_polls(
        polls(spark, body(A=1, B="n/a"), body(), "<html>", body(C=2))
    )
    assert_rows(quotes.extract_valid_ticks(parsed).select("symbol"), [("C",)])
    assert_rows(
        quotes.poll_row_counts(parsed).select("poll_id", "rows"), [(1, 0), (3, 1)]
    )
    failures = quotes.failed_polls(parsed).select("poll_id", "outcome", "invalid_ids")
    assert_rows(failures, [(0, "spoiled", ["B"]), (2, "no data", None)])


def test_quote_currency_is_configurable(spark):
    payload = (
        '{"data":{"1":{"symbol":"A","quote":{"USD":{"price":2},"EUR":{"price":1.5}}}}}'
    )
    ticks = quotes.extract_valid_ticks(
        quotes.parse_polls(polls(spark, payload), currency="EUR")
    )
    assert collect_rows(ticks.select("price")) == [(1.5,)]


def test_failed_poll_records_cause_error_and_response_body(spark):
    def make_status_json(code, message='"Slow down"'):
        return f'{{"status":{{"error_code":{code},"error_message":{message}}}}}'

    expected_by_response = {
        None: ("no reply", None, None),
        " \r\n\t": ("no reply", None, None),
        "\n" + make_status_json(7)[:-1]: ("broken json", None, None),
        "<html>": ("not json", None, None),
        make_status_json(1008): ("refused", 1008, "Slow down"),
        make_status_json(0, "5"): ("no data", 0, None),
        make_status_json("1.0"): ("no data", None, "Slow down"),
        make_status_json('"7"'): ("no data", None, "Slow down"),
        make_status_json(2**63): ("no data", None, "Slow down"),
        "null": ("no data", None, None),
        body(A="n/a"): ("bad record", None, None),
    }
    failures = quotes.failed_polls(
        quotes.parse_polls(polls(spark, body(A=1), *expected_by_response))
    )
    result = failures.select("body", "cause", "error_code", "error_message")
    assert_rows(
        result,
        [(response, *expected) for response, expected in expected_by_response.items()],
    )


def test_large_payload_is_fully_parsed(spark):
    prices = {f"S{index}": index + 0.5 for index in range(5000)}
    ticks = quotes.extract_valid_ticks(quotes.parse_polls(polls(spark, body(**prices))))
    assert dict(collect_rows(ticks.select("symbol", "price"))) == prices


def test_field_profile_handles_deeply_nested_json(spark):
    depth = 14
    payload = '{"data":{"1":' + '{"k":' * depth + "1" + "}" * depth + "}}"
    expected = [
        (".".join("k" * n), "object" if n < depth else "number")
        for n in range(1, depth + 1)
    ]
    assert_rows(
        poll_quality.field_profile(polls(spark, payload)).select("path", "json_type"),
        expected,
    )
