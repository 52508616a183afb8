"""Test quote service polling. The URL, API key and responses are fake; no requests are sent."""

import io
import time
from urllib import request
from urllib.error import HTTPError, URLError

import pytest

from tests.support import assert_rows, utc_time, create_df, collect_rows
from wickline.schemas import POLLS_SCHEMA
from wickline.sources.quote_service import HttpQuoteService, poll_once
from wickline.streaming.quotes import start_polling

SERVICE = HttpQuoteService("https://quotes.invalid/latest", {"X-Key": "not-a-real-key"})


def test_request_includes_ids_and_headers(monkeypatch):
    sent_requests = []

    def fake_urlopen(http_request, timeout):
        sent_requests.append(http_request)
        return io.BytesIO("{é}".encode())

    monkeypatch.setattr(request, "urlopen", fake_urlopen)
    assert SERVICE("11,27") == "{é}"
    assert sent_requests[0].full_url == "https://quotes.invalid/latest?id=11%2C27"
    assert sent_requests[0].get_header("X-key") == "not-a-real-key"
    assert "not-a-real-key" not in repr(SERVICE)


@pytest.mark.parametrize(
    ("failure", "landed"),
    [
        (HTTPError(SERVICE.url, 429, "", None, io.BytesIO(b"too often")), "too often"),
        (URLError("unreachable"), None),
        (TimeoutError(), None),
    ],
)
def test_failed_request_returns_error_body_or_none(monkeypatch, failure, landed):
    def failing_urlopen(http_request, timeout):
        raise failure

    monkeypatch.setattr(request, "urlopen", failing_urlopen)
    assert SERVICE("11") == landed


def test_long_watchlist_is_deduplicated_and_split_across_requests(spark, tmp_path):
    ids = [str(number) for number in range(30)]
    watchlist = create_df(
        spark, "watchlist", [(asset_id, None) for asset_id in ids + ids[:3]]
    )
    poll_once(
        watchlist,
        lambda requested_ids: f"for {requested_ids}",
        str(tmp_path),
        10,
        clock=lambda: 1.5,
    )
    polls = collect_rows(spark.read.schema(POLLS_SCHEMA).parquet(str(tmp_path)))
    assert len({poll_id for poll_id, *_ in polls}) == len(polls) > 1
    assert sorted(
        i for _, _, requested_ids, _ in polls for i in requested_ids.split(",")
    ) == sorted(ids)
    assert all(
        row[1:] == (utc_time("1970-01-01", 1.5), row[2], f"for {row[2]}")
        for row in polls
    )


def test_missing_response_is_recorded_and_empty_watchlist_sends_no_request(
    spark, tmp_path
):
    poll_once(
        create_df(spark, "watchlist", [("11", "A")]),
        lambda requested_ids: None,
        str(tmp_path),
    )
    poll_once(
        create_df(spark, "watchlist", []),
        lambda requested_ids: "unasked",
        str(tmp_path),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("requested_ids", "body"),
        [("11", None)],
    )


def test_polling_repeats_on_its_interval(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    watchlist = create_df(spark, "watchlist", [("11", "A")])
    query = start_polling(
        watchlist,
        lambda requested_ids: "{}",
        str(landing_dir),
        str(tmp_path / "saved"),
        1,
    )
    try:
        deadline = time.monotonic() + 60
        while (
            len(query.recentProgress) < 2
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    finally:
        query.stop()
    assert (
        spark.read.parquet(str(landing_dir)).select("poll_id").distinct().count() >= 2
    )
