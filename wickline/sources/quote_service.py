"""Poll the quote service for watchlist assets and write raw responses to a landing directory."""

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from http.client import HTTPException
from math import ceil
from urllib import request
from urllib.error import HTTPError
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    collect_set,
    lit,
    pmod,
    sort_array,
    timestamp_micros,
    xxhash64,
)

from wickline.session import register_module_by_value

register_module_by_value(__name__)

# Takes comma-separated asset IDs and returns the response body, or None if there was no response.
QuoteFetcher = Callable[[str], str | None]

IDS_PER_REQUEST = 100


@dataclass(frozen=True)
class HttpQuoteService:
    """A ``QuoteFetcher`` that sends ``GET <url>?id=<ids>``. ``headers`` usually hold an API key."""

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_s: float = 30.0

    def __call__(self, ids: str) -> str | None:
        request_url = (
            f"{self.url}{'&' if '?' in self.url else '?'}{urlencode({'id': ids})}"
        )
        http_request = request.Request(
            request_url, headers={"Accept": "application/json"}
        )
        for name, value in self.headers.items():
            http_request.add_unredirected_header(name, value)
        try:
            with request.urlopen(http_request, timeout=self.timeout_s) as response:
                return response.read().decode("utf-8", "replace")
        except HTTPError as http_error:
            return http_error.read().decode("utf-8", "replace")
        except (OSError, HTTPException) as error:
            logging.getLogger(__name__).warning(
                "The quote service did not answer: %s", error
            )
            return None


def poll_once(
    watchlist: DataFrame,
    fetch: QuoteFetcher,
    landing_dir: str,
    ids_per_request: int = IDS_PER_REQUEST,
    clock: Callable[[], float] = time.time,
) -> None:
    """Fetch current watchlist quotes on the executors and append the responses to ``landing_dir``.

    Error responses and unanswered requests are also recorded so that ingestion can report them.
    Large watchlists are split into requests of about ``ids_per_request`` IDs.
    """
    num_requests = max(1, ceil(watchlist.count() / ids_per_request))
    ids = array_join(sort_array(collect_set("asset_id")), ",")
    responses = (
        watchlist.groupBy(pmod(xxhash64("asset_id"), lit(num_requests)))
        .agg(ids.alias("requested_ids"))
        .select("requested_ids")
        .repartition(num_requests)
        .mapInArrow(
            partial(_fetch_quote_batches, fetch, clock),
            "requested_ids string, body string, micros long",
        )
    )
    responses.select(
        xxhash64("requested_ids", "micros").alias("poll_id"),
        timestamp_micros("micros").alias("fetched_at"),
        "requested_ids",
        "body",
    ).write.mode("append").parquet(landing_dir)


def _fetch_quote_batches(
    fetch: QuoteFetcher, clock: Callable[[], float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids in batch["requested_ids"].to_pylist():
            body = pa.array([fetch(ids)], pa.string())
            micros = int(clock() * 1_000_000)
            yield pa.record_batch(
                {"requested_ids": [ids], "body": body, "micros": [micros]}
            )
