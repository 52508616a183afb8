"""Streaming jobs for the quote pipeline: polling, ingestion and the end-to-end cycle."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import POLL_INTERVAL_S
from wickline.plans.cycle import run_cycle
from wickline.plans.ingest import ingest_polls
from wickline.schemas import BASE_SYMBOL
from wickline.sources.quote_service import QuoteFetcher, poll_once
from wickline.sources.warehouse import Warehouse
from wickline.streaming.runner import Run


def start_polling(
    watchlist: DataFrame,
    fetcher: QuoteFetcher,
    landing_path: str,
    checkpoint_path: str,
    interval_s: int = POLL_INTERVAL_S,
) -> StreamingQuery:
    """Poll once per interval. Intervals missed during downtime are not backfilled, because the
    service only provides current prices."""
    rate_reader = watchlist.sparkSession.readStream.format("rate-micro-batch").option(
        "rowsPerBatch", 1
    )
    return Run(checkpoint_path, interval_s).each_batch(
        rate_reader.load(),
        lambda batch, tag: poll_once(watchlist, fetcher, landing_path),
    )


def start_ingest(polls: DataFrame, warehouse: Warehouse, run: Run) -> StreamingQuery:
    """Append the ticks from each incoming poll exactly once.

    Duplicates can arrive arbitrarily late, beyond any watermark, so polls are deduplicated
    against the persisted journal rather than streaming state.
    """
    return run.each_batch(
        polls, lambda batch, tag: ingest_polls(batch, warehouse, once=True, tag=tag)
    )


def start_cycle(
    polls: DataFrame, warehouse: Warehouse, run: Run, symbol: str = BASE_SYMBOL
) -> StreamingQuery:
    """For each batch of polls, ingest ticks, update the six bar tables, then record row counts."""
    return run.each_batch(
        polls,
        lambda batch, tag: run_cycle(batch, warehouse, symbol, once=True, tag=tag),
    )
