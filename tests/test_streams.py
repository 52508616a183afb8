"""Tests for streaming jobs across micro-batches, failures and restarts. All input is synthetic."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    NAN,
    Stopped,
    assert_rows,
    assert_results_equal,
    utc_time,
    body,
    create_df,
    collect_rows,
    fail_on_write,
)
from wickline import schemas
from wickline.operators.joins import union_all
from wickline.plans.ingest import ingest_polls
from wickline.session import get_shuffle_partitions
from wickline.sources.datasets import read_dataset
from wickline.sources.landing import (
    split_by_arrival_time,
    read_landing_stream,
    read_polls,
    stream_polls,
)
from wickline.streaming import quotes, upserts, watermarked
from wickline.streaming.runner import Run, await_queries


class LandingFolder:
    """A landing directory for records that share one schema."""

    def __init__(self, spark, folder, name, schema):
        self.spark = spark
        self.folder = str(folder)
        self.name = name
        self.schema = schema

    def land(self, *rows):
        create_df(self.spark, self.name, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )

    def stream(self):
        return read_landing_stream(self.spark, self.folder, self.schema, max_files=1)


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "progress"))


@pytest.fixture
def polls(spark, tmp_path):
    return LandingFolder(
        spark, tmp_path / "landing", "quote_polls", schemas.POLLS_SCHEMA
    )


@pytest.fixture
def deliveries(spark, tmp_path):
    return LandingFolder(
        spark, tmp_path / "landing", "tick_batches", schemas.TICK_BATCHES_SCHEMA
    )


def delivery(event_time, price=1.0, lag_s=0, symbol="A"):
    return 1, utc_time(event_time, lag_s), symbol, price, utc_time(event_time)


def count_state_rows(query):
    return query.lastProgress["stateOperators"][0]["numRowsTotal"]


def test_split_by_arrival_time_preserves_rows_and_order(spark, datasets):
    tick_batches = read_dataset(spark, datasets["rough"], "tick_batches")
    splits = split_by_arrival_time(tick_batches, "received_at", 5)
    assert len(splits) == 5
    assert_results_equal(union_all(splits), tick_batches)
    time_range = F.min("received_at"), F.max("received_at")
    boundaries = [
        time
        for split_df in splits
        for time in collect_rows(split_df.select(*time_range))[0]
    ]
    assert boundaries == sorted(boundaries)


@pytest.mark.parametrize("table", ["poll_journal", "ticks", "ohlc4h"])
def test_cycle_processes_each_poll_exactly_once_after_failure(
    polls, warehouse, run, table
):
    first_poll = (1, utc_time("00:00"), None, body(BTC=10))
    polls.land(first_poll, (2, utc_time("00:02"), None, None))
    await_queries(quotes.start_cycle(polls.stream(), warehouse, run))
    polls.land(first_poll, (3, utc_time("00:00", -1), None, body(BTC=9, ETH=1)))
    with fail_on_write(table), pytest.raises(StreamingQueryException):
        await_queries(quotes.start_cycle(polls.stream(), warehouse, run))
    await_queries(quotes.start_cycle(polls.stream(), warehouse, run))

    assert_rows(warehouse.ticks.read().select("price"), [(10.0,), (9.0,), (1.0,)])
    assert_rows(
        warehouse.bars[14400].read(), [(utc_time("00:00"), "BTC", 9.0, 10.0, 9.0, 10.0)]
    )
    assert_rows(warehouse.failed_polls.read().select("poll_id"), [(2,)])
    point_counts = warehouse.points.read().groupBy("measurement").count()
    assert_rows(point_counts, [("crypto_rows", 2), ("rates_monitor", 2)])


def test_raw_json_files_are_ingested_once_across_batch_and_stream(
    spark, warehouse, run, tmp_path
):
    landing_dir = tmp_path / "documents"
    landing_dir.mkdir()

    def write_file(name, text, mtime):
        (landing_dir / name).write_text(text)
        os.utime(landing_dir / name, (mtime.timestamp(), mtime.timestamp()))

    write_file("1.json", body(A=1).replace(" ", "\n"), utc_time("00:00:00.5"))
    ingest_polls(read_polls(spark, str(landing_dir), "json"), warehouse, once=True)
    write_file("2.json", body(A=2), utc_time("00:02"))
    write_file("3.json", "<html>", utc_time("00:04"))
    await_queries(
        quotes.start_ingest(
            stream_polls(spark, str(landing_dir), "json"), warehouse, run
        )
    )
    assert_rows(
        warehouse.ticks.read(),
        [("A", 1.0, utc_time("00:00")), ("A", 2.0, utc_time("00:02"))],
    )
    assert_rows(
        warehouse.failed_polls.read().select("fetched_at"), [(utc_time("00:04"),)]
    )


def test_lost_checkpoint_does_not_duplicate_or_skip_polls(polls, warehouse, run):
    polls.land((1, utc_time("00:00"), None, body(A=1)))
    await_queries(quotes.start_ingest(polls.stream(), warehouse, run.branch("lost")))
    polls.land((2, utc_time("00:02"), None, body(A=2)))
    all_polls = read_landing_stream(polls.spark, polls.folder, schemas.POLLS_SCHEMA)
    await_queries(quotes.start_ingest(all_polls, warehouse, run.branch("new")))
    assert_rows(warehouse.ticks.read().select("price"), [(1.0,), (2.0,)])


@pytest.mark.parametrize(
    "define",
    [upserts.bars, upserts.latest_prices, upserts.feed_sessions, upserts.move_alerts],
)
def test_live_tables_are_independent_of_arrival_order(
    spark, datasets, deliveries, warehouse, run, define
):
    tick_batches = read_dataset(spark, datasets["rough"], "tick_batches")
    tick_batches.repartition(4).write.parquet(deliveries.folder)
    live_table = define(warehouse)
    await_queries(live_table.start(deliveries.stream(), run))
    expected = live_table.present(
        live_table.table.merge(live_table.summarize(tick_batches))
    )
    assert_results_equal(live_table.read(), expected)
    live_table.compact()
    assert_results_equal(live_table.read(), expected)


def test_late_tick_merges_sessions_and_batch_replay_is_idempotent(spark, warehouse):
    live_table = upserts.feed_sessions(warehouse)
    live_table.absorb(
        create_df(spark, "tick_batches", [delivery("00:00"), delivery("00:20")]),
        "first",
    )
    assert live_table.read().count() == 2
    for _ in range(2):
        live_table.absorb(
            create_df(spark, "tick_batches", [delivery("00:10", lag_s=86400)]), "second"
        )
    assert_rows(live_table.read(), [("A", utc_time("00:00"), utc_time("00:20"), 3)])


def test_bar_is_emitted_when_final_and_evicted_from_state(deliveries, warehouse, run):
    bars = warehouse.table("bars", schemas.BARS_SCHEMA)
    quarantine = warehouse.table("aside")

    def process_batch(*rows):
        deliveries.land(*rows)
        query = watermarked.start_closed_bars(
            deliveries.stream(), bars, quarantine, run
        )
        await_queries(query)
        return query

    process_batch(delivery("00:00", 1.0), delivery("00:12:29", symbol="B"))
    assert_rows(bars.read(), [])
    query = process_batch(
        delivery("00:02:29", 2.0, lag_s=600),
        delivery("00:02:29", 9.0, lag_s=601),
        delivery("00:12:30", symbol="B"),
        delivery("09:00", lag_s=-31000),
    )
    assert_rows(bars.read(), [(utc_time("00:05"), "A", 1.0, 2.0, 1.0, 2.0)])
    assert_rows(quarantine.read().select("reason"), [("late",), ("early",)])
    assert count_state_rows(query) == 2


def test_dedupe_drops_duplicates_and_evicts_state_after_one_hour(
    deliveries, warehouse, run
):
    quarantine = warehouse.table("aside")
    batches = [
        [delivery("00:00", NAN), delivery("00:00", None), delivery("01:00")],
        [delivery("00:00", price, lag_s=3600) for price in (-NAN, None, 5.0)],
        [delivery("00:00", 5.0, lag_s=3601), delivery("05:00")],
    ]
    for batch in batches:
        deliveries.land(*batch)
        query = watermarked.start_dedupe(
            deliveries.stream(), warehouse.ticks, quarantine, run
        )
        await_queries(query)
    assert_rows(
        warehouse.ticks.read().select("price"),
        [(NAN,), (None,), (5.0,), (1.0,), (1.0,)],
    )
    assert_rows(quarantine.read().select("reason"), [("late",)])
    assert count_state_rows(query) == 1


@pytest.mark.parametrize(
    ("start", "last_dropped"),
    [
        (watermarked.start_dedupe, "03:59:59"),
        (watermarked.start_closed_bars, "04:47:29"),
    ],
)
def test_out_of_order_file_is_processed_or_quarantined(
    deliveries, warehouse, run, start, last_dropped
):
    sink = warehouse.table("result")
    quarantine = warehouse.table("aside")
    on_time_row = (
        1,
        utc_time(last_dropped, 1),
        "just in time",
        1.0,
        utc_time(last_dropped, 1),
    )
    deliveries.land(delivery("05:00"))
    # Spark applies the watermark one micro-batch late, so the next file is still accepted.
    files = [
        [delivery("00:00", symbol="tolerated")],
        [delivery(last_dropped, symbol="behind"), on_time_row, delivery("09:00")],
    ]
    for rows in files:
        deliveries.land(*rows)
        await_queries(start(deliveries.stream(), sink, quarantine, run))
    accepted = sink.read().filter("symbol != 'A'").select("symbol")
    assert_rows(accepted, [("tolerated",), ("just in time",)])
    assert_rows(
        quarantine.read().select("symbol", "reason"), [("behind", "out of order")]
    )


@pytest.mark.parametrize(
    ("start", "stored_rows"),
    [(watermarked.start_dedupe, 3), (watermarked.start_closed_bars, 2)],
)
def test_failure_between_sink_write_and_checkpoint_commit_creates_no_duplicates(
    deliveries, warehouse, run, monkeypatch, start, stored_rows
):
    sink = warehouse.table("result")
    quarantine = warehouse.table("aside")
    original_append = sink.append

    def append_then_fail(*args):
        original_append(*args)
        raise Stopped

    deliveries.land(delivery("00:00"), delivery("00:20"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(sink, "append", append_then_fail)
        await_queries(start(deliveries.stream(), sink, quarantine, run))
    deliveries.land(delivery("00:20"), delivery("00:40"))
    await_queries(start(deliveries.stream(), sink, quarantine, run))
    assert sink.read().count() == sink.read().distinct().count() == stored_rows


def test_state_partitions_are_configured_per_job_not_per_session(
    spark, deliveries, warehouse, run
):
    session_partitions = get_shuffle_partitions(spark)
    deliveries.land(delivery("00:00"))
    custom_run = Run(run.checkpoint, state_partitions=3)
    quarantine = warehouse.table("aside")
    query = watermarked.start_dedupe(
        deliveries.stream(), warehouse.ticks, quarantine, custom_run
    )
    await_queries(query)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 3
    assert get_shuffle_partitions(spark) == session_partitions
