"""Test batch job outputs, idempotency and failure recovery. All input data is synthetic."""

from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, rand, timestamp_millis, timestamp_seconds, when

from tests.support import (
    INF,
    NAN,
    Stopped,
    assert_rows,
    assert_results_equal,
    utc_time,
    body,
    copy_without,
    create_df,
    collect_rows,
    count_rows_read,
    fail_on_write,
)
from wickline.operators import joins
from wickline.operators.bars import live_bars, ohlc
from wickline.operators.indicators import daily_figures
from wickline.operators.ticks import (
    filter_keyed_ticks,
    filter_by_symbol,
    filter_usable_ticks,
)
from wickline.plans import bar_tables, hourly, ingest, inserts, monitor, upkeep
from wickline.plans.cycle import run_cycle
from wickline.schemas import BAR_COLUMNS, COUNTED_BAR_COLUMNS, TICK_COLUMNS
from wickline.sources import tables
from wickline.sources.datasets import dataset_path, read_dataset
from wickline.sources.warehouse import Warehouse, partition_by_day

POLLS = [
    (1, utc_time("00:00:00.5"), None, body(BTC=10, ETH=1)),
    (1, utc_time("00:00:00.5"), None, body(BTC=10, ETH=1)),
    (2, utc_time("00:10"), None, body(BTC=11, ETH="n/a")),
    (3, utc_time("00:20"), None, "<html>"),
    (4, utc_time("00:30"), None, body(BTC=12)),
]
VALID_TICKS = [
    ("BTC", 10.0, utc_time("00:00")),
    ("ETH", 1.0, utc_time("00:00")),
    ("BTC", 12.0, utc_time("00:30")),
]


@pytest.fixture
def polls(spark):
    return create_df(spark, "quote_polls", POLLS)


@pytest.fixture
def rough(spark, datasets):
    return lambda name: read_dataset(spark, datasets["rough"], name)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root)


def get_metric_fields(warehouse, measurement):
    points = (
        warehouse.points.read()
        .filter(col("measurement") == measurement)
        .orderBy("time")
    )
    return [dict(fields) for (fields,) in collect_rows(points.select("fields"))]


def assert_bars_are_current(warehouse, symbol="BTC"):
    ticks = filter_by_symbol(warehouse.ticks.read(), symbol)
    for width_s, table in warehouse.bars.items():
        assert_results_equal(table.read(), ohlc(ticks, width_s).select(*BAR_COLUMNS))


def test_cycle_writes_ticks_bars_failed_polls_and_metrics(polls, warehouse):
    assert collect_rows(run_cycle(polls, warehouse)) == [(5, 5, 2, 2, 2, 1, 1, 1)]
    reopened = reopen_warehouse(warehouse)
    assert_rows(reopened.ticks.read(), VALID_TICKS + VALID_TICKS[:2])
    assert_bars_are_current(reopened)
    failures = reopened.failed_polls.read().select("poll_id", "outcome")
    assert_rows(failures, [(2, "spoiled"), (3, "no data")])
    assert get_metric_fields(reopened, "crypto_rows") == [
        {"rows": 2},
        {"rows": 2},
        {"rows": 1},
    ]
    assert get_metric_fields(reopened, "rates_monitor") == [
        {
            "ticks": 5,
            "ohlc5m": 2,
            "ohlc15m": 2,
            "ohlc30m": 2,
            "ohlc1h": 1,
            "ohlc4h": 1,
            "ohlc1d": 1,
        }
    ]
    assert all(
        tags == [("host", "wickline")]
        for _, tags, *_ in collect_rows(reopened.points.read())
    )


def test_later_cycles_handle_late_polls_and_symbol_changes(spark, polls, warehouse):
    run_cycle(polls, warehouse, once=True)
    all_polls = create_df(
        spark,
        "quote_polls",
        [*POLLS, (5, utc_time("00:00", -5), None, body(BTC=9, ETH=2))],
    )
    assert (
        run_cycle(all_polls, reopen_warehouse(warehouse), "ETH", once=True).first()[
            "appended"
        ]
        == 2
    )
    assert_bars_are_current(reopen_warehouse(warehouse), "ETH")
    assert (
        run_cycle(all_polls, reopen_warehouse(warehouse), once=True).first()["appended"]
        == 0
    )
    assert_bars_are_current(reopen_warehouse(warehouse))


@pytest.mark.parametrize(
    "table",
    ["poll_journal", "ticks", "failed_polls", "metric_points", "live_bars", "ohlc1h"],
)
def test_next_cycle_recovers_from_write_failure(spark, polls, warehouse, table):
    with fail_on_write(table), pytest.raises(Stopped):
        run_cycle(polls, warehouse, once=True)
    all_polls = create_df(
        spark, "quote_polls", [*POLLS, (5, utc_time("01:00"), None, body(BTC=13))]
    )
    restarted = reopen_warehouse(warehouse)
    run_cycle(all_polls, restarted, once=True)
    assert_rows(
        restarted.ticks.read(), [*VALID_TICKS, ("BTC", 13.0, utc_time("01:00"))]
    )
    assert_bars_are_current(restarted)
    assert restarted.failed_polls.read().count() == 2
    assert len(get_metric_fields(restarted, "crypto_rows")) == 3
    assert len(get_metric_fields(restarted, "rates_monitor")) == 1


def test_cycle_resumes_after_compaction_and_removal_of_superseded_directories(
    spark, polls, warehouse, tmp_path
):
    run_cycle(polls.filter("poll_id < 3"), warehouse, once=True)
    run_cycle(polls, warehouse, once=True)
    superseded = set()
    for table in warehouse.all_tables().values():
        table.compact()
        superseded.update(table.superseded())
    warehouse_copy = Warehouse(
        spark, copy_without(warehouse.root, tmp_path / "moved", superseded)
    )
    assert (
        superseded
        and run_cycle(polls, warehouse_copy, once=True).first()["appended"] == 0
    )
    assert_rows(warehouse_copy.ticks.read(), VALID_TICKS)
    assert len(get_metric_fields(warehouse_copy, "crypto_rows")) == 2


@pytest.mark.parametrize("is_stopped_once", [False, True])
def test_ingest_inserts_by_column_position_and_reports_rejected_ticks(
    spark, tmp_path, is_stopped_once
):
    warehouse = Warehouse(spark, str(tmp_path))
    narrow_schema = "symbol string, cost decimal(4,1), created_at timestamp"
    warehouse.ticks.replace(spark.createDataFrame([("OLD", None, None)], narrow_schema))
    polls = create_df(
        spark, "quote_polls", [(1, utc_time("00:00"), None, body(A=1.5, B=1e9))]
    )
    if is_stopped_once:
        with fail_on_write("refused_ticks"), pytest.raises(Stopped):
            ingest.ingest_polls(polls, warehouse)
    restarted = reopen_warehouse(warehouse)
    ingest.ingest_polls(polls, restarted, once=is_stopped_once)
    stored = restarted.ticks.read().select("symbol", col("cost").cast("double"))
    assert_rows(stored, [("OLD", None), ("A", 1.5)])
    assert_rows(
        restarted.refused_ticks.read(), [("B", 1e9, utc_time("00:00"), "bad cost")]
    )
    assert get_metric_fields(restarted, "crypto_rows") == [{"rows": 2}]


def test_record_level_ingest_writes_ticks_and_quarantines_rejects(polls, warehouse):
    ingest.ingest_records(polls, warehouse)
    assert_rows(
        warehouse.ticks.read(), [*VALID_TICKS, ("BTC", 11.0, utc_time("00:10"))]
    )
    rejects = warehouse.table("quote_quarantine").read()
    assert_rows(rejects.select("poll_id", "reason"), [(2, "bad price"), (3, "no data")])


def test_quarantine_preserves_raw_payload(spark, warehouse):
    payloads = ['{"data": {"1": {"z": 1.50, "a": 1, "a": 1e999}}}', "<html>", None]
    polls = [
        (poll_id, utc_time("00:00"), None, payload)
        for poll_id, payload in enumerate(payloads)
    ]
    ingest.ingest_records(create_df(spark, "quote_polls", polls * 2), warehouse)
    assert_rows(
        warehouse.table("quote_quarantine").read().select("raw"), list(zip(payloads))
    )


def test_only_watchlist_assets_are_appended(spark, polls, warehouse):
    ingest.ingest_watchlist_records(
        polls, create_df(spark, "watchlist", [("ETH", None)] * 2), warehouse
    )
    assert_rows(warehouse.ticks.read(), [VALID_TICKS[1]])


def test_text_rows_are_inserted_or_rejected_with_raw_cells(spark, warehouse):
    cells = [["A", "1", "59.999999999999999999"], ["B", "x", "0"], ["C"]]
    pending_df = create_df(
        spark, "pending_rows", [(1, index, row) for index, row in enumerate(cells)]
    )
    rejects = warehouse.table("refused")
    inserts.insert_text_rows(pending_df, warehouse.ticks, rejects)
    assert_rows(warehouse.ticks.read(), [("A", 1.0, utc_time("1970-01-01", 59))])
    assert_rows(
        rejects.read(), [(1, 1, cells[1], "bad price"), (1, 2, cells[2], "cell count")]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
def test_new_ticks_are_inserted_once(spark, warehouse, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    existing = [("A", NAN, utc_time("00:00")), (None, None, None), (None, None, None)]
    warehouse.ticks.append(create_df(spark, "ticks", existing))
    new = ("A", 1.0, utc_time("00:00"))
    deliveries = create_df(
        spark,
        "tick_batches",
        [(7, utc_time("01:00"), *t) for t in [*existing, new, new]],
    )
    assert_rows(inserts.insert_new_ticks(deliveries, warehouse.ticks), [(*new, 7)])
    assert_rows(inserts.insert_new_ticks(deliveries, warehouse.ticks), [])
    assert_rows(warehouse.ticks.read(), [*existing, new])


def test_out_of_order_and_replayed_upserts_match_full_rebuild(rough, warehouse):
    deliveries = filter_keyed_ticks(rough("tick_batches"))
    for remainder in (2, 0, 0, 1):
        table = bar_tables.live_bar_table(reopen_warehouse(warehouse), "bars")
        table.upsert(
            live_bars(deliveries.filter(col("batch_id") % 3 == remainder), 300)
        )
    assert_results_equal(table.read(), live_bars(deliveries, 300))


def test_upsert_resumes_after_last_completed_step(rough, warehouse):
    history = rough("ticks")
    deliveries = rough("tick_batches")
    table = bar_tables.live_bar_table(warehouse, "bars")
    journal = warehouse.delivery_journal("bars")
    early_deliveries = deliveries.filter(col("received_at") < utc_time("2024-03-04"))
    bar_tables.upsert_deliveries(table, journal, history, early_deliveries, 300)
    with fail_on_write("bars"), pytest.raises(Stopped):
        bar_tables.upsert_deliveries(table, journal, history, deliveries, 300, steps=5)
    for _ in range(2):
        table = bar_tables.live_bar_table(reopen_warehouse(warehouse), "bars")
        bar_tables.upsert_deliveries(table, journal, history, deliveries, 300, steps=2)
    assert (table.parts.version, journal.version) == (4, 3)
    all_ticks = history.unionByName(deliveries.select(*TICK_COLUMNS))
    assert_results_equal(table.read(), live_bars(filter_keyed_ticks(all_ticks), 300))


def test_backfill_overwrites_only_partitions_in_date_range(spark, warehouse):
    def make_ticks(price, *times):
        return create_df(
            spark, "ticks", [("A", price, utc_time(time)) for time in times]
        )

    table = warehouse.table("bars", partitioning=partition_by_day("timestamp"))
    table.replace(
        live_bars(
            make_ticks(1.0, "23:52:29", "23:52:30", "2024-01-03", "2024-01-04"), 1800
        )
    )
    untouched_files = set(table.read(["2024-01-01", "2024-01-04"]).inputFiles())
    corrected = make_ticks(2.0, "23:52:29", "23:52:30", "2024-01-03 23:52:30")
    for _ in range(2):
        bar_tables.backfill_days(
            table, corrected, 1800, date(2024, 1, 2), date(2024, 1, 4)
        )
        expected = [
            (utc_time("23:30"), 1.0),
            (utc_time("2024-01-02"), 2.0),
            (utc_time("2024-01-04"), 1.0),
        ]
        assert_rows(table.read().select("timestamp", "close"), expected)
    assert untouched_files < set(table.read().inputFiles())


def test_merge_fresh_bars_is_idempotent(rough, datasets, warehouse):
    table = warehouse.table(
        "bars", history=dataset_path(datasets["rough"], "archive_bars")
    )
    bar_tables.merge_fresh_bars(table, rough("ticks"))
    first_result = table.read()
    bar_tables.merge_fresh_bars(table, rough("ticks"))
    assert_results_equal(table.read(), first_result)


def test_rebuild_bar_tables_is_idempotent(rough, warehouse):
    warehouse.ticks.append(rough("ticks"))
    for _ in range(2):
        bar_tables.rebuild_bar_tables(reopen_warehouse(warehouse), "BTC")
        assert_bars_are_current(reopen_warehouse(warehouse))


def test_repeated_compaction_preserves_all_ticks(spark, rough, datasets, tmp_path):
    ticks = Warehouse(
        spark, str(tmp_path), dataset_path(datasets["rough"], "ticks")
    ).ticks
    ticks.compact()
    ticks.compact()
    assert_results_equal(ticks.read(), rough("ticks"))


@pytest.mark.parametrize("table", ["archive_bars", "ticks"])
def test_expiry_recovers_from_failure_without_data_loss_or_duplicates(
    spark, warehouse, table
):
    expired = [("A", 1.0, utc_time("23:52:29")), ("A", 3.0, utc_time("23:52:00"))]
    retained = [
        ("A", 2.0, utc_time("23:52:30")),
        (None, 1.0, utc_time("00:00")),
        ("A", 1.0, None),
    ]
    warehouse.ticks.append(create_df(spark, "ticks", expired + retained))
    archive = warehouse.archive
    with fail_on_write(table), pytest.raises(Stopped):
        upkeep.expire_ticks(warehouse, date(2024, 1, 2))
    assert_rows(warehouse.ticks.read(), expired + retained)
    assert_rows(archive.read(), [])
    warehouse.ticks.append(
        create_df(spark, "ticks", [("A", 9.0, utc_time("23:52:10"))])
    )
    for _ in range(2):
        upkeep.expire_ticks(warehouse, date(2024, 1, 2))
        assert_rows(warehouse.ticks.read(), retained)
        stored = reopen_warehouse(warehouse).archive.read().select(*COUNTED_BAR_COLUMNS)
        assert_rows(stored, [(utc_time("23:55"), "A", 3.0, 9.0, 1.0, 1.0, 3)])


@pytest.mark.parametrize(
    ("build", "symbol"),
    [
        (bar_tables.rebuild_bar_tables, None),
        (bar_tables.rebuild_bar_tables, "BTC"),
        (bar_tables.refresh_bar_tables, "BTC"),
    ],
)
def test_bars_built_after_expiry_include_all_ticks(rough, warehouse, build, symbol):
    history = rough("ticks")
    late_ticks = rough("tick_batches").select(*TICK_COLUMNS)
    warehouse.ticks.append(history)
    upkeep.expire_ticks(warehouse, date(2024, 3, 4))
    warehouse.ticks.append(late_ticks)
    build(warehouse, symbol)
    ticks = filter_by_symbol(history.unionByName(late_ticks), symbol)
    for width_s, table in warehouse.bars_of(symbol).items():
        assert_results_equal(
            table.read(), ohlc(ticks, width_s).select(*table.schema.names)
        )


def test_bars_include_ticks_expired_between_refreshes(spark, warehouse):
    bar_tables.refresh_bar_tables(warehouse, "BTC")
    warehouse.ticks.append(create_df(spark, "ticks", VALID_TICKS))
    upkeep.expire_ticks(warehouse, date(2024, 1, 2))
    bar_tables.refresh_bar_tables(warehouse, "BTC")
    assert_rows(
        warehouse.bars[86400].read(),
        [(utc_time("00:00"), "BTC", 10.0, 12.0, 10.0, 12.0)],
    )


@pytest.mark.parametrize("is_calculated_first", [True, False])
def test_late_tick_updates_daily_figures_for_expired_day(
    spark, warehouse, is_calculated_first
):
    early = [*VALID_TICKS, ("BTC", NAN, utc_time("00:30:01"))]
    late = [("BTC", 5.0, utc_time("12:00"))]
    warehouse.ticks.append(create_df(spark, "ticks", early))
    if is_calculated_first:
        hourly.update_daily_figures(warehouse)
    upkeep.expire_ticks(warehouse, date(2024, 1, 2))
    warehouse.ticks.append(create_df(spark, "ticks", late))
    expected = daily_figures(
        filter_usable_ticks(create_df(spark, "ticks", early + late))
    )
    assert_results_equal(hourly.update_daily_figures(warehouse).read(), expected)


@pytest.mark.parametrize("is_whole_table", [True, False])
def test_cycle_recomputes_bars_after_tick_correction(
    spark, polls, warehouse, is_whole_table
):
    bad_ticks = [
        ("BTC", 999.0, utc_time("00:31")),
        ("BTC", 999.0, utc_time("2024-01-02")),
    ]
    warehouse.ticks.append(
        create_df(spark, "ticks", [*bad_ticks, ("BTC", 7.0, utc_time("2024-01-03"))])
    )
    run_cycle(polls, warehouse, once=True)
    days = ["2024-01-01", "2024-01-02"]
    if is_whole_table:
        warehouse.ticks.replace(warehouse.ticks.read().filter("price < 999"))
    else:
        warehouse.ticks.replace_partitions(
            warehouse.ticks.read(days).filter("price < 999"), days
        )
    run_cycle(polls, warehouse, once=True)
    assert_bars_are_current(warehouse)


def test_cycle_preserves_market_bars_and_rollups(spark, polls, warehouse):
    warehouse.ticks.append(create_df(spark, "ticks", VALID_TICKS))
    bar_tables.rebuild_bar_tables(warehouse, symbol=None)
    archive = create_df(
        spark, "archive_bars", [(utc_time("00:05"), "OLD", 1.0, 1.0, 1.0, 1.0)]
    )
    bar_tables.roll_up_archive(archive, warehouse)
    run_cycle(polls, warehouse)
    assert_rows(
        warehouse.market_bars[86400].read().select("symbol"), [("BTC",), ("ETH",)]
    )
    assert_rows(warehouse.rolled_up_bars[86400].read().select("symbol"), [("OLD",)])


def test_cycle_does_not_read_or_list_processed_tick_files(
    spark, polls, warehouse, monkeypatch
):
    for tick in VALID_TICKS:
        warehouse.ticks.append(create_df(spark, "ticks", [tick]))
    old_files = list(Path(warehouse.ticks.path).rglob("*.parquet"))
    run_cycle(polls, warehouse)
    # Deliberately corrupt these files so that any attempt to read them fails.
    for file in old_files:
        file.write_bytes(b"unreadable")
    list_names_spy = mock.Mock(wraps=tables.list_names)
    monkeypatch.setattr(tables, "list_names", list_names_spy)
    assert run_cycle(polls, reopen_warehouse(warehouse)).first()["ticks"] == 3 + 5 + 5
    listed_paths = {call.args[1] for call in list_names_spy.call_args_list}
    assert not listed_paths & {str(file.parents[1]) for file in old_files}


@pytest.mark.parametrize("table", ["ticks", "market_ohlc1h"])
def test_resumed_retraction_does_not_rerun_spike_detection(spark, warehouse, table):
    # A second pass would also flag 14 as a spike: without 30 and 31, the median drops from 14 to 9.
    retained = [
        ("A", price, utc_time("00:00", n)) for n, price in enumerate([8.0, 9.0, 14.0])
    ]
    retained += [(None, NAN, utc_time("00:00")), ("A", -1.0, None)]
    spikes = [("A", 30.0, utc_time("00:01"))] * 2 + [("A", 31.0, utc_time("00:30"))]
    bad_price_ticks = [
        ("B", price, utc_time("1969-12-30 12:00")) for price in (None, NAN, 0.0)
    ]
    warehouse.ticks.append(
        create_df(spark, "ticks", retained + spikes + bad_price_ticks)
    )
    bar_tables.rebuild_bar_tables(warehouse, symbol=None)
    with fail_on_write(table), pytest.raises(Stopped):
        upkeep.retract_false_ticks(warehouse, "march")
    retracted = upkeep.retract_false_ticks(reopen_warehouse(warehouse), "march")
    expected = [(*tick, "spike") for tick in spikes] + [
        (*tick, "bad price") for tick in bad_price_ticks
    ]
    assert_rows(retracted, expected)
    assert_rows(warehouse.ticks.read(), retained)
    for width_s, bars in warehouse.market_bars.items():
        rebuilt = ohlc(filter_by_symbol(warehouse.ticks.read(), None), width_s)
        assert_results_equal(bars.read(), rebuilt.select(*COUNTED_BAR_COLUMNS))


def get_shuffle_bytes(spark):
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def assert_market_bars_equal_a_rebuild(warehouse):
    for width_s, bars in warehouse.market_bars.items():
        rebuilt = bar_tables.bars_with_archive(warehouse, width_s, None)
        assert_results_equal(bars.read(), rebuilt.select(*COUNTED_BAR_COLUMNS))


def test_retraction_does_not_shuffle_unaffected_rows(spark, warehouse):
    ticks = spark.range(60_000).select(
        (col("id") % 200).cast("string").alias("symbol"),
        when(col("id") != 777, 1 + rand(0) / 10).alias("price"),
        timestamp_seconds("id").alias("created_at"),
    )
    warehouse.ticks.append(ticks)
    initial_bytes = get_shuffle_bytes(spark)
    bar_tables.rebuild_bar_tables(warehouse, symbol=None)
    bytes_after_rebuild = get_shuffle_bytes(spark)
    assert upkeep.retract_false_ticks(warehouse, "march").count() == 1
    assert (
        get_shuffle_bytes(spark) - bytes_after_rebuild
        < (bytes_after_rebuild - initial_bytes) / 5
    )
    assert_market_bars_equal_a_rebuild(warehouse)


def test_retraction_rebuilds_day_with_stale_bars(spark, warehouse):
    days = [utc_time("2024-01-01 12:00"), utc_time("2024-01-02 12:00")]
    ticks = [
        (*tick, day) for day in days for tick in [("A", 1.0), ("A", 0.0), ("B", 2.0)]
    ]
    warehouse.ticks.append(create_df(spark, "ticks", ticks))
    bar_tables.rebuild_bar_tables(warehouse, symbol=None)
    warehouse.ticks.append(create_df(spark, "ticks", [("B", 2.5, days[1])]))
    upkeep.retract_false_ticks(warehouse, "march")
    assert_market_bars_equal_a_rebuild(warehouse)


def test_retraction_scans_ticks_five_times(spark, warehouse):
    row_id = col("id")
    price = when(row_id == 7, 9.0).when(row_id != 50_000, 1 + rand(0) / 10)
    ticks = spark.range(60_000).select(
        (row_id % 20).cast("string").alias("symbol"),
        price.alias("price"),
        timestamp_millis(row_id * 200).alias("created_at"),
    )
    warehouse.ticks.append(ticks)
    bar_tables.rebuild_bar_tables(warehouse, symbol=None)
    assert (
        count_rows_read(spark, lambda: upkeep.retract_false_ticks(warehouse, "march"))
        // 60_000
        == 5
    )
    assert warehouse.ticks.count() == 60_000 - 2


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_retraction_handles_nulls_duplicates_and_pre_epoch_ticks(
    spark, settings, warehouse, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    now = utc_time("00:00")
    pre_epoch = utc_time("1969-12-31 23:00")
    retained = [
        ("", price, time) for price in (1.0, 1.0, 1.1) for time in (now, pre_epoch)
    ]
    # Spike detection requires three ticks per bar; duplicates and invalid prices do not count.
    retained += [("B", 1.0, now), ("B", 1.0, now), ("B", 9.0, now)]
    retained += [(None, price, now) for price in (1.0, 1.1, 9.0, None)]
    retained += [("B", NAN, None), (None, None, None)]
    bad_ticks = [("", 9.0, time, "spike") for time in (now, now, pre_epoch)]
    bad_prices = (None, None, NAN, INF, 0.0, -1.0)
    bad_ticks += [
        (symbol, p, now, "bad price") for symbol in ("", "B", "C") for p in bad_prices
    ]
    warehouse.ticks.append(
        create_df(spark, "ticks", retained + [tick[:3] for tick in bad_ticks])
    )
    bar_tables.rebuild_bar_tables(warehouse, symbol=None)
    assert_rows(upkeep.retract_false_ticks(warehouse, "march"), bad_ticks)
    assert_rows(warehouse.ticks.read(), retained)
    assert_market_bars_equal_a_rebuild(warehouse)


def test_resumed_retraction_preserves_ticks_appended_after_failure(spark, warehouse):
    warehouse.ticks.append(
        create_df(spark, "ticks", [("A", p, utc_time("12:00")) for p in (1.0, 0.0)])
    )
    bar_tables.rebuild_bar_tables(warehouse, symbol=None)
    with fail_on_write("ticks"), pytest.raises(Stopped):
        upkeep.retract_false_ticks(warehouse, "march")
    late_ticks = [("B", 2.0, utc_time("12:00")), ("B", 0.0, utc_time("13:00"))]
    warehouse.ticks.append(create_df(spark, "ticks", late_ticks))
    upkeep.retract_false_ticks(warehouse, "march")
    assert_rows(warehouse.ticks.read(), [("A", 1.0, utc_time("12:00")), *late_ticks])
    assert_market_bars_equal_a_rebuild(warehouse)


def test_cleaning_normalizes_valid_ticks_and_quarantines_rejects_unchanged(
    spark, warehouse
):
    now = utc_time("00:00")
    ticks = create_df(
        spark, "ticks", [(" straße ", 1.0, now), (" eth", NAN, now), (" ", 1.0, now)]
    )
    clean = warehouse.table("clean")
    quarantine = warehouse.table("quarantine")
    upkeep.quarantine_invalid_ticks(ticks, clean, quarantine)
    assert_rows(clean.read(), [("STRAßE", 1.0, now)])
    assert_rows(
        quarantine.read(),
        [(" eth", NAN, now, "bad price"), (" ", 1.0, now, "no symbol")],
    )


def test_every_bar_is_either_clean_or_quarantined(spark, warehouse):
    valid = (utc_time("00:05"), "A", 2.0, 3.0, 1.0, 2.0)
    invalid = (utc_time("00:06"), "A", 4.0, 3.0, 1.0, 2.0)
    clean = warehouse.table("clean")
    quarantine = warehouse.table("quarantine")
    upkeep.quarantine_invalid_bars(
        create_df(spark, "archive_bars", [valid, invalid]), 300, clean, quarantine
    )
    assert_rows(clean.read(), [valid])
    assert_rows(quarantine.read(), [(*invalid, ["off grid", "out of range"])])


def test_points_without_a_value_are_reported_not_stored(spark, warehouse):
    fields = {
        "kept": {"a": 1, "b": None},
        "null": None,
        "empty": {},
        "blank": {"a": None},
    }
    points = create_df(
        spark,
        "metric_points",
        [(m, None, f, utc_time("00:00")) for m, f in fields.items()],
    )
    monitor.append_points(points, warehouse)
    assert_rows(warehouse.points.read().select("measurement"), [("kept",)])
    reported = warehouse.table("empty_points").read().select("measurement")
    assert_rows(reported, [("null",), ("empty",), ("blank",)])


def test_initialize_creates_tables_once_and_records_each_run_duration(spark, warehouse):
    warehouse.ticks.append(create_df(spark, "ticks", VALID_TICKS))
    assert hourly.initialize(warehouse).filter("created").count() == 6
    assert hourly.initialize(reopen_warehouse(warehouse)).filter("created").count() == 0
    assert_bars_are_current(warehouse)
    assert [
        set(point) for point in get_metric_fields(warehouse, "cluster_run_time")
    ] == [{"elapsed_time"}] * 2


def test_hourly_loads_catch_up_without_duplicates(rough, warehouse):
    deliveries = rough("tick_batches")
    hourly.load_then_calculate(deliveries.filter("batch_id % 3 = 2"), warehouse)
    for remainder, table in enumerate(["ticks", "daily_figures"]):
        with fail_on_write(table), pytest.raises(Stopped):
            hourly.load_then_calculate(
                deliveries.filter(f"batch_id % 4 = {remainder}"), warehouse
            )
    for _ in range(2):
        daily_table = hourly.load_then_calculate(
            deliveries, reopen_warehouse(warehouse)
        )
    assert_results_equal(
        reopen_warehouse(warehouse).ticks.read(), deliveries.select(*TICK_COLUMNS)
    )
    assert_results_equal(
        daily_table.read(),
        daily_figures(filter_usable_ticks(deliveries)),
        tolerance=1e-12,
    )
