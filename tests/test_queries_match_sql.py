"""Test that each catalog query matches its reference SQL, if it has any, on every test dataset."""

from importlib import import_module

import pytest

from tests.support import assert_results_equal, utc_time, run_sql, write_dataset
from wickline.queries.catalog import all_queries


def get_reference_sql(query):
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.mark.parametrize("dataset", ["typical", "rough", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, datasets, name, dataset):
    query = QUERIES_WITH_SQL[name]
    data_dir = datasets[dataset]
    assert_results_equal(
        query(spark, data_dir),
        run_sql(data_dir, get_reference_sql(query)),
        tolerance=1e-9,
    )


@pytest.mark.parametrize(
    "name",
    [
        "backfill_bar_range",
        "dedupe_ticks",
        "expire_old_ticks",
        "hourly_load_then_calculate",
        "merge_archive_bars",
        "metric_rollup_hourly",
        "ohlc_5m",
        "ohlc_all_widths",
        "partition_ticks_by_day",
        "poll_failure_reasons",
        "publish_tables",
        "refresh_bars_incremental",
        "retract_false_ticks",
        "rollup_archive_bars",
        "run_cycle_resume",
        "symbol_history",
        "validate_archive_bars",
    ],
)
def test_rerun_in_same_warehouse_is_idempotent(spark, datasets, tmp_path, name):
    query = QUERIES_WITH_SQL[name]
    data_dir = datasets["rough"]
    query(spark, data_dir, root=str(tmp_path))
    rerun_df = query(spark, data_dir, root=str(tmp_path))
    assert_results_equal(
        rerun_df, run_sql(data_dir, get_reference_sql(query)), tolerance=1e-9
    )


@pytest.mark.parametrize(
    "name",
    ["hourly_load_then_calculate", "refresh_bars_incremental", "stream_feed_sessions"],
)
def test_incremental_run_processes_deliveries_regardless_of_received_time(
    spark, tmp_path, name
):
    def make_delivery(batch_id, symbol, received_at):
        return batch_id, utc_time(received_at), symbol, 1.0, utc_time("08:00")

    initial = [make_delivery(1, "A", "10:05"), make_delivery(0, "Z", "2023-12-01")]
    earlier = make_delivery(2, "B", "09:00")
    same_time = make_delivery(1, "C", "10:05")
    additional = [
        initial[0],
        earlier,
        same_time,
        make_delivery(3, "D", "10:40"),
        make_delivery(4, "E", "2024-01-02"),
    ]
    query = QUERIES_WITH_SQL[name]
    root = str(tmp_path / "warehouse")
    for deliveries in (initial, initial + additional):
        data_dir = write_dataset(tmp_path / "data", tick_batches=deliveries)
        assert_results_equal(
            query(spark, data_dir, root=root),
            run_sql(data_dir, get_reference_sql(query)),
        )
