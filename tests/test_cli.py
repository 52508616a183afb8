"""End-to-end CLI tests, from a synthetic landing directory to warehouse tables."""

from pathlib import Path

import pytest

from tests.support import assert_rows, utc_time, body, create_df, write_dataset
from wickline.cli import APPENDED_TABLES, LIVE_TABLES, main
from wickline.queries.catalog import all_queries, get_description
from wickline.sources.datasets import dataset_path
from wickline.sources.warehouse import Warehouse


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(all_queries())


def test_catalog_documents_every_query():
    catalog = (Path(__file__).parents[1] / "QUERIES.md").read_text()
    for name, query in all_queries().items():
        assert f"**`{name}`**: {get_description(query)}" in catalog


def test_query_writes_result_to_parquet(spark, tmp_path):
    data_dir = write_dataset(tmp_path / "data", ticks=[("BTC", 2.0, utc_time("00:00"))])
    main(["query", "ohlc_1d", "--data", data_dir, "--out", str(tmp_path / "out")])
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")),
        [(utc_time("00:00"), "BTC", *[2.0] * 4)],
    )


def test_query_accepts_parameters_and_persists_tables(spark, tmp_path):
    ticks = [("A", 1.0, utc_time("2024-01-01")), ("A", 2.0, utc_time("2024-01-02"))]
    data_dir = write_dataset(tmp_path / "data", ticks=ticks)
    root = str(tmp_path / "warehouse")
    options = ["--data", data_dir, "--before", "2024-01-02", "--root", root]
    main(["query", "expire_old_ticks", *options])
    assert_rows(Warehouse(spark, root).ticks.read(), ticks[1:])


@pytest.mark.parametrize("job", [*LIVE_TABLES, *APPENDED_TABLES])
def test_follow_command_writes_queryable_table(spark, tmp_path, job):
    landing_dir, root, output_dir = (
        str(tmp_path / name) for name in ("landing", "warehouse", "out")
    )
    deliveries = [
        (1, utc_time("00:00"), "A", 1.0, utc_time("00:00")),
        (2, utc_time("00:20"), "A", 2.0, utc_time("00:20")),
    ]
    create_df(spark, "tick_batches", deliveries).write.parquet(landing_dir)
    main(
        [
            "follow",
            job,
            "--warehouse",
            root,
            "--landing",
            landing_dir,
            "--checkpoint",
            str(tmp_path),
        ]
    )
    main(
        [
            "sql",
            f"SELECT DISTINCT symbol FROM {job}",
            "--warehouse",
            root,
            "--out",
            output_dir,
        ]
    )
    assert_rows(spark.read.parquet(output_dir), [("A",)])


def test_jobs_share_one_warehouse(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path / "data",
        ticks=[("BTC", 1.0, utc_time("2024-01-01"))],
        quote_polls=[(1, utc_time("2024-01-02"), None, body(BTC=2))],
        tick_batches=[(1, utc_time("2024-01-03"), "BTC", 3.0, utc_time("2024-01-03"))],
    )
    landing_dir = str(tmp_path / "landing")
    root = str(tmp_path / "warehouse")
    spark.read.parquet(dataset_path(data_dir, "quote_polls")).write.parquet(landing_dir)

    def run_cli(*args):
        main([*args, "--warehouse", root, "--history", dataset_path(data_dir, "ticks")])

    run_cli("init")
    run_cli("cycle", "--landing", landing_dir)
    run_cli("load", "--deliveries", dataset_path(data_dir, "tick_batches"))
    run_cli("expire", "--before", "2024-01-02")
    run_cli("compact")
    run_cli(
        "stream", "--landing", landing_dir, "--checkpoint", str(tmp_path / "progress")
    )
    run_cli("sql", "SELECT close FROM archive_bars", "--out", str(tmp_path / "answer"))
    run_cli("export", "--out", str(tmp_path / "lines"))
    assert_rows(spark.read.parquet(str(tmp_path / "answer")), [(1.0,)])
    warehouse = Warehouse(spark, root)
    assert (
        spark.read.text(str(tmp_path / "lines")).count()
        == warehouse.points.read().count()
    )
    assert_rows(warehouse.ticks.read().select("price"), [(2.0,), (3.0,)])
    assert_rows(warehouse.bars[86400].read().select("close"), [(1.0,), (2.0,), (3.0,)])
