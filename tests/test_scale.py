"""Performance tests for large and skewed data: query plans and row distribution."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    lpad,
    timestamp_micros,
    timestamp_seconds,
    when,
)

from tests.support import utc_time, count_rows_read, write_dataset
from wickline.operators import bars, joins, market, quotes
from wickline.operators.slices import balanced_slice_number, compute_slice_boundaries
from wickline.operators.ticks import filter_by_symbol
from wickline.queries.catalog import all_queries
from wickline.sources.datasets import read_dataset


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    """Return the physical plan's operator names, from the scans upward."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_bars_push_down_filter_and_preaggregate_before_single_shuffle(spark, datasets):
    result = bars.ohlc(
        filter_by_symbol(read_dataset(spark, datasets["typical"], "ticks"), "BTC"), 300
    )
    assert "EqualTo(symbol,BTC)" in get_query_plan(result)
    operators = get_plan_operators(result)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_polls_are_parsed_once_and_validated_without_shuffle(spark, datasets):
    polls = read_dataset(spark, datasets["typical"], "quote_polls")
    plan = get_query_plan(quotes.extract_valid_ticks(quotes.parse_polls(polls)))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "requested_ids" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "bar_counts_by_symbol",
        "beta_to_btc",
        "latest_bars",
        "lost_rows_by_cycle",
        "max_drawdown",
        "moving_bands",
        "prices_in_btc",
        "row_count_alerts",
        "tick_gaps",
        "top_movers_daily",
        "watchlist_correlations",
    ],
)
def test_plan_has_no_single_partition_cross_join_or_python_udf(spark, datasets, name):
    plan = get_query_plan(all_queries()[name](spark, datasets["typical"]))
    assert not re.search("SinglePartition|Cartesian|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize("name", ["latest_bars", "top_movers_daily"])
def test_top_n_queries_apply_group_limit_before_shuffle(spark, datasets, name):
    operators = get_plan_operators(all_queries()[name](spark, datasets["typical"]))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


@pytest.mark.parametrize(
    ("name", "scans"), [("prices_in_btc", 3), ("frozen_price_runs", 2)]
)
def test_order_dependent_queries_limit_tick_scans(spark, tmp_path, name, scans):
    ticks = [
        (["BTC", "ETH", "SOL"][n % 3], 1.0 + n % 7, utc_time("00:00", n))
        for n in range(20_000)
    ]
    data_dir = write_dataset(tmp_path, ticks=ticks)
    rows_read = count_rows_read(
        spark, lambda: all_queries()[name](spark, data_dir).collect()
    )
    assert rows_read / len(ticks) == pytest.approx(scans, abs=0.1)


@pytest.mark.parametrize("burst_micros", [1, 10**6], ids=["one instant", "one second"])
def test_slices_stay_balanced_with_skewed_timestamps(spark, burst_micros):
    row_id = col("id")
    time = when(row_id % 3 == 0, 10**12 + row_id % burst_micros).otherwise(
        row_id * 10**8
    )
    df = spark.range(60_000).withColumn("time", time)
    slices = df.groupBy(
        balanced_slice_number(df, col("time"), row_id).alias("slice")
    ).agg(
        count("*").alias("rows"),
        F.min("time").alias("first"),
        F.max("time").alias("last"),
    )
    slice_stats = slices.orderBy("slice").collect()
    assert max(row["rows"] for row in slice_stats) < 60_000 / 8
    boundaries = [time for row in slice_stats for time in (row["first"], row["last"])]
    assert boundaries == sorted(boundaries)


def test_empty_input_has_no_slice_boundaries(spark):
    for df in (
        spark.range(0),
        spark.range(9).filter("false"),
        spark.range(9).filter("id > 9"),
    ):
        assert compute_slice_boundaries(df, col("id")) == []


def test_long_strings_count_toward_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)

    def get_join_operators(key_length):
        right_df = spark.range(100).select(
            lpad(col("id").cast("string"), key_length, "x").alias("key")
        )
        left_df = spark.range(1000).select(col("id").cast("string").alias("key"))
        return get_plan_operators(
            left_df.join(joins.broadcast_if_small(right_df), "key", "left_anti")
        )

    assert "BroadcastHashJoin" in get_join_operators(3)
    assert "SortMergeJoin" in get_join_operators(900)


def test_skew_join_is_optimized_despite_downstream_aggregation_on_join_key(
    spark, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    row_id = col("id")
    df = spark.range(50_000).withColumn(
        "key", when(row_id % 20 > 0, 0).otherwise(row_id)
    )
    joined = joins.join_summary(df, df.groupBy("key").count(), ["key"])
    totals = joined.groupBy("key").agg(F.sum(row_id * col("count")))
    assert len(totals.collect()) == 2500
    assert "skew=true" in get_query_plan(totals)


def test_as_of_join_produces_balanced_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ticks = spark.range(60_000).select(
        (col("id") % 100).cast("string").alias("symbol"),
        lit(1.0).alias("price"),
        timestamp_seconds("id").alias("created_at"),
    )
    partition_sizes = (
        market.convert_to_base_units(ticks, "0").rdd.glom().map(len).collect()
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < 2 * min(partition_sizes)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, settings, warehouse):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"})
    ticks = spark.range(50_000, numPartitions=8).select(
        lit("BTC").alias("symbol"),
        col("id").cast("double").alias("price"),
        timestamp_micros("id").alias("created_at"),
    )
    warehouse.ticks.append(ticks)
    assert len(warehouse.ticks.read(["1970-01-01"]).inputFiles()) == 8
