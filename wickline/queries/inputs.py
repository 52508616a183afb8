"""Dataset readers and warehouse helpers shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.ticks import filter_keyed_ticks, filter_usable_ticks
from wickline.scratch import new_scratch_path
from wickline.sources.datasets import dataset_path, read_dataset
from wickline.sources.warehouse import Warehouse


def open_warehouse(
    spark: SparkSession, root: str | None = None, **options
) -> Warehouse:
    """Open the warehouse at ``root``, defaulting to a new one in shared scratch space."""
    return Warehouse(spark, root or new_scratch_path(spark, "warehouse"), **options)


def open_warehouse_with_history(
    spark: SparkSession, data_dir: str, root: str | None
) -> Warehouse:
    """Open a warehouse whose tick table is seeded from the dataset without copying the ticks."""
    return open_warehouse(spark, root, history=dataset_path(data_dir, "ticks"))


def read_keyed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticks that have a non-null symbol and timestamp."""
    return filter_keyed_ticks(read_dataset(spark, data_dir, "ticks"))


def read_usable_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ticks that are valid for price calculations."""
    return filter_usable_ticks(read_dataset(spark, data_dir, "ticks"))


def read_landed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quote polls into at least ``defaultParallelism`` partitions.

    JSON compresses well, so files too small to be split can still be expensive to parse.
    """
    polls = read_dataset(spark, data_dir, "quote_polls")
    min_partitions = spark.sparkContext.defaultParallelism
    return (
        polls
        if polls.rdd.getNumPartitions() >= min_partitions
        else polls.repartition(min_partitions)
    )
