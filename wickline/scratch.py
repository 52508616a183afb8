"""Shared scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Paths written by ``materialize`` for this thread's innermost ``computed_meanwhile`` call.
_STEPS: ContextVar[list[str]] = ContextVar("steps")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A fresh path under ``spark.checkpoint.dir``, in a folder named for the running application.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="wickline-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/wickline/{sc.applicationId}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back.

    This truncates the lineage, survives executor loss, and gives the planner accurate size stats.
    """
    path = new_scratch_path(rows.sparkSession, "step")
    _STEPS.get([]).append(path)
    return _materialize(rows, path)


@contextmanager
def materialized_meanwhile(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for a ``with`` block, and delete the files when the block completes."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "interim")
    yield _materialize(rows, path)
    _delete_path(spark, path)


@contextmanager
def computed_meanwhile(compute: Callable[[], DataFrame]) -> Iterator[DataFrame]:
    """Yield the result of ``compute``, then delete the intermediate data it materialized.

    Data materialized earlier, or inside the ``with`` block itself, is retained.
    """
    scratch_paths = []
    token = _STEPS.set(scratch_paths)
    try:
        rows = compute()
    finally:
        _STEPS.reset(token)
    yield rows
    for path in scratch_paths:
        _delete_path(rows.sparkSession, path)


def _delete_path(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
