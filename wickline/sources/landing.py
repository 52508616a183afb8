"""Landing directories, where collectors write files for jobs to ingest."""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wickline.folders import list_names, make_folder
from wickline.operators.slices import estimate_boundaries
from wickline.schemas import POLLS_SCHEMA
from wickline.scratch import materialize

POLL_FORMATS = ("parquet", "json")
ROWS_PER_CHUNK = 200_000_000


def _stream_reader(
    spark: SparkSession, landing_dir: str, max_files: int | None
) -> DataStreamReader:
    make_folder(spark, landing_dir)
    reader = spark.readStream
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: str | StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream a Parquet directory, oldest files first, with at most ``max_files`` per micro-batch."""
    return (
        _stream_reader(spark, landing_dir, max_files)
        .schema(schema)
        .parquet(landing_dir)
    )


def read_polls(
    spark: SparkSession, landing_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Read all polls in the landing directory.

    In the ``json`` format, each file holds one raw response body. The poll ID is a hash of the file
    name, and the fetch time is the file's modification time.
    """
    return _load_polls(spark.read, landing_dir, file_format)


def stream_polls(
    spark: SparkSession,
    landing_dir: str,
    file_format: str = "parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Stream polls as in ``read_polls``, oldest first, with at most ``max_files`` per micro-batch."""
    return _load_polls(
        _stream_reader(spark, landing_dir, max_files), landing_dir, file_format
    )


def _load_polls(
    reader: DataFrameReader | DataStreamReader, landing_dir: str, file_format: str
) -> DataFrame:
    if file_format not in POLL_FORMATS:
        raise ValueError(
            f"Polls land as one of {POLL_FORMATS}, not as {file_format!r}."
        )
    if file_format == "parquet":
        return reader.schema(POLLS_SCHEMA).parquet(landing_dir)
    return reader.text(landing_dir, wholetext=True).select(
        xxhash64("_metadata.file_name").alias("poll_id"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(None).cast("string").alias("requested_ids"),
        col("value").alias("body"),
    )


def split_by_arrival_time(
    rows: DataFrame, arrival_col: str, min_chunks: int = 2
) -> list[DataFrame]:
    """Split rows into similarly sized chunks in arrival order. Larger inputs yield more chunks.

    Each row belongs to exactly one chunk, and rows with the same arrival time share a chunk.
    ``arrival_col`` must not contain nulls.
    """
    micros = unix_micros(arrival_col)
    row_count, min_micros, max_micros = rows.select(
        count("*"), F.min(micros), F.max(micros)
    ).first()
    if not row_count:
        return []
    num_chunks = max(min_chunks, ceil(row_count / ROWS_PER_CHUNK))
    upper_bounds = sorted(
        {bound for (bound,) in estimate_boundaries(rows, row_count, num_chunks, micros)}
        | {max_micros}
    )
    lower_bounds = [min_micros, *(bound + 1 for bound in upper_bounds)]

    def filter_time_range(start: int, end: int) -> DataFrame:
        time_range = (timestamp_micros(lit(bound)) for bound in (start, end))
        return rows.filter(col(arrival_col).between(*time_range))

    return list(map(filter_time_range, lower_bounds, upper_bounds))


def replay(rows: DataFrame, arrival_col: str, landing_dir: str) -> Iterator[DataFrame]:
    """Land recorded rows unchanged, in arrival order, yielding the stream after each chunk.

    Rows written by an earlier replay are skipped, but the stream is yielded once for them so that
    an interrupted job can resume.
    """
    spark, schema = rows.sparkSession, rows.schema
    if any(name.startswith("part-") for name in list_names(spark, landing_dir)):
        yield read_landing_stream(spark, landing_dir, schema)
        rows = materialize(
            rows.exceptAll(spark.read.schema(schema).parquet(landing_dir))
        )
    for chunk in split_by_arrival_time(rows, arrival_col):
        chunk.write.mode("append").parquet(landing_dir)
        yield read_landing_stream(spark, landing_dir, schema)
