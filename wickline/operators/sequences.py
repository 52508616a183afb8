"""Order-dependent operators for series too large for a single task.

Each series is split by ``slice_id`` (see ``wickline.operators.slices``; any column that is
non-decreasing in the sort order works), and the slices are processed in parallel. Only one summary
row per slice is then shuffled by key to carry state forward. Keys and timestamps must be non-null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    unix_micros,
    when,
)

from wickline.functions.clock import add_seconds
from wickline.operators.joins import union_all
from wickline.operators.slices import compute_slice_boundaries, slice_number
from wickline.scratch import materialize
from wickline.session import get_shuffle_partitions


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _time_if_not_null(time_col: str, value_col: str) -> Column:
    return when(col(value_col).isNotNull(), col(time_col))


def _previous_non_null(column: Column | str, window: WindowSpec) -> Column:
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _last_value_per_slice(
    sliced: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Return the last non-null ``value_col`` and its timestamp for each key and slice."""
    observed_at = _time_if_not_null(time_col, value_col)
    return sliced.groupBy(*keys, "slice").agg(
        max_by(value_col, observed_at).alias(value_col),
        F.max(observed_at).alias(time_col),
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, slice_id: Column
) -> DataFrame:
    """Add ``previous``, the key's last non-null value before each row, and ``previous_at``.

    Timestamps must be unique within each key.
    """
    sliced = df.withColumn("slice", slice_id)
    observed_at = _time_if_not_null(time_col, value_col)
    series_window = Window.partitionBy(*keys).orderBy("slice")
    carryover = _last_value_per_slice(sliced, keys, time_col, value_col).withColumns(
        {
            value_col: _previous_non_null(value_col, series_window),
            time_col: _previous_non_null(time_col, series_window),
        }
    )
    # A carryover row sorts first: its timestamp is null or earlier than the slice's own rows.
    slice_window = Window.partitionBy(*keys, "slice").orderBy(asc_nulls_first(time_col))
    return (
        union_all([sliced.withColumn("is_own", lit(True)), carryover])
        .select(
            *df.columns,
            "is_own",
            _previous_non_null(value_col, slice_window).alias("previous"),
            _previous_non_null(observed_at, slice_window).alias("previous_at"),
        )
        .filter("is_own")
        .drop("is_own")
    )


def join_as_of(
    df: DataFrame,
    quotes: DataFrame,
    time_col: str,
    value_col: str,
    max_age_s: int,
    source: DataFrame | None = None,
) -> DataFrame:
    """As-of join each distinct row to the latest quote at or before its timestamp.

    Adds ``value_col`` and ``quoted_at``, both null if the quote is older than ``max_age_s``.
    Timestamp ties resolve to the highest value. Rows and quotes are unioned and sorted rather than
    joined pairwise, and each slice's last quote is replicated to later slices within ``max_age_s``.

    If ``df`` and ``quotes`` are subsets of one table with the columns of ``df``, pass it as
    ``source`` to compute slice boundaries from that table instead of scanning each input.
    """
    # Within a timestamp, the quote sorts first and rows follow in hash order, so even a skewed
    # timestamp can be split across slices.
    micros = unix_micros(time_col)
    tiebreaker = F.hash(*df.columns)
    min_tiebreaker = lit(-(2**32))
    max_tiebreaker = lit(2**32)
    if source is None:
        sort_keys = df.select(time_col, tiebreaker.alias("turn")).union(
            quotes.select(time_col, min_tiebreaker)
        )
    else:
        sort_keys = source.select(time_col, tiebreaker.alias("turn"))
    boundaries = compute_slice_boundaries(sort_keys, micros, col("turn"))

    sliced_rows = df.distinct().withColumn(
        "slice", slice_number(boundaries, micros, tiebreaker)
    )
    deduped_quotes = quotes.groupBy(time_col).agg(F.max(value_col).alias(value_col))
    sliced_quotes = deduped_quotes.withColumn(
        "slice", slice_number(boundaries, micros, min_tiebreaker)
    )
    expiry_slice = slice_number(
        boundaries, unix_micros(add_seconds(time_col, max_age_s)), max_tiebreaker
    )
    target_slice = explode(sequence("slice", expiry_slice))
    carryover = _last_value_per_slice(
        sliced_quotes, [], time_col, value_col
    ).withColumn("slice", target_slice)

    # Assign slices to partitions round-robin, since hashing so few keys would cause skew.
    num_partitions = min(get_shuffle_partitions(df.sparkSession), len(boundaries) + 1)
    slice_window = Window.partitionBy("slice").orderBy(
        time_col, asc_nulls_first("asks")
    )
    is_fresh = col(time_col) <= add_seconds("quoted_at", max_age_s)
    return (
        union_all([sliced_rows.withColumn("asks", lit(True)), sliced_quotes, carryover])
        .repartitionById(num_partitions, "slice")
        .select(
            *df.columns,
            "asks",
            _previous_non_null(value_col, slice_window).alias(value_col),
            _previous_non_null(
                _time_if_not_null(time_col, value_col), slice_window
            ).alias("quoted_at"),
        )
        .filter("asks")
        .withColumns(
            {name: when(is_fresh, col(name)) for name in (value_col, "quoted_at")}
        )
        .drop("asks")
    )


def find_value_runs(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    value_col: str,
    slice_id: Column,
    min_length: int = 1,
) -> DataFrame:
    """Return one row per run of at least ``min_length`` consecutive, equal, non-null values.

    ``sort_cols`` must start with a timestamp and uniquely identify rows within a key. The result
    has the keys, the value, ``run_no`` (1-based, counting short runs too), ``started_at``,
    ``ended_at``, ``length`` and ``next_at``, the start of the following run.
    """
    sliced = df.withColumn("slice", slice_id)
    partial_runs = materialize(
        _runs_within_slices(sliced, keys, sort_cols, value_col, min_length)
    )
    slice_summaries = (
        partial_runs.filter(_is_at_slice_boundary())
        .groupBy(*keys, "slice")
        .agg(
            min_by(value_col, "piece").alias("first_value"),
            max_by(value_col, "piece").alias("last_value"),
            F.max("piece").alias("pieces"),
            F.min("started_at").alias("first_at"),
        )
    )
    series_window = Window.partitionBy(*keys).orderBy("slice")
    continues_run = lag("last_value").over(series_window).eqNullSafe(col("first_value"))
    run_offsets = slice_summaries.withColumn(
        "new_runs", col("pieces") - continues_run.cast("int")
    ).select(
        *keys,
        "slice",
        (
            F.sum("new_runs").over(_cumulative_window(series_window)) - col("pieces")
        ).alias("runs_before"),
        lead("first_at").over(series_window).alias("next_slice_at"),
    )
    return (
        partial_runs.join(run_offsets, [*keys, "slice"])
        .groupBy(*keys, (col("runs_before") + col("piece")).alias("run_no"), value_col)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("length").alias("length"),
            max_by(coalesce("next_at", "next_slice_at"), "slice").alias("next_at"),
        )
        .filter(col("length") >= min_length)
    )


def _is_at_slice_boundary() -> Column:
    return (col("piece") == 1) | col("next_at").isNull()


def _runs_within_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    value_col: str,
    min_length: int,
) -> DataFrame:
    """Find each slice's runs, keeping short ones only at boundaries, where they may be merged."""
    time_col = sort_cols[0]
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*sort_cols)

    def at_run_start(name: str) -> Column:
        return F.max(when(col("starts"), col(name))).over(
            _cumulative_window(slice_window)
        )

    return (
        sliced.withColumns(
            {
                "starts": ~lag(value_col).over(slice_window).eqNullSafe(col(value_col)),
                "ends": ~lead(value_col).over(slice_window).eqNullSafe(col(value_col)),
                "position": row_number().over(slice_window),
                "next_at": lead(time_col).over(slice_window),
            }
        )
        .withColumns(
            {
                "piece": count_if("starts").over(_cumulative_window(slice_window)),
                "started_at": at_run_start(time_col),
                "ended_at": col(time_col),
                "length": col("position") - at_run_start("position") + 1,
            }
        )
        .filter(col("ends") & ((col("length") >= min_length) | _is_at_slice_boundary()))
        .select(
            *keys,
            "slice",
            "piece",
            value_col,
            "started_at",
            "ended_at",
            "length",
            "next_at",
        )
    )
