"""Build and flatten metric points, and detect anomalies in them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    exists,
    explode,
    isnotnull,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_values,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from wickline.functions.clock import HOUR_S, floor_time, utc_date
from wickline.operators.feed_quality import find_polling_gaps
from wickline.operators.ranks import exact_percentiles
from wickline.operators.sequences import with_previous
from wickline.operators.slices import balanced_slice_number
from wickline.schemas import (
    COUNTS_MEASUREMENT,
    INGEST_MEASUREMENT,
    RUN_TIME_MEASUREMENT,
)
from wickline.scratch import materialize


def to_metric_points(
    df: DataFrame,
    measurement: str,
    host: str,
    fields: Mapping[str, Column],
    time: Column,
) -> DataFrame:
    """Convert each row to a metric point."""
    values = array(*(value.cast("long") for value in fields.values()))
    return df.select(
        lit(measurement).alias("measurement"),
        create_map(lit("host"), lit(host)).alias("tags"),
        map_from_arrays(lit(list(fields)), values).alias("fields"),
        time.alias("time"),
    )


def has_value() -> Column:
    """Check whether a point has at least one non-null field."""
    return coalesce(exists(map_values("fields"), isnotnull), lit(False))


def tag_set() -> Column:
    """Serialize a point's non-null tags as a canonical ``key=value`` string, sorted by key."""
    tags = sort_array(
        map_entries(map_filter("tags", lambda _, value: value.isNotNull()))
    )
    return concat_ws(
        ",", transform(tags, lambda t: concat(t["key"], lit("="), t["value"]))
    )


def readings(points: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode points to one row per non-null field: ``columns``, then ``field`` and ``value``."""
    return (
        points.select(*columns, "fields")
        .select("*", explode("fields").alias("field", "value"))
        .filter(col("value").isNotNull())
        .drop("fields")
    )


def _host() -> Column:
    return col("tags")["host"].alias("host")


def _filter_host_points(points: DataFrame, *measurements: str) -> DataFrame:
    """Filter to points in ``measurements`` that have a ``host`` tag, and add it as a column."""
    filtered = points.filter(col("measurement").isin(*measurements)).select(
        "*", _host()
    )
    return filtered.filter(col("host").isNotNull())


def hourly_rollup(points: DataFrame) -> DataFrame:
    """Compute the hourly count, min, max, mean and last value per measurement, host and field."""
    series_keys = ("measurement", "host", "field")
    aggregations = {
        "readings": count("*"),
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "mean_value": avg("value"),
        "last_value": F.max(struct("time", "value"))["value"],
    }
    # Group by hour first: this is a sort-based aggregate, and points arrive nearly sorted by hour.
    return (
        readings(points, "measurement", _host(), "time")
        .groupBy(floor_time("time", HOUR_S).alias("hour"), *series_keys)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .select(*series_keys, "hour", *aggregations)
    )


def detect_row_count_alerts(points: DataFrame) -> DataFrame:
    """Flag row counts that decreased (``shrank``) and unchanged tick counts (``stalled``)."""
    host_points = _filter_host_points(points, COUNTS_MEASUREMENT)
    slice_number = balanced_slice_number(host_points, unix_micros("time"))
    counts = (
        readings(host_points, "host", "time")
        .groupBy("host", "field", "time")
        .agg(F.max("value").alias("value"))
    )
    value = col("value")
    previous = col("previous")
    is_stalled = (value == previous) & (col("field") == "ticks")
    return (
        with_previous(counts, ["host", "field"], "time", "value", slice_number)
        .withColumn(
            "alert", when(value < previous, "shrank").when(is_stalled, "stalled")
        )
        .filter(col("alert").isNotNull())
        .drop("previous_at")
    )


def find_row_count_mismatches(points: DataFrame) -> DataFrame:
    """Find cycles where a host's tick table growth differs from the rows it attempted to ingest.

    A cycle runs from one tick count to the next, so all its points share the same previous count.
    """

    def max_field_value(measurement: str, field: str) -> Column:
        return F.max(when(col("measurement") == measurement, col("fields")[field]))

    host_points = _filter_host_points(points, COUNTS_MEASUREMENT, INGEST_MEASUREMENT)
    slice_number = balanced_slice_number(host_points, unix_micros("time"))
    counts = host_points.groupBy("host", "time").agg(
        max_field_value(COUNTS_MEASUREMENT, "ticks").alias("stored"),
        max_field_value(INGEST_MEASUREMENT, "rows").alias("attempt"),
    )
    return (
        with_previous(counts, ["host"], "time", "stored", slice_number)
        .groupBy("host", "previous_at")
        .agg(
            F.max("time").alias("time"),
            coalesce(F.sum("attempt"), lit(0)).alias("attempted"),
            F.max(col("stored") - col("previous")).alias("grown"),
        )
        .withColumn("lost", col("attempted") - col("grown"))
        .filter(col("lost") != 0)
        .drop("previous_at")
    )


def find_cycle_gaps(points: DataFrame) -> DataFrame:
    """Find intervals in which a host completed no cycle, with the number of ``missed_cycles``.

    Row count alerts cannot detect these gaps, because a missed cycle emits no metrics.
    """
    gaps = find_polling_gaps(
        _filter_host_points(points, COUNTS_MEASUREMENT), key="host", time="time"
    )
    return gaps.withColumnRenamed("missed_polls", "missed_cycles")


def daily_run_times(points: DataFrame) -> DataFrame:
    """Compute the number of ``runs`` and the median, p95 and max run time per host and UTC day.

    Reports with the same host and timestamp are deduplicated, keeping the longest run time.
    """
    runs = (
        _filter_host_points(points, RUN_TIME_MEASUREMENT)
        .groupBy("host", "time")
        .agg(F.max(col("fields")["elapsed_time"]).alias("elapsed"))
        .filter(col("elapsed").isNotNull())
        .select("host", utc_date("time").alias("day"), "elapsed")
    )
    percentile_columns = {"median": 50, "p95": 95, "longest": 100}
    stats = exact_percentiles(
        materialize(runs), ["host", "day"], "elapsed", percentile_columns
    )
    return stats.withColumnRenamed("count", "runs")
