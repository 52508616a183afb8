"""Timestamp arithmetic in epoch seconds, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR_S = 3600
DAY_S = 86400

# Offset added to a tick's timestamp before truncating it to a bar label, for all bar widths.
BAR_OFFSET_S = 450
# Polling interval for the quote service.
POLL_INTERVAL_S = 120

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def bar_label(
    timestamp: Column | str,
    width_s: Column | int,
    offset_s: Column | int = BAR_OFFSET_S,
) -> Column:
    """Return the label of the bar containing ``timestamp``.

    Label L covers ``[L - offset_s, L - offset_s + width_s)``. An offset of 0 labels a bar by its
    start, and an offset of half the width labels it by its midpoint. Shifted timestamps before
    1970 are truncated toward zero.
    """
    shifted = unix_seconds(timestamp) + offset_s
    return timestamp_seconds(shifted - shifted % width_s)


def floor_time(timestamp: Column | str, step_s: int = 1) -> Column:
    """Floor ``timestamp`` to a multiple of ``step_s`` epoch seconds."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(step_s)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add elapsed seconds to ``timestamp``, unaffected by daylight saving transitions."""
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * 1_000_000
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, flooring both timestamps to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def timestamp_literal(epoch_s: int) -> Column:
    """Build a timestamp literal that supports Parquet predicate pushdown."""
    return timestamp_seconds(lit(epoch_s))


def utc_midnight(day: date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_literal((day - date(1970, 1, 1)).days * DAY_S)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_S).cast("int"))


def bar_day(timestamp: Column | str) -> Column:
    """Return the date of the daily bar containing ``timestamp``. No bar spans two such days."""
    return utc_date(bar_label(timestamp, DAY_S))


def ntz_to_timestamp(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. A cast would use the session time zone."""
    return timestamp_seconds((timestamp - expr(_NTZ_EPOCH)).cast("decimal(18,6)"))


def timestamp_to_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC."""
    return expr(_NTZ_EPOCH) + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        timestamp
    )
