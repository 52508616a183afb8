"""Range-partition ordered rows into slices of roughly equal size.

A window partitioned by key sends all rows of a hot key to one task, as does a window by key and
hour when those rows arrive in a burst. Slices adapt to the data instead, covering narrower ranges
where rows are dense. Boundaries only affect how work is distributed, never the result.

The sort order is given as one or more non-null integer columns, most significant first.
"""

import json

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    count,
    from_json,
    get,
    lit,
    when,
)

from wickline.functions.binding import evaluate_once
from wickline.scratch import materialized_meanwhile
from wickline.session import get_shuffle_partitions

SLICES_PER_TASK = 4
MOST_SLICES = 20_000
SMALLEST_SLICE_ROWS = 1000
PROBES_PER_SLICE = 20


def estimate_boundaries(
    rows: DataFrame, row_count: int, num_slices: int, *sort_cols: Column
) -> list[list[int]]:
    """Estimate sort keys that split ``row_count`` rows into ``num_slices`` slices of similar size.

    Uses a fixed number of random samples per slice. The boundaries are collected as plain values,
    so they are identical across plan branches and task retries.
    """
    sample_size = PROBES_PER_SLICE * num_slices
    samples = (
        rows.sample(sample_size / max(row_count, sample_size), seed=0)
        .select(array(*sort_cols))
        .collect()
    )
    keys = sorted(key for (key,) in samples)
    return (
        [keys[len(keys) * i // num_slices] for i in range(1, num_slices)]
        if keys
        else []
    )


def compute_slice_boundaries(rows: DataFrame, *sort_cols: Column) -> list[list[int]]:
    """Compute boundaries that give each shuffle partition a few slices, scanning ``rows`` once.

    The scan writes a sample of sort keys, large enough for even the smallest slices, to scratch
    storage. Its size is used to estimate the row count, and it is subsampled to pick boundaries.
    """
    fraction = min(PROBES_PER_SLICE / SMALLEST_SLICE_ROWS, 1.0)
    observation = Observation()
    col_names = [f"order_{i}" for i in range(len(sort_cols))]
    sample = rows.sample(fraction, seed=0).select(*sort_cols).toDF(*col_names)
    with materialized_meanwhile(
        sample.observe(observation, count("*").alias("count"))
    ) as sampled_keys:
        sample_size = observation.get["count"]
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        estimated_rows = round(sample_size / fraction)
        num_slices = min(
            SLICES_PER_TASK * num_partitions,
            MOST_SLICES,
            2 + estimated_rows // SMALLEST_SLICE_ROWS,
        )
        return estimate_boundaries(
            sampled_keys, sample_size, num_slices, *map(col, col_names)
        )


def slice_number(boundaries: list[list[int]], *sort_cols: Column) -> Column:
    """Return the number of ``boundaries`` less than or equal to a row's sort key."""
    boundary_array = from_json(lit(json.dumps(boundaries)), "array<array<bigint>>")
    steps = lit([2**bit for bit in reversed(range(len(boundaries).bit_length() or 1))])

    def bisect(sort_key: Column) -> Column:
        def advance(offset: Column, step: Column) -> Column:
            can_advance = get(boundary_array, offset + step - 1) <= sort_key
            return when(can_advance, offset + step).otherwise(offset)

        return aggregate(steps, lit(0), advance)

    return evaluate_once(array(*sort_cols), bisect)


def balanced_slice_number(rows: DataFrame, *sort_cols: Column) -> Column:
    """Return a slice number, non-decreasing in ``sort_cols``, for ``rows`` or any derived data."""
    return slice_number(compute_slice_boundaries(rows, *sort_cols), *sort_cols)
