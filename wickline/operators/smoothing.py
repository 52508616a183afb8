"""Exponential moving averages (EMA), a recurrence that window frames cannot express."""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from wickline.session import register_module_by_value

register_module_by_value(__name__)


def exponential_means(
    df: DataFrame, key: str, sort_col: str, weights: Mapping[str, float]
) -> DataFrame:
    """Replace each column in ``weights`` with its exponential moving average per key.

    Each average starts at the first non-null value and uses its weight as the smoothing factor.
    Series are streamed in Arrow batches and never buffered in full.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key, sort_col)
    return sorted_df.mapInArrow(
        partial(_smooth, key, dict(weights)), df.schema.toNullable()
    )


def _smooth(
    key: str, weights: dict[str, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Prepend the last smoothed row to the next batch to seed a series that spans batches.
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*carryover, batch])
        series_ids = table[key].combine_chunks().dictionary_encode().indices.to_numpy()
        for name, weight in weights.items():
            means = (
                table[name]
                .to_pandas()
                .groupby(series_ids)
                .ewm(alpha=weight, adjust=False)
                .mean()
            )
            column = pa.array(means.to_numpy(), from_pandas=True)
            table = table.set_column(
                table.schema.get_field_index(name), table.field(name), column
            )
        yield from table.slice(table.num_rows - batch.num_rows).to_batches()
        carryover = table.slice(table.num_rows - 1).to_batches()
