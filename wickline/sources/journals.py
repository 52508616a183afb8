"""Detect unprocessed input rows by comparing them with a journal of processed rows.

Arrival times are unreliable for this because a file may land long after its rows were received.
File names and batch IDs are also unreliable because a file may be rewritten with more rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, to_json, xxhash64

from wickline.sources.tables import NULL_PARTITION, Table


def find_missing_rows(journal: Table, rows: DataFrame) -> DataFrame:
    """Return the rows missing from a partitioned journal, counting each duplicate separately.

    Checksums identify the partitions that differ, and only those are compared row by row.
    """
    rows = rows.select(*journal.schema.names)
    if not journal.version:
        return rows
    partition = coalesce(journal.partitioning.value.cast("string"), lit(NULL_PARTITION))
    checksum = F.sum(xxhash64(to_json(struct("*")), *rows.columns).cast("decimal(38)"))

    def get_checksums(df: DataFrame) -> dict:
        return dict(df.groupBy(partition).agg(checksum).collect())

    input_checksums = get_checksums(rows)
    changed = [
        name
        for name, _ in input_checksums.items()
        - get_checksums(journal.read(input_checksums)).items()
    ]
    return rows.filter(journal.partitioning.is_in(changed)).exceptAll(
        journal.read(changed)
    )
