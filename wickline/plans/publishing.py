"""Publishing tables as plain Parquet directories for consumers that do not use this library.

``<location>/<name>`` contains only the current rows of a table. Files are written under
``_staged`` and moved into place once complete. A table with only appends since it was last
published is updated incrementally. Otherwise the whole directory is swapped, and the previous
snapshot is kept under ``_previous`` for rollback. The directory is missing only between the two
renames of a swap.
"""

from functools import partial
from hashlib import sha256
from uuid import uuid4

from wickline.folders import list_names, move, write_text
from wickline.session import run_concurrently
from wickline.sources.tables import Table
from wickline.sources.warehouse import Warehouse

# Empty marker files named ``<state>-<source>-<version>`` record a published directory's contents.
_BEGUN, _PUBLISHED = "_begun", "_published"


def publish_tables(warehouse: Warehouse, location: str) -> None:
    """Publish the tick table and the six bar tables, each under its own name."""
    tables = warehouse.monitored.items()
    run_concurrently(
        warehouse.spark, *(partial(publish, t, location, name) for name, t in tables)
    )


def publish(table: Table, location: str, name: str) -> None:
    """Sync the table's current rows to ``<location>/<name>``. Rerun to recover if interrupted."""
    spark = table.spark
    target = f"{location}/{name}"
    version = table.version
    source = sha256(table.path.encode()).hexdigest()[:16]
    entries = list_names(spark, target)
    if entries and not any(entry.startswith(_PUBLISHED) for entry in entries):
        raise FileExistsError(
            f"{target} holds files that were not published from a warehouse."
        )
    last_version = _latest_version(entries, f"{_PUBLISHED}-{source}-")
    if last_version == version:
        return

    snapshot_name = f"{name}-{uuid4().hex}"
    staging_dir = f"{location}/_staged/{snapshot_name}"
    is_complete = (
        last_version is not None
        and (_latest_version(entries, f"{_BEGUN}-{source}-") or 0) <= last_version
    )
    if is_complete and table.replaced_since(last_version) == set():
        table.read_since(last_version).write.parquet(staging_dir)
        write_text(spark, f"{target}/{_BEGUN}-{source}-{version}", "")
        for entry in list_names(spark, staging_dir):
            if entry.startswith("part-"):
                move(spark, f"{staging_dir}/{entry}", f"{target}/{entry}")
        write_text(spark, f"{target}/{_PUBLISHED}-{source}-{version}", "")
    else:
        table.read().write.parquet(staging_dir)
        write_text(spark, f"{staging_dir}/{_PUBLISHED}-{source}-{version}", "")
        if name in list_names(spark, location):
            move(spark, target, f"{location}/_previous/{snapshot_name}")
        move(spark, staging_dir, target)


def _latest_version(entries: list[str], prefix: str) -> int | None:
    versions = (
        int(entry.removeprefix(prefix)) for entry in entries if entry.startswith(prefix)
    )
    return max(versions, default=None)
