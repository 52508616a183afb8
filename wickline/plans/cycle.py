"""End-to-end pipeline: ingest polls as ticks, refresh six bar tables and publish row counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from wickline.plans.bar_tables import refresh_bar_tables
from wickline.plans.ingest import ingest_polls
from wickline.plans.monitor import publish_row_counts
from wickline.schemas import BASE_SYMBOL
from wickline.sources.warehouse import Warehouse


def run_cycle(
    polls: DataFrame,
    warehouse: Warehouse,
    symbol: str = BASE_SYMBOL,
    *,
    once: bool = False,
    tag: str | None = None,
) -> DataFrame:
    """Run one cycle and return a row with the ``appended`` tick count and the seven row counts.

    With ``once``, previously ingested polls are skipped, so a cycle interrupted at any point can
    be completed by rerunning it. Otherwise, every row of ``polls`` is appended.
    """
    appended = ingest_polls(polls, warehouse, once=once, tag=tag)
    refresh_bar_tables(warehouse, symbol)
    counts = publish_row_counts(warehouse, tag).drop("measurement")
    return counts.select(appended.select(count("*")).scalar().alias("appended"), "*")
