"""Maintenance jobs: expire old ticks, retract bad ticks and quarantine invalid rows."""

import re
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, struct, xxhash64

from wickline.functions.clock import bar_day, utc_midnight
from wickline.operators.archive import with_rule_violations
from wickline.operators.bars import merge_live_bars, ohlc
from wickline.operators.feed_quality import find_bad_ticks, find_spike_candidate_bars
from wickline.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    split_by_fingerprint,
)
from wickline.operators.ticks import (
    KEPT,
    distinct_ticks,
    validate_ticks,
    filter_keyed_ticks,
    filter_usable_ticks,
)
from wickline.plans.bar_tables import repair_market_bars
from wickline.schemas import FINEST_WIDTH_S, TICK_COLUMNS, TICKS
from wickline.scratch import materialize
from wickline.session import run_concurrently
from wickline.sources.tables import Table, transaction_tag
from wickline.sources.warehouse import Warehouse


def expire_ticks(warehouse: Warehouse, cutoff: date) -> None:
    """Replace ticks from bar days before ``cutoff`` with five-minute bars that have tick counts.

    The bars are written first and only become visible with the write that deletes their ticks, so
    an interruption cannot lose or duplicate data. Ticks with a null symbol or timestamp cannot be
    assigned to a bar and are retained.
    """
    ticks, tag = warehouse.ticks, transaction_tag()
    # The timestamp bound lets Parquet skip newer files; the bar day filter sets the exact cutoff.
    is_expired = (col("created_at") < utc_midnight(cutoff)) & (
        bar_day("created_at") < lit(cutoff)
    )
    days = ticks.partitions_of(filter_keyed_ticks(ticks.read()).filter(is_expired))
    expired = ticks.read(days).filter(is_expired)

    def archive_ticks(archive: Table, df: DataFrame) -> None:
        bars = archive.read(days).unionByName(ohlc(df, FINEST_WIDTH_S))
        archive.replace_partitions(merge_live_bars(bars, ["ticks"]), days, tag)

    run_concurrently(
        warehouse.spark,
        lambda: archive_ticks(warehouse.archive, filter_keyed_ticks(expired)),
        lambda: archive_ticks(warehouse.usable_archive, filter_usable_ticks(expired)),
    )
    ticks.replace_partitions(expired.filter(col("symbol").isNull()), days, tag)


def retract_false_ticks(warehouse: Warehouse, correction_id: str) -> DataFrame:
    """Move bad ticks to ``retracted_ticks``, repair the market bars, and return those ticks.

    Removing ticks shifts the medians used to detect them, so detection runs once per
    ``correction_id``. Rerunning with the same ID only completes an interrupted run.
    """
    if not re.fullmatch(r"\w+", correction_id):
        raise ValueError(
            "The name of a correction may hold letters, digits and underscores."
        )
    ticks = warehouse.ticks
    tag = f"retract_{correction_id}"
    quarantine = warehouse.table("retracted_ticks", f"{TICKS}, reason string")
    hourly_bars = None
    if not quarantine.has(tag):
        stored_ticks = ticks.read()
        hourly_bars = find_spike_candidate_bars(stored_ticks)
        quarantine.append(find_bad_ticks(stored_ticks, hourly_bars), tag)
    retracted = quarantine.read_tagged(tag)
    days = ticks.partitions_of(retracted)
    join_key = struct(*TICK_COLUMNS)
    retracted_keys = broadcast_if_small(materialize(distinct_ticks(retracted))).select(
        join_key.alias("tick")
    )
    candidates = ticks.read(days)
    unchanged = None
    fingerprint = xxhash64(*TICK_COLUMNS)
    if is_broadcastable(fingerprints := retracted.select(fingerprint)):
        candidates, unchanged = split_by_fingerprint(
            candidates, fingerprint, fingerprints
        )
    remaining = candidates.join(retracted_keys, join_key == col("tick"), "left_anti")
    ticks.replace_partitions(remaining, days, tag, unchanged)
    repair_market_bars(warehouse, days, tag, retracted, counted=hourly_bars)
    return retracted


def quarantine_invalid_ticks(
    ticks: DataFrame, target: Table, quarantine: Table
) -> DataFrame:
    """Write valid ticks with normalized symbols; quarantine the rest unchanged with their outcome.

    Returns all ticks with their validation results.
    """
    validated = validate_ticks(ticks)
    is_valid = col("outcome") == KEPT
    valid_ticks = validated.filter(is_valid).withColumn("symbol", col("clean_symbol"))
    run_concurrently(
        target.spark,
        lambda: target.replace(valid_ticks.select(*TICK_COLUMNS)),
        lambda: quarantine.replace(validated.filter(~is_valid).drop("clean_symbol")),
    )
    return validated


def quarantine_invalid_bars(
    bars: DataFrame, width_s: int, target: Table, quarantine: Table
) -> None:
    """Write valid bars to ``target`` and quarantine the rest with the ``rules`` they violate."""
    validated = with_rule_violations(bars, width_s)
    is_valid = size("rules") == 0
    run_concurrently(
        target.spark,
        lambda: target.replace(validated.filter(is_valid).drop("rules")),
        lambda: quarantine.replace(validated.filter(~is_valid)),
    )
