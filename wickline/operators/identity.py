"""Resolve symbols to assets. Ticks store only the symbol, and symbols can be reassigned."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    posexplode,
    unix_micros,
    when,
)

from wickline.operators import quotes
from wickline.operators.joins import skew_join
from wickline.operators.sequences import find_value_runs
from wickline.operators.slices import balanced_slice_number
from wickline.scratch import materialize


def build_symbol_history(polls: DataFrame) -> DataFrame:
    """Build each asset's SCD Type 2 symbol history; a version is valid until the next starts."""
    slice_number = balanced_slice_number(
        polls, unix_micros("fetched_at"), col("poll_id")
    )
    observations = quotes.sightings(polls).distinct()
    return find_value_runs(
        observations, ["asset_id"], ["fetched_at", "poll_id"], "symbol", slice_number
    ).select(
        "asset_id",
        col("run_no").cast("int").alias("version"),
        "symbol",
        col("started_at").alias("valid_from"),
        col("next_at").alias("valid_to"),
        col("length").alias("sightings"),
    )


def asset_families(observations: DataFrame) -> DataFrame:
    """Assign each asset a ``family``: the smallest asset id reachable through shared symbols."""
    asset_symbols = materialize(observations.select("asset_id", "symbol").distinct())
    owners = asset_symbols.groupBy("symbol").agg(F.min("asset_id").alias("owner"))
    edges = skew_join(asset_symbols, owners, ["symbol"]).select(
        col("asset_id").alias("node"), col("owner").alias("parent")
    )
    roots = connected_components(edges).withColumnRenamed("node", "asset_id")
    # Count each symbol only for its owner, so the sum per family does not double count.
    members = materialize(
        edges.groupBy(col("node").alias("asset_id"))
        .agg(count_if(col("node") == col("parent")).alias("owned"))
        .join(roots, "asset_id", "left")
        .select("asset_id", coalesce("parent", "asset_id").alias("family"), "owned")
    )
    sizes = members.groupBy("family").agg(
        count("*").alias("assets"), F.sum("owned").alias("symbols")
    )
    return skew_join(members, sizes, ["family"]).select(
        "asset_id", "family", "assets", "symbols"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its root, the smallest node in its component. Roots get no row.

    Edges must satisfy ``parent <= node``. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): paths shrink
    geometrically, the edge count never grows, and no adjacency list is ever collected.
    """
    edges = materialize(edges.filter(col("node") != col("parent")).distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, ["parent"], "left")
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its smallest parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    joined = skew_join(edges, _min_parents(edges), ["node"])
    return joined.select(child.alias("node"), col("least").alias("parent")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.select(posexplode(array("node", "parent")).alias("end", "id"))
    is_unresolved = bool_or(col("end") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
