"""Cluster duplicates by finding connected components in the graph of duplicate pairs."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod

from wickline.llm.arrays import columns_to_numpy
from wickline.llm.frames import materialize_step
from wickline.operators.identity import connected_components
from wickline.operators.joins import broadcast_if_small, skew_join

LINKS = "node long, parent long"
LINKS_PER_TASK = 500_000


def build_star_edges(ends: np.ndarray, other_ends: np.ndarray) -> pa.Table:
    """Reduce edges to star graphs that link each node to the minimum id in its component."""
    node_ids, node_indices = np.unique(
        np.concatenate([ends, other_ends]), return_inverse=True
    )
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(node_ids))
    return pa.table({"node": node_ids[is_child], "parent": node_ids[roots[is_child]]})


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's minimum id as ``parent``, omitting root nodes.

    Each task first contracts a bounded partition of the edges into star graphs, which saves most
    iterations of the distributed algorithm that merges components across partitions.
    """

    def contract_partition(batches):
        if batches := list(batches):
            endpoints = columns_to_numpy(
                pa.Table.from_batches(batches), "node", "parent"
            )
            yield from build_star_edges(*endpoints).to_batches()

    links = materialize_step(links.select("node", "parent"))
    num_partitions = max(ceil(links.count() / LINKS_PER_TASK), 1)
    partitioned_links = links.repartitionById(
        num_partitions, pmod(F.hash("node", "parent"), lit(num_partitions))
    )
    return connected_components(partitioned_links.mapInArrow(contract_partition, LINKS))


def with_component(
    rows: DataFrame, components: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the minimum id in the connected component of ``node_col``."""
    roots = components.select(
        col("node").alias(node_col), col("parent").alias(output_col)
    )
    joined = skew_join(rows, broadcast_if_small(roots), [node_col], "left")
    return joined.withColumn(output_col, coalesce(output_col, node_col))
