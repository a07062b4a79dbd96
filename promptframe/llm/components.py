"""Distributed connected components for graphs of any size.

Each iteration alternates two steps that preserve connectivity while pointing nodes at smaller ids,
following Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Tasks contract
whole blocks of edges at once, so few iterations are needed. Edges are partitioned by their larger
endpoint, so the root of a huge component never causes partition skew.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promptframe.llm.chunks import coalesce_batches
from promptframe.llm.frames import store, disable_broadcast
from promptframe.operators.relational import join_lookup

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    links: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    ``links`` is an edge list with two integer columns. Edge direction, duplicates, self-loops and
    null endpoints are ignored.
    """
    endpoints = [F.col(name).cast("long") for name in links.columns]
    oriented_df = links.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("root")
    )
    links = store(oriented_df.filter("node != root"), "links")
    num_cores = links.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(num_cores, math.ceil(links.count() / links_per_block))
    stars_df = _contract_edges(links.coalesce(num_partitions), links_per_block)
    while not _has_converged(stars_df):
        shortcut_df = _shortcut_to_grandparents(stars_df).repartition(
            num_partitions, "node"
        )
        stars_df = _contract_edges(
            shortcut_df.sortWithinPartitions("node"), links_per_block
        )
    return stars_df


def _shortcut_to_grandparents(links: DataFrame) -> DataFrame:
    parents_df = disable_broadcast(
        links.groupBy("node").agg(F.min("root")).toDF("root", "above")
    )
    return join_lookup(links, parents_df, "root").select(
        "node", F.coalesce("above", "root").alias("root")
    )


def _has_converged(links: DataFrame) -> bool:
    """Return whether every node has at most one root, and no root has a root of its own."""
    endpoints_df = links.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_counts_df = endpoints_df.groupBy("end").agg(
        (F.count_if(F.col("is_root") == 0) + F.max("is_root")).alias("roles")
    )
    return role_counts_df.filter("roles > 1").count() == 0


def _contract_edges(links: DataFrame, links_per_block: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_to_star_edges, coalesce_batches(batches, links_per_block))

    return store(links.mapInArrow(contract_partition, "node long, root long"), "stars")


def _to_star_edges(links: pa.Table) -> pa.RecordBatch:
    """Connect each node directly to the smallest node reachable from it within the block."""
    endpoints = np.stack([links["node"].to_numpy(), links["root"].to_numpy()])
    nodes, node_indices = np.unique(endpoints.ravel(), return_inverse=True)
    endpoints = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(0), endpoints.min(0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[parent] != nodes
    return pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
