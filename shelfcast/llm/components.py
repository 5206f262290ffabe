"""Connected components for arbitrarily large graphs, using iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.workers import ship_library
from shelfcast.operators.lookup import LookupTable, join_lookup
from shelfcast.sources.scratch import checkpoint


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`, both bigint) to its `root`, the smallest node in its component.

    Each task reduces a bounded partition of the edges to star graphs around local roots. Local roots
    that share a node are then connected, producing a smaller graph that is solved recursively.
    """
    ship_library(edges.sparkSession)
    edges = checkpoint(
        edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        ).distinct()
    )
    n_partitions = math.ceil(edges.count() / links_per_task)
    # Range partitioning co-locates a node's edges when they fit, and splits them across partitions otherwise.
    partitioned_edges = (
        edges.repartitionByRange(n_partitions, "a", "b")
        if n_partitions > 1
        else edges.coalesce(1)
    )
    star_edges = partitioned_edges.mapInArrow(
        _reduce_to_star_edges, "node bigint, root bigint"
    )
    if n_partitions <= 1:
        return star_edges
    star_edges = checkpoint(star_edges)
    parents = LookupTable(
        star_edges.groupBy("node").agg(F.min("root").alias("parent")), ["node"]
    )
    root_edges = parents.attach(star_edges).filter(F.col("root") != F.col("parent"))
    root_components = connected_components(
        root_edges.selectExpr("root AS a", "parent AS b"), links_per_task
    )
    resolved = join_lookup(
        parents.frame, root_components.withColumnRenamed("node", "parent"), ["parent"]
    )
    return resolved.select("node", F.coalesce("root", "parent").alias("root"))


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})
