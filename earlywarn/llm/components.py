"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from earlywarn.llm.workers import coalesce_batches, map_batches
from earlywarn.operators.skew import broadcast_or_salted_join
from earlywarn.sources.storage import materialize

EDGES_PER_BATCH = 500_000


def connected_components(
    edges_df: DataFrame, links_per_step: int = EDGES_PER_BATCH
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots themselves are omitted.

    Edges are (``node``, ``other``) pairs. Each iteration hooks every node to the minimum neighbor of its minimum
    neighbor and rewires its remaining edges to their endpoints' parents, until only star graphs remain. Path
    lengths halve in each iteration. Tasks also contract their local edges into stars, ``links_per_step`` at a
    time. No task ever needs all the edges of one node.
    """
    edges_df = materialize(edges_df.select("node", "other"), "links")
    num_partitions = edges_df.count() // links_per_step + 1
    while True:
        coalesced_df = edges_df.filter("node <> other").coalesce(num_partitions)
        edges_df = materialize(
            map_batches(
                coalesced_df, partial(_contract_edges, links_per_step), edges_df.schema
            ),
            "links",
        )
        parents_df = materialize(
            edges_df.groupBy("node")
            .agg(F.min("other").alias("hook"))
            .coalesce(num_partitions),
            "hooks",
        )
        joined_df = broadcast_or_salted_join(
            broadcast_or_salted_join(edges_df, parents_df, "node"),
            parents_df.toDF("other", "other_hook"),
            "other",
        )
        if joined_df.filter("other <> hook OR other_hook IS NOT NULL").isEmpty():
            return parents_df.toDF("node", "root")
        edges_df = joined_df.selectExpr(
            "if(other = hook, node, hook) AS node",
            "coalesce(other_hook, other) AS other",
        )


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges with the same connectivity that link each node directly to the smallest node in its component."""
    if len(src) < 2:
        return np.maximum(src, dst), np.minimum(src, dst)
    node_ids, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    parent = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = parent != np.arange(len(node_ids))
    return node_ids[non_root_mask], node_ids[parent[non_root_mask]]


def _contract_edges(
    links_per_step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, links_per_step):
        for start in range(0, len(batch), links_per_step):
            edges = batch.slice(start, links_per_step)
            nodes, roots = compute_star_edges(
                edges["node"].to_numpy(), edges["other"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "other": roots})
