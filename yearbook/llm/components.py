"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearbook.storage.workspace import materialize_as_parquet

# At Spark's default Arrow batch size, a task holds one million edges in memory at a time.
_BATCHES_PER_CHUNK = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for every node in `edges(a, b)`, ignoring self-loops. Node IDs are bigints.

    Each iteration contracts the graph: tasks find the local components of their edge chunks, and only the roots
    are carried forward, connected where two local components share a node. Edges are range-partitioned, so a
    typical node's edges stay together while a high-degree node's span many chunks. Roots are chosen by priorities
    rehashed each iteration, making the expected iteration count logarithmic even for a long chain. A node's roots
    are connected to the one with the lowest hash in the next iteration, so the resulting star collapses in one
    iteration however many chunks it spans. Each component is labeled with one of its node IDs.
    """
    edges = materialize_as_parquet(
        edges.where(F.col("a") != F.col("b")).select("a", "b")
    )
    levels = []
    while not levels or not edges.isEmpty():
        symmetric_edges = edges.union(edges.select("b", "a")).distinct()
        chunks = symmetric_edges.repartitionByRange("a", "b").sortWithinPartitions(
            "a", "b"
        )
        prioritized = chunks.select(
            "*",
            *(
                _node_priority(F.col(end), len(levels)).alias(f"draw_{end}")
                for end in "ab"
            ),
        )
        local_roots = prioritized.mapInArrow(
            _contract_graph, "node bigint, root bigint"
        )
        min_root = F.min_by(
            "root", _node_priority(F.col("root"), len(levels) + 1)
        ).alias("component")
        roots = materialize_as_parquet(
            local_roots.groupBy("node").agg(
                min_root, F.collect_set("root").alias("roots")
            )
        )
        levels.append(roots.select("node", "component"))
        edges = roots.select(
            F.col("component").alias("a"), F.explode("roots").alias("b")
        ).where("a != b")
    return reduce(_relabel, reversed(levels))


def _node_priority(node: Column, iteration: int) -> Column:
    """Hash a node to its priority for an iteration. There are no ties, since XXH64 of a single bigint is bijective."""
    return F.xxhash64(F.lit(iteration), node)


def _relabel(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    merged = fine.join(coarse.toDF("component", "merged"), "component", "left")
    return merged.select("node", F.coalesce("merged", "component").alias("component"))


def _contract_graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        edges = pa.Table.from_batches(chunk)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        priorities = np.concatenate(
            [edges["draw_a"].to_numpy(), edges["draw_b"].to_numpy()]
        )
        _, first_indices, ranks = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[_min_reachable_nodes(*ranks.reshape(2, -1), len(nodes))],
            }
        )


def _min_reachable_nodes(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    parents = np.arange(n_nodes)
    while (needs_merge := parents[left] != parents[right]).any():
        left = parents[left[needs_merge]]
        right = parents[right[needs_merge]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while (parents[parents] != parents).any():
            parents = parents[parents]
    return parents
