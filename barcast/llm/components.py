"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barcast.session import materialize


def connected_components(
    raw_edges: DataFrame, links_per_task: int = 250_000
) -> DataFrame:
    """Return `id` and `component` (the smallest reachable id) for every non-root node.

    `raw_edges` is a materialized table of two id columns; self-loops, duplicates and null
    endpoints are ignored. Each iteration hash-partitions the edges by their larger endpoint,
    contracts each bucket to star graphs and applies one round of pointer jumping. The edge count
    never grows, a component's members are never shuffled to a single task by their root, and
    every iteration is materialized in the shared directory.
    """
    id_cols = raw_edges.columns
    edges = raw_edges.select(
        F.greatest(*id_cols).alias("id"), F.least(*id_cols).alias("component")
    )
    edges = edges.filter(F.col("id") != F.col("component"))
    while True:
        num_buckets = max(1, math.ceil(edges.count() / links_per_task))
        bucketed = edges.withColumn(
            "share", F.pmod(F.xxhash64("id"), F.lit(num_buckets))
        )
        star_edges = materialize(
            bucketed.groupBy("share").applyInArrow(
                _to_star_edges, "id long, component long"
            )
        )
        if num_buckets == 1 or _has_converged(star_edges):
            return star_edges
        edges = materialize(_jump_pointers(star_edges))


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Map each node in `range(num_nodes)` to the smallest reachable via `left`-`right` edges."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots


def _to_star_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["id"].to_numpy(), edges["component"].to_numpy()])
    ids, node_indices = np.unique(endpoints.astype(np.int64), return_inverse=True)
    roots = ids[min_reachable_nodes(len(ids), *np.split(node_indices, 2))]
    return pa.table({"id": ids[ids != roots], "component": roots[ids != roots]})


def _has_converged(star_edges: DataFrame) -> bool:
    """Check that every id has exactly one root and no root has a parent."""
    node_ids = star_edges.select("id").union(star_edges.select("component").distinct())
    return node_ids.groupBy("id").count().filter(F.col("count") > 1).isEmpty()


def _jump_pointers(star_edges: DataFrame) -> DataFrame:
    parents = (
        star_edges.groupBy("id").agg(F.min("component")).toDF("component", "above")
    )
    next_component = F.coalesce("above", "component").alias("component")
    return (
        star_edges.join(parents, "component", "left")
        .select("id", next_component)
        .distinct()
    )
