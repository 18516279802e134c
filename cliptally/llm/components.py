"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.llm.lookup import look_up
from cliptally.sources.scratch import materialize

EDGES_PER_BATCH = 2**20


def connected_components(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return (node, component) for every node in the (node, other) edge list.

    Each component is identified by an arbitrary member node. Tasks run union-find on their local
    edges, about `links_at_once` at a time, and label the nodes. When a node gets several labels,
    those labels are connected in a smaller, contracted graph for the next iteration. Labels are
    chosen at random, so even a long chain shrinks by a constant factor. Every level is materialized
    to shared storage, and adjacency lists are never collected.
    """
    levels = []
    while not levels or not edges.isEmpty():
        label_partition = partial(
            _label_nodes, seed=len(levels), links_at_once=links_at_once
        )
        labels = materialize(
            edges.mapInArrow(label_partition, "node long, label long"), "labels"
        )
        levels.append(labels.groupBy("node").agg(F.min("label").alias("component")))
        conflicts = labels.join(levels[-1], "node").filter(
            F.col("label") != F.col("component")
        )
        edges = conflicts.selectExpr("label AS node", "component AS other").distinct()
        edges = materialize(edges, "links")

    components = levels.pop()
    for level in reversed(levels):
        sizes = level.groupBy("component").count()
        merge_mapping = components.toDF("component", "merged_into").join(
            sizes, "component"
        )
        merge_mapping = materialize(merge_mapping, "components")
        components = look_up(level, merge_mapping, ["component"], size="count").select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return components


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each (left, right) pair and return the new roots. A set's root is its lowest index."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _label_nodes(
    batches: Iterator[pa.RecordBatch], seed: int, links_at_once: int
) -> Iterator[pa.RecordBatch]:
    # An odd multiplier permutes the 64-bit values, and every task uses the same permutation.
    multiplier = np.random.default_rng(seed).integers(2**63) | 1
    for edges in _coalesce_batches(batches, links_at_once):
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["other"].to_numpy()]
        )
        _, first_idx, inverse_idx = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = union_sets(np.arange(len(nodes)), *inverse_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)
