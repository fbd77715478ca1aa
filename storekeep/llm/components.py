"""Distributed connected components by iterative graph contraction."""

from collections.abc import Iterator
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from storekeep.llm.batches import mix64
from storekeep.operators.skew import balanced_join
from storekeep.workspace import write_through

EDGES_PER_TASK = 1_000_000

_BATCHES_PER_CHUNK = 128


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` id in ``source`` and ``target`` with its ``component``, identified by a member node.

    Each task contracts its locally connected nodes into a single root. When tasks assign different roots to a node,
    those roots are linked, and the much smaller graph of roots is contracted next. Roots are chosen in a new
    pseudo-random order each iteration, so a chain shrinks by a constant factor regardless of its node ids.
    """
    # Materialize first so an upstream Python search and the contraction do not each need a worker in the same task.
    edges = write_through(edges.select("source", "target"))
    label_history = []
    for iteration in count():
        contract = partial(_contract_batches, salt=iteration)
        node_roots = write_through(
            edges.mapInArrow(contract, "node bigint, root bigint")
        )
        label_history.append(
            node_roots.groupBy("node").agg(F.min("root").alias("component"))
        )
        conflicts = balanced_join(node_roots, label_history[-1], ["node"]).filter(
            col("root") != col("component")
        )
        edges = write_through(
            conflicts.select("root", "component").distinct().toDF("source", "target")
        )
        if not (edge_count := edges.count()):
            break
        edges = edges.repartition(
            -(-edge_count // links_per_task), "source"
        ).sortWithinPartitions("source")

    labels = label_history.pop()
    for prev_labels in reversed(label_history):
        joined_df = balanced_join(
            prev_labels, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = joined_df.select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _contract_batches(
    batches: Iterator[pa.RecordBatch], salt: int
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        ranks = mix64(mix64(endpoints.view(np.uint64)) + np.uint64(salt))
        _, first_idx, local_ids = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    _find_min_connected_nodes(len(nodes), *local_ids.reshape(2, -1))
                ],
            }
        )


def _find_min_connected_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    parent = np.arange(num_nodes)
    while (unmerged := parent[left] != parent[right]).any():
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    return parent
