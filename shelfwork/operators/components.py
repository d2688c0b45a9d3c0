"""Connected components by iterative graph contraction.

In each iteration, every task contracts the components of its local subgraph into single nodes.
The next iteration processes the edges remaining between those nodes. The graph shrinks by a
constant factor on average, so the number of iterations is logarithmic in the longest path length.
Based on the randomised contraction algorithm of Bögeholz, Brand and Todor, "In-database connected
component analysis" (2020).
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.frames import materialize
from shelfwork.operators.skew import salted_join
from shelfwork.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Approximate number of arcs (directed edges) a task contracts at once, regardless of partition size.
ARCS_PER_CHUNK = 2_000_000


def connected_groups(
    memberships_df: DataFrame,
    node_col: str,
    link_col: str,
    arcs_per_chunk: int = ARCS_PER_CHUNK,
) -> DataFrame:
    """Group the ids in ``node_col`` that share a ``link_col`` value, directly or transitively.

    Returns ``node_col``, ``group_id`` (the group's smallest id) and ``group_size`` for each id that
    is connected to another. Ids that share a value are linked to the smallest of them, which needs
    only one edge per id instead of one per pair.
    """
    members_df = materialize(
        memberships_df.select(link_col, node_col).toDF("value", "node")
    )
    hubs_df = (
        members_df.groupBy("value")
        .agg(F.min("node").alias("other"), F.max("node").alias("last"))
        .filter(F.col("other") < F.col("last"))
    )
    edges_df = salted_join(members_df, hubs_df, "value", by="node").filter(
        F.col("node") != F.col("other")
    )
    return connected_components(edges_df, arcs_per_chunk).withColumnRenamed(
        "node", node_col
    )


def connected_components(
    edges_df: DataFrame, arcs_per_chunk: int = ARCS_PER_CHUNK
) -> DataFrame:
    """Find the connected components of an edge list with endpoints ``node`` and ``other``.

    Returns ``node``, ``group_id`` and ``group_size`` for every endpoint.
    """
    labels_df = _label_components(
        materialize(edges_df.select("node", "other")), arcs_per_chunk
    )
    components_df = labels_df.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    joined_df = salted_join(labels_df, components_df, "label", by="node")
    return materialize(joined_df.select("node", "group_id", "group_size"))


def _label_components(edges_df: DataFrame, arcs_per_chunk: int) -> DataFrame:
    """Assign the same ``label`` to all nodes in a connected component."""
    label_history = []
    for seed in count():
        contracted_df = materialize(_contract_edges(edges_df, seed, arcs_per_chunk))
        label_history.append(contracted_df.select("node", "label"))
        edges_df = contracted_df.select(
            F.col("label").alias("node"), F.explode("rivals").alias("other")
        )
        if edges_df.isEmpty():
            break

    labels_df = label_history.pop()
    while label_history:
        final_labels_df = labels_df.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        labels_df = materialize(
            salted_join(
                label_history.pop(), final_labels_df, "label", "left", by="node"
            ).select("node", F.coalesce("final", "label").alias("label"))
        )
    return labels_df


def _contract_edges(edges_df: DataFrame, seed: int, arcs_per_chunk: int) -> DataFrame:
    """Run one contraction iteration.

    Returns each ``node``, its chosen ``label``, and the conflicting labels from other chunks as
    ``rivals``. Each chunk assigns a node one label, so the number of chunks bounds the size of
    ``rivals`` even for high-degree nodes. A graph that fits in one chunk needs no shuffle.
    """
    both_directions = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    arcs_df = edges_df.select(F.inline(both_directions))
    if arcs_df.count() <= arcs_per_chunk:
        arcs_df = arcs_df.coalesce(1)
    else:
        arcs_df = arcs_df.distinct().repartitionByRange("node", "other")
    candidate_labels_df = arcs_df.sortWithinPartitions("node", "other").mapInArrow(
        partial(_label_chunks, seed=seed, arcs_per_chunk=arcs_per_chunk),
        "node long, label long, is_home boolean",
    )
    return (
        candidate_labels_df.groupBy("node")
        .agg(
            F.min(F.when(F.col("is_home"), F.col("label"))).alias("label"),
            F.collect_set("label").alias("rivals"),
        )
        .withColumn("rivals", F.array_remove("rivals", F.col("label")))
    )


def _label_chunks(
    batches: Iterator[pa.RecordBatch], seed: int, arcs_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Label each chunk independently. ``is_home`` marks nodes with outgoing arcs in the chunk."""
    for sources, targets in _rebatch_edges(batches, arcs_per_chunk):
        endpoints = np.concatenate([sources, targets])
        _, first_indices, inverse_indices = np.unique(
            _hash_ids(endpoints, seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        source_indices, target_indices = np.split(inverse_indices, 2)
        is_source = np.zeros(len(nodes), dtype=bool)
        is_source[source_indices] = True
        labels = nodes[find_component_roots(source_indices, target_indices, len(nodes))]
        yield pa.record_batch(
            [nodes, labels, is_source], names=["node", "label", "is_home"]
        )


def _rebatch_edges(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[np.ndarray]:
    """Regroup two-column batches into arrays of shape ``(2, n)``, where ``n <= chunk_size``."""
    buffer, num_buffered = [], 0
    for batch in batches:
        arcs = np.stack([column.to_numpy() for column in batch.columns])
        for start in range(0, batch.num_rows, chunk_size):
            arc_slice = arcs[:, start : start + chunk_size]
            if num_buffered + arc_slice.shape[1] > chunk_size:
                yield np.hstack(buffer)
                buffer, num_buffered = [], 0
            buffer.append(arc_slice)
            num_buffered += arc_slice.shape[1]
    if buffer:
        yield np.hstack(buffer)


def _hash_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash ids with the SplitMix64 finaliser, a bijection that gives a pseudorandom ordering."""
    hashes = ids.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    hashes = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> np.uint64(31))


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node in each node's component, for nodes numbered from 0."""
    roots = np.arange(num_nodes)
    while len(sources):
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[sources] != roots[targets]
        sources = roots[sources[is_unmerged]]
        targets = roots[targets[is_unmerged]]
    return roots
