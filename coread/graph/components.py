"""Connected components by randomised contraction (Bögeholz, Brand and Todor 2020).

Each iteration maps every node to the node with the lowest hash among itself and its neighbours, then
relabels the edges. The graph shrinks by a constant factor, so even a long chain takes a logarithmic
number of iterations, and no iteration collects a component into one task. Once the remaining edge
count is small enough, a single task finishes the contraction.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.operators.reshaping import symmetrize_pairs, add_column_suffix
from coread.storage.scratch import IterationCheckpoint, materialize

MAX_EDGES_IN_TASK = 200_000


def connected_components(
    nodes: DataFrame, edges: DataFrame, max_edges_in_task: int = MAX_EDGES_IN_TASK
) -> DataFrame:
    """Assign each distinct ``node`` the ``label`` of its connected component in ``edges`` (``node1``, ``node2``)."""
    checkpoint, mappings = IterationCheckpoint(), []
    while True:
        edges, metrics = checkpoint.advance(
            _simplify_edges(edges), n_edges=F.count("*")
        )
        if metrics["n_edges"] <= max_edges_in_task:
            final_mapping = edges.groupBy().applyInArrow(
                _contract_components, edges.schema
            )
            mappings.append(final_mapping.toDF("node", "label"))
            break
        hash1, hash2 = (
            F.xxhash64(endpoint, F.lit(len(mappings)))
            for endpoint in ("node1", "node2")
        )
        min_hash_node = F.when(hash1 <= hash2, F.col("node1")).otherwise(F.col("node2"))
        representative = F.min_by(min_hash_node, F.least(hash1, hash2)).alias("label")
        mappings.append(
            materialize(
                symmetrize_pairs(edges)
                .groupBy(F.col("node1").alias("node"))
                .agg(representative)
            )
        )
        edges = relabel_edges(edges, mappings[-1])
    return follow([nodes.select("node", F.col("node").alias("label")), *mappings])


def local_connected_components(
    n_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map each node from 0 to ``n_nodes - 1`` to the smallest node in its component, in memory within one task."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        roots_differ = parents[src] != parents[dst]
        src = parents[src[roots_differ]]
        dst = parents[dst[roots_differ]]
    return parents


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge endpoint with the ``label`` of that ``node``."""
    labels = labels.select("node", "label")
    labelled_edges = edges.join(add_column_suffix(labels, "1"), "node1").join(
        add_column_suffix(labels, "2"), "node2"
    )
    return labelled_edges.withColumns(
        {"node1": F.col("label1"), "node2": F.col("label2")}
    ).select(*edges.columns)


def follow(mappings: list[DataFrame]) -> DataFrame:
    """Compose mappings from ``node`` to ``label``, leaving a label unchanged if the next mapping has no entry for it.

    Later mappings are smaller, so they are composed first.
    """
    *earlier_mappings, labels = (
        mapping.select("node", "label") for mapping in mappings
    )
    for mapping in reversed(earlier_mappings):
        joined = mapping.join(labels.toDF("label", "final"), "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return materialize(labels)


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Return each ``node`` with the ``smallest`` node and the ``size`` of its ``label`` group. Expects materialized input."""
    groups = materialize(
        labels.groupBy("label").agg(
            F.min("node").alias("smallest"), F.count("*").alias("size")
        )
    )
    return labels.join(groups, "label").select("node", "smallest", "size")


def get_distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array("node1", "node2")).alias("node")).distinct()


def _contract_components(edges: pa.Table) -> pa.Table:
    """Return an edge from every node to its component's representative."""
    endpoints = pa.concat_arrays(
        [*edges["node1"].chunks, *edges["node2"].chunks]
    ).dictionary_encode()
    roots = local_connected_components(
        len(endpoints.dictionary), *endpoints.indices.to_numpy().reshape(2, -1)
    )
    return pa.table(
        {"node1": endpoints.dictionary, "node2": endpoints.dictionary.take(roots)}
    )


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges."""
    non_loop_edges = edges.filter(F.col("node1") != F.col("node2"))
    return (
        non_loop_edges.select(F.least("node1", "node2"), F.greatest("node1", "node2"))
        .toDF("node1", "node2")
        .distinct()
    )
