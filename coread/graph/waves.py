"""Breadth-first label propagation from seed nodes, one hop per iteration, until all reachable nodes are labelled."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.functions.scores import score_sort_key
from coread.storage.scratch import IterationCheckpoint


def propagate_labels(
    directed_edges: DataFrame,
    seeds: DataFrame,
    select_label: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each reachable ``node`` with its ``label`` and its hop count from the nearest seed (``wave``).

    :param directed_edges: materialized edges from ``node1`` to ``node2``.
    :param seeds: distinct ``node`` rows with a ``label``; their ``wave`` is 0.
    :param select_label: reduces the candidate labels for unlabelled nodes (``node``, ``label`` and the
        edge columns) to one ``label`` per ``node``.
    """
    checkpoint, depth = IterationCheckpoint(), 0
    visited = seeds.select("node", "label", F.lit(depth).alias("wave"))
    while True:
        visited, metrics = checkpoint.advance(
            visited, n_new=F.count_if(F.col("wave") == depth)
        )
        if not metrics["n_new"]:
            return visited
        frontier = visited.filter(F.col("wave") == depth).select(
            F.col("node").alias("node1"), "label"
        )
        candidates = (
            directed_edges.join(frontier, "node1")
            .withColumnRenamed("node2", "node")
            .join(visited, "node", "left_anti")
        )
        depth += 1
        visited = visited.unionByName(
            select_label(candidates).withColumn("wave", F.lit(depth))
        )


def smallest_label(offers: DataFrame) -> DataFrame:
    return offers.groupBy("node").agg(F.min("label").alias("label"))


def heaviest_label(offers: DataFrame) -> DataFrame:
    """Select the label with the highest total ``weight`` for each node, breaking ties by smallest label."""
    votes = offers.groupBy("node", "label").agg(
        score_sort_key(F.sum("weight")).alias("vote")
    )
    return votes.groupBy("node").agg(
        F.min_by("label", F.struct(-F.col("vote"), "label")).alias("label")
    )
