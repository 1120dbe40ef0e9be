"""Random walks along weighted, undirected edges (``node1``, ``node2``, ``weight``)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.operators.reshaping import symmetrize_pairs
from coread.storage.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

# Probability of following an edge rather than teleporting.
DAMPING = 0.85
TOLERANCE = 1e-8

# Steps in the same query plan reuse its partitioning, which keeps all edges of a node in one task. If a
# node has too many edges, every step is checkpointed so that the next join can split the skewed key.
STEPS_PER_PLAN = 12
MAX_ARCS_IN_TASK = 200_000


class TransitionMatrix:
    """Transition probabilities, materialized once for all steps and keyed by a numeric node id (``place``)."""

    def __init__(self, edges: DataFrame, damping: float = DAMPING) -> None:
        self.damping = damping
        directed_edges = symmetrize_pairs(edges).withColumnsRenamed({"node1": "node"})
        nodes = directed_edges.groupBy("node").agg(
            F.count("*").alias("n_edges"), F.sum("weight").alias("strength")
        )
        indexed_nodes = nodes.withColumn("place", F.monotonically_increasing_id())
        self.nodes, metrics = materialize_with_metrics(
            indexed_nodes, most=F.max("n_edges")
        )
        self._steps_per_plan = (
            STEPS_PER_PLAN if (metrics["most"] or 0) <= MAX_ARCS_IN_TASK else 1
        )

        probability = damping * (F.col("weight") / F.col("strength"))
        dst_nodes = self.nodes.select("node", "place").toDF("node2", "next")
        transitions = (
            directed_edges.join(self.nodes, "node")
            .join(dst_nodes, "node2")
            .select("place", "next", probability.alias("chance"))
        )
        # A zero-probability self-loop carries each node's own row through the join, so a step scans the state only once.
        self._arcs = materialize(
            transitions.union(self.nodes.select("place", "place", F.lit(0.0)))
        )

    def page_rank(self, tolerance: float = TOLERANCE) -> DataFrame:
        """Return each ``node`` with ``n_edges`` and its weighted PageRank ``score``; the scores average 1.

        Converges when another step would change no score by more than the relative ``tolerance``.
        Undirected edges give the transition matrix real eigenvalues, so each step can be over-relaxed by
        a fixed factor (second-order Richardson iteration), which cuts the number of steps to a third.
        """
        checkpoint = IterationCheckpoint()
        relaxation_factor = 2 / (1 + math.sqrt(1 - self.damping**2))
        scores = self.nodes.select(
            "place", F.lit(1.0).alias("score"), F.lit(1.0).alias("previous")
        )
        while True:
            for _ in range(self._steps_per_plan):
                scores = self._rank_step(scores, relaxation_factor)
            scores, metrics = checkpoint.advance(
                scores, n_unsettled=F.count_if(F.col("change") > tolerance)
            )
            if not metrics["n_unsettled"]:
                return self.nodes.join(scores, "place").select(
                    "node", "n_edges", "score"
                )

    def from_starts(self, start_nodes: DataFrame, n_steps: int) -> DataFrame:
        """Run a random walk with restart from each ``start`` and return the ``probability`` of ending at each ``node``."""
        checkpoint = IterationCheckpoint()
        seeds = self.nodes.join(start_nodes, "node", "left_semi")
        distribution = seeds.select(
            F.col("place").alias("home"), "place", F.lit(1.0).alias("probability")
        )
        restart_probability = F.when(
            F.col("place") == F.col("home"), 1 - self.damping
        ).otherwise(0.0)
        for step in range(1, n_steps + 1):
            distribution = (
                distribution.join(self._arcs, "place")
                .groupBy("home", F.col("next").alias("place"))
                .agg(F.sum(F.col("probability") * F.col("chance")).alias("arriving"))
                .select(
                    "home",
                    "place",
                    (F.col("arriving") + restart_probability).alias("probability"),
                )
            )
            if step % self._steps_per_plan == 0:
                distribution, _ = checkpoint.advance(distribution)
        seed_lookup = seeds.select("node", "place").toDF("start", "home")
        return (
            distribution.join(seed_lookup, "home")
            .join(self.nodes, "place")
            .select("start", "node", "probability")
        )

    def _rank_step(self, scores: DataFrame, relaxation_factor: float) -> DataFrame:
        is_self_loop = F.col("place") == F.col("next")
        by_destination = scores.join(self._arcs, "place").groupBy("next")
        aggregated = by_destination.agg(
            (1 - self.damping + F.sum(F.col("score") * F.col("chance"))).alias("plain"),
            F.max(F.when(is_self_loop, F.col("score"))).alias("score"),
            F.max(F.when(is_self_loop, F.col("previous"))).alias("previous"),
        )
        unrelaxed_score = F.col("plain")
        score = F.col("score")
        previous_score = F.col("previous")
        return aggregated.select(
            F.col("next").alias("place"),
            (
                previous_score + relaxation_factor * (unrelaxed_score - previous_score)
            ).alias("score"),
            score.alias("previous"),
            F.try_divide(F.abs(unrelaxed_score - score), F.abs(unrelaxed_score)).alias(
                "change"
            ),
        )
