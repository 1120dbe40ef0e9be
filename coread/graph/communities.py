"""Louvain community detection (Blondel et al. 2008), implemented with joins and aggregations.

All nodes evaluate their candidate communities and move in parallel. To keep two singleton communities
from swapping, only the lower-degree node may join the other (Lu, Halappanavar and Kalyanaraman 2015).
Moves that improve modularity individually can reduce it when combined, so an iteration that lowers
modularity is rolled back, and the fraction of nodes allowed to move is halved when the gain is small.
Once the estimated gain falls below the threshold, communities are aggregated into the nodes of a coarser
graph. This repeats until a whole level gains too little. A final refinement pass over the original nodes
reassigns those merged into the wrong community early on. Modularity is bounded, so the algorithm
terminates without an iteration limit.

Weights are summed as integers so that results are deterministic regardless of summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.graph.components import (
    connected_components,
    follow,
    get_distinct_nodes,
    relabel_edges,
)
from coread.operators.ranking import top_k
from coread.operators.reshaping import symmetrize_pairs
from coread.storage.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)

# Minimum modularity gain needed to run another iteration or level.
MIN_GAIN = 0.005

WEIGHT_UNITS = 10**6
MODULARITY_UNITS = 10**15


@dataclass(frozen=True)
class _CommunityAssignment:
    """A community assignment with its modularity and the estimated gain from further moves (``promise``).

    ``nodes`` holds each ``node`` with its ``degree``, current ``label`` and best candidate label (``favourite``).
    """

    nodes: DataFrame
    modularity: float
    promise: float


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign a community ``label`` to each ``node`` of materialized, undirected edges (``node1``, ``node2``, ``weight``).

    The initial communities are the connected components formed by each node's highest-weight edge.
    Modularity never drops below that of this initial assignment.
    """
    strongest_edges = top_k(
        symmetrize_pairs(edges), ["node1"], [F.desc("weight"), "node2"], 1
    )
    labels = connected_components(get_distinct_nodes(edges), strongest_edges)
    scaled_weight = F.ceil(
        F.col("weight") / edges.agg(F.max("weight")).scalar() * WEIGHT_UNITS
    )
    directed_edges, metrics = materialize_with_metrics(
        symmetrize_pairs(edges.withColumn("weight", scaled_weight)),
        total=F.sum("weight"),
    )
    if not metrics["total"]:
        return labels

    total_weight = float(metrics["total"])
    degrees = materialize(
        directed_edges.groupBy(F.col("node1").alias("node")).agg(
            F.sum("weight").alias("degree")
        )
    )

    def refine_labels(labels: DataFrame) -> _CommunityAssignment:
        return _optimize_modularity(
            directed_edges, materialize(degrees.join(labels, "node")), total_weight
        )

    levels = [refine_labels(labels)]
    coarse_edges = directed_edges
    edge_checkpoint = IterationCheckpoint()
    community_checkpoint = IterationCheckpoint()
    while len(levels) < 2 or levels[-1].modularity - levels[-2].modularity >= MIN_GAIN:
        by_community_pair = relabel_edges(coarse_edges, levels[-1].nodes).groupBy(
            "node1", "node2"
        )
        coarse_edges, _ = edge_checkpoint.advance(
            by_community_pair.agg(F.sum("weight").alias("weight"))
        )
        communities, _ = community_checkpoint.advance(
            levels[-1].nodes.groupBy("label").agg(F.sum("degree").alias("degree"))
        )
        levels.append(
            _optimize_modularity(
                coarse_edges,
                communities.withColumn("node", F.col("label")),
                total_weight,
                seed=len(levels),
            )
        )
    return refine_labels(follow([level.nodes for level in levels])).nodes.select(
        "node", "label"
    )


def _optimize_modularity(
    directed_edges: DataFrame, nodes: DataFrame, total_weight: float, seed: int = 0
) -> _CommunityAssignment:
    """Run the local moving phase until the estimated gain is below ``MIN_GAIN``, and return the best assignment."""
    best_checkpoint = IterationCheckpoint()
    trial_checkpoint = IterationCheckpoint()
    volume_checkpoint = IterationCheckpoint()
    best = _evaluate_assignment(
        directed_edges, nodes, total_weight, best_checkpoint, volume_checkpoint
    )
    move_fraction = 1.0
    iteration = 0
    while move_fraction * best.promise >= MIN_GAIN:
        can_move = (
            F.pmod(F.xxhash64("node", F.lit(f"{seed}.{iteration}")), F.lit(1024))
            < move_fraction * 1024
        )
        reassigned = best.nodes.withColumn(
            "label", F.when(can_move, F.col("favourite")).otherwise(F.col("label"))
        )
        trial = _evaluate_assignment(
            directed_edges,
            reassigned.select("node", "degree", "label"),
            total_weight,
            trial_checkpoint,
            volume_checkpoint,
        )
        if trial.modularity - best.modularity < MIN_GAIN:
            move_fraction /= 2
        if trial.modularity > best.modularity:
            best, best_checkpoint, trial_checkpoint = (
                trial,
                trial_checkpoint,
                best_checkpoint,
            )
        iteration += 1
    return best


def _evaluate_assignment(
    directed_edges: DataFrame,
    nodes: DataFrame,
    total_weight: float,
    checkpoint: IterationCheckpoint,
    volume_checkpoint: IterationCheckpoint,
) -> _CommunityAssignment:
    """Compute an assignment's modularity and find the adjacent community with the highest gain for each node."""
    degree = F.col("degree")
    is_self_loop = F.col("node1") == F.col("node2")
    is_current_community = F.col("option") == F.col("label")
    by_label = nodes.groupBy(F.col("label").alias("option"))
    volumes, _ = volume_checkpoint.advance(
        by_label.agg(
            F.sum(degree).alias("volume"), (F.count("*") == 1).alias("is_lone")
        )
    )
    community_edges = directed_edges.join(
        nodes.select("node", "label").toDF("node2", "option"), "node2"
    ).select(
        F.col("node1").alias("node"),
        "option",
        F.when(is_self_loop, 0).otherwise(F.col("weight")).alias("pull"),
        F.when(is_self_loop, F.col("weight")).otherwise(0).alias("inner"),
    )
    candidates = (
        community_edges.union(nodes.select("node", "label", F.lit(0), F.lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("pull").alias("pull"), F.sum("inner").alias("inner"))
        .join(volumes, "option")
        .join(nodes, "node")
    )
    volume_without_node = F.col("volume") - F.when(
        is_current_community, degree
    ).otherwise(0)
    gain = F.col("pull") / total_weight - (degree / total_weight) * (
        volume_without_node / total_weight
    )
    modularity_contribution = (F.col("pull") + F.col("inner")) / total_weight - (
        degree / total_weight
    ) * (F.col("volume") / total_weight)
    scored_nodes = candidates.groupBy("node", "degree", "label").agg(
        F.max(
            F.struct(gain, is_current_community, "option", "volume", "is_lone")
        ).alias("best"),
        F.bool_or(is_current_community & F.col("is_lone")).alias("is_lone"),
        (F.max(gain) - F.max(F.when(is_current_community, gain))).alias("promise"),
        F.max(F.when(is_current_community, modularity_contribution)).alias("share"),
    )
    has_higher_degree = F.struct(degree, "label") > F.struct(
        "best.volume", "best.option"
    )
    is_move_blocked = F.col("is_lone") & F.col("best.is_lone") & has_higher_degree
    scored_nodes = scored_nodes.withColumn(
        "favourite",
        F.when(is_move_blocked, F.col("label")).otherwise(F.col("best.option")),
    )
    checkpointed_nodes, metrics = checkpoint.advance(
        scored_nodes, modularity=_exact_sum("share"), promise=_exact_sum("promise")
    )
    return _CommunityAssignment(checkpointed_nodes, **metrics)


def _exact_sum(col_name: str) -> Column:
    return (
        F.sum(F.rint(F.col(col_name) * MODULARITY_UNITS).cast("long"))
        / MODULARITY_UNITS
    )
