"""Named queries on the published similarity graph and on graphs derived from the event log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import LIST_LENGTH, MONTH_DAYS, RUN_DATE
from coread.functions.scores import score_sort_key
from coread.graph.bundles import find_frequent_itemsets
from coread.graph.communities import find_communities
from coread.graph.components import (
    connected_components,
    canonicalize_labels,
    get_distinct_nodes,
)
from coread.graph.core import find_bipartite_core
from coread.graph.identities import stitch_identities
from coread.graph.walks import TransitionMatrix
from coread.graph.waves import heaviest_label, smallest_label, propagate_labels
from coread.operators.ranking import top_k
from coread.operators.reshaping import symmetrize_pairs
from coread.sources.tables import Tables
from coread.storage.scratch import materialize

STRONG_LINK_THRESHOLD = 0.1

WALK_STEPS = 10
WALK_LIST_LENGTH = 50
PROBABILITY_DECIMALS = 12


def book_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster books into connected components over strong similarity links, each identified by its smallest key."""
    edges = _book_edges(Tables(spark, data_dir))
    labels = connected_components(
        get_distinct_nodes(edges),
        edges.filter(F.col("weight") >= STRONG_LINK_THRESHOLD),
    )
    return canonicalize_labels(labels).toDF("book", "cluster_id", "n_books")


def book_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities for themed shelves using only similarity links, then add each book's category."""
    tables = Tables(spark, data_dir)
    communities = (
        canonicalize_labels(find_communities(_book_edges(tables)))
        .drop("size")
        .toDF("book", "community")
    )
    return communities.join(tables.catalog("category"), "book", "left").fillna(
        "", ["category"]
    )


def book_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each book's weighted PageRank in the similarity graph."""
    return (
        TransitionMatrix(_book_edges(Tables(spark, data_dir)))
        .page_rank()
        .toDF("book", "n_links", "score")
    )


def featured_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 books for each featured book, ranked by random walk with restart on the similarity graph."""
    tables = Tables(spark, data_dir)
    visits = TransitionMatrix(_book_edges(tables)).from_starts(
        tables.featured().toDF("node"), WALK_STEPS
    )
    candidates = visits.filter(
        (F.col("node") != F.col("start")) & (F.col("probability") > 0)
    )
    by_probability = score_sort_key(F.col("probability"), PROBABILITY_DECIMALS).desc()
    top_candidates = top_k(
        candidates, ["start"], [by_probability, "node"], WALK_LIST_LENGTH
    )
    return top_candidates.select(
        F.col("start").alias("featured"),
        "pos",
        F.col("node").alias("book"),
        "probability",
    )


def recommendation_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest hops from a featured book to each book via recommendation lists, or null if unreachable."""
    tables = Tables(spark, data_dir)
    edges = _book_edges(tables)
    recommendations = materialize(
        top_k(
            symmetrize_pairs(edges), ["node1"], [F.desc("weight"), "node2"], LIST_LENGTH
        )
    )
    seeds = tables.featured().distinct().select("book", "book").toDF("node", "label")
    distances = get_distinct_nodes(recommendations).join(
        propagate_labels(recommendations, seeds, smallest_label), "node", "left"
    )
    return distances.select("node", "wave", "label").toDF("book", "hops", "start_book")


def category_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every linked book's category, propagating from strongly similar books where the catalog has none."""
    tables = Tables(spark, data_dir)
    edges = _book_edges(tables)
    seeds = (
        tables.catalog("category").filter(F.col("category") != "").toDF("node", "label")
    )
    labels = propagate_labels(
        symmetrize_pairs(edges.filter(F.col("weight") >= STRONG_LINK_THRESHOLD)),
        seeds,
        heaviest_label,
    )
    return (
        get_distinct_nodes(edges)
        .join(labels, "node", "left")
        .toDF("book", "category", "round_no")
    )


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each person's or household's accounts and devices, which the default reader id counts separately."""
    return stitch_identities(Tables(spark, data_dir).log())


def dense_reading_core(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the core of recent memberships with at least ten readers per book and three books per reader."""
    return find_bipartite_core(
        Tables(spark, data_dir).memberships(Days.ending(run_date, MONTH_DAYS))
    )


def frequent_book_sets(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find all book itemsets shared by at least ten recent readers, for building bundles larger than pairs."""
    itemsets = find_frequent_itemsets(
        Tables(spark, data_dir).memberships(Days.ending(run_date, MONTH_DAYS))
    )
    return itemsets.select("books", F.size("books").alias("n_books"), "n_readers")


def _book_edges(tables: Tables) -> DataFrame:
    return tables.links().toDF("node1", "node2", "weight")
