import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from coread.graph import queries, walks
from coread.graph.bundles import find_frequent_itemsets
from coread.graph.communities import find_communities
from coread.graph.components import connected_components, canonicalize_labels
from tests.comparison import as_rows, assert_rows, query_reference_rows
from tests.made_up import frame, memberships, make_skewed_reader_sets

EDGES_SCHEMA = "node1 string, node2 string, weight double"


def reference_page_rank(directed_edges):
    nodes = sorted({src for src, _, _ in directed_edges})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in directed_edges:
        weights[nodes.index(dst), nodes.index(src)] = weight
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return zip(nodes, np.count_nonzero(weights, axis=0).tolist(), scores.tolist())


def modularity(edges, community_by_node):
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for node1, node2, weight in edges:
        volumes[community_by_node[node1]] += weight
        volumes[community_by_node[node2]] += weight
    internal_weight = sum(
        weight
        for node1, node2, weight in edges
        if community_by_node[node1] == community_by_node[node2]
    )
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("max_edges_in_task", [0, 100, 1000])
def test_connected_components_of_long_chain_star_and_isolated_node(
    spark, max_edges_in_task
):
    chain = [f"c{i:03d}" for i in random.Random(1).sample(range(200), 200)]
    star = [f"s{i:02d}" for i in range(50)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        ("lone", "lone"),
    ]
    nodes = frame(spark, zip([*chain, *star, "lone"]), "node string")
    components = canonicalize_labels(
        connected_components(
            nodes, frame(spark, edges, "node1 string, node2 string"), max_edges_in_task
        )
    )
    assert_rows(
        components,
        [
            (node, min(component), len(component))
            for component in (chain, star, ["lone"])
            for node in component
        ],
    )


def test_centrality_matches_exact_page_rank(spark, untidy_dir):
    directed_edges = query_reference_rows("FROM links", untidy_dir)
    assert_rows(
        queries.book_centrality(spark, untidy_dir),
        reference_page_rank(directed_edges),
        tolerance=1e-7,
    )


def test_random_walk_probabilities_when_every_step_is_materialized(spark, monkeypatch):
    monkeypatch.setattr(walks, "MAX_ARCS_IN_TASK", 1)
    transitions = walks.TransitionMatrix(
        frame(spark, [("a", "b", 0.75), ("a", "c", 0.25)], EDGES_SCHEMA)
    )
    probabilities = transitions.from_starts(
        frame(spark, zip(["a", "unlinked"]), "node string"), n_steps=2
    )
    neighbour_prob = 0.15 * 0.85
    assert_rows(
        probabilities,
        [
            ("a", "a", 1 - neighbour_prob),
            ("a", "b", 0.75 * neighbour_prob),
            ("a", "c", 0.25 * neighbour_prob),
        ],
    )


def test_recovers_planted_communities_deterministically_despite_hub_node(spark):
    rng = random.Random(2)
    planted = {f"b{i:02d}": i % 4 for i in range(80)}
    edges = [
        (book1, book2, rng.uniform(0.05, 0.3))
        for book1, book2 in combinations(planted, 2)
        if rng.random() < (0.5 if planted[book1] == planted[book2] else 0.02)
    ]
    edges += [(book, "bestseller", 0.02) for book in planted]
    detected = dict(as_rows(find_communities(frame(spark, edges, EDGES_SCHEMA))))
    assert (
        modularity(edges, detected)
        >= modularity(edges, planted | {"bestseller": 0}) - 0.01
    )
    assert (
        dict(as_rows(find_communities(frame(spark, reversed(edges), EDGES_SCHEMA))))
        == detected
    )


@pytest.mark.parametrize("tables", ["sample", "untidy"])
def test_communities_have_higher_modularity_than_categories(
    spark, sample_root, untidy_dir, tables
):
    data_dir = f"{sample_root}/sf0.01" if tables == "sample" else untidy_dir
    rows = as_rows(queries.book_communities(spark, data_dir))
    edges = query_reference_rows("FROM links WHERE book < other", data_dir)
    communities, categories = (
        {row[0]: row[column] for row in rows} for column in (1, 2)
    )
    linked_books = query_reference_rows(
        "SELECT book, coalesce(category, '') FROM linked_books LEFT JOIN catalog USING (book)",
        data_dir,
    )
    assert len(rows) == len(linked_books) and categories == dict(linked_books)
    assert all(
        communities[label] == label <= book for book, label in communities.items()
    )
    assert modularity(edges, communities) > modularity(edges, categories)


@pytest.mark.parametrize("limits", [{}, {"max_branch_rows": 30, "hub_books": 10}])
def test_join_based_and_in_task_itemset_mining_match_brute_force(spark, limits):
    readers_by_book = make_skewed_reader_sets(seed=4, n_books=25)
    expected, readers_by_itemset = [], {
        (book,): readers for book, readers in readers_by_book.items()
    }
    while readers_by_itemset:
        readers_by_itemset = {
            (*books, book): readers & readers_by_book[book]
            for books, readers in readers_by_itemset.items()
            for book in readers_by_book
            if book > books[-1] and len(readers & readers_by_book[book]) >= 5
        }
        expected += [
            (list(books), len(readers)) for books, readers in readers_by_itemset.items()
        ]
    assert max(len(books) for books, _ in expected) >= 5
    assert_rows(
        find_frequent_itemsets(
            memberships(spark, readers_by_book), min_readers=5, **limits
        ),
        expected,
    )


def test_finds_all_itemsets_of_dense_input_without_partition_skew(spark):
    readers_by_book = {
        f"b{book:02d}": {f"r{reader}" for reader in range(10)} for book in range(20)
    }
    itemsets = find_frequent_itemsets(memberships(spark, readers_by_book)).filter(
        F.col("n_readers") == 10
    )
    partition_counts = as_rows(itemsets.groupBy(F.spark_partition_id()).count())
    assert max(n for _, n in partition_counts) < 0.2 * 1_048_555
    assert_rows(
        itemsets.distinct().groupBy(F.size("books")).count(),
        [(size, math.comb(20, size)) for size in range(2, 21)],
    )
    assert sum(n for _, n in partition_counts) == 1_048_555


def test_communities_keep_merging_while_modularity_improves(spark):
    ring_edges = [
        (f"b{i:03d}", f"b{(i + 1) % 400:03d}", 1 - i % 2 / 100) for i in range(400)
    ]
    assert (
        modularity(
            ring_edges,
            dict(as_rows(find_communities(frame(spark, ring_edges, EDGES_SCHEMA)))),
        )
        >= 0.88
    )
