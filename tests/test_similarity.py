"""Check the hub, threshold and tag optimizations against brute-force results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coread.operators.reshaping import union_all
from coread.recommend.tags import find_tag_neighbours
from coread.registry import get_reference_sql
from coread.similarity import queries
from coread.similarity.audiences import Audiences
from coread.similarity.hubs import HubEncodedAudiences
from coread.similarity.lookup import one_vs_all_nested
from coread.similarity.neighbours import find_nearest_neighbours
from coread.similarity.pairs import similarity_table
from coread.similarity.threshold import find_similar_pairs
from tests.comparison import (
    assert_rows,
    assert_same_table,
    query_reference_rows,
    run_sql,
)
from tests.made_up import (
    frame,
    memberships,
    make_skewed_reader_sets,
    brute_force_similarities,
)


def brute_force_neighbours(readers_by_book, min_readers, k):
    candidates_by_book = defaultdict(list)
    for (book1, book2), sim in brute_force_similarities(
        readers_by_book, min_readers
    ).items():
        candidates_by_book[book1].append((-sim, book2))
        candidates_by_book[book2].append((-sim, book1))
    return [
        (
            book,
            pos,
            neighbour,
            len(readers_by_book[book] & readers_by_book[neighbour]),
            -neg_sim,
        )
        for book, candidates in candidates_by_book.items()
        for pos, (neg_sim, neighbour) in enumerate(sorted(candidates)[:k], start=1)
    ]


def test_similarity_requires_ten_readers_per_book_and_one_shared_reader(spark):
    def make_readers(first, last):
        return {f"r{i}" for i in range(first, last + 1)}

    readers_by_book = {
        "nine": make_readers(1, 9),
        "ten": make_readers(1, 10),
        "wide": make_readers(6, 20),
        "apart": make_readers(30, 39),
    }
    expected = [("ten", "wide", 5, 0.25), ("wide", "ten", 5, 0.25)]
    expected += [
        (book, book, len(readers_by_book[book]), 1.0)
        for book in ("ten", "wide", "apart")
    ]
    assert_rows(
        similarity_table(Audiences.of(memberships(spark, readers_by_book))), expected
    )


@pytest.mark.parametrize(("n_crawlers", "k"), [(1, 3), (4, 2), (4, 20), (14, 5)])
def test_neighbours_with_hub_encoding_match_brute_force(spark, n_crawlers, k):
    readers_by_book = make_skewed_reader_sets(
        seed=n_crawlers + k, n_books=120, n_crawlers=n_crawlers
    )
    result_df = find_nearest_neighbours(
        Audiences.of(memberships(spark, readers_by_book), min_readers=1),
        k,
        hub_books=10,
    )
    assert_rows(result_df, brute_force_neighbours(readers_by_book, 1, k))


def test_hub_readers_alone_do_not_generate_pairs(spark):
    readers_by_book = {f"b{i:03d}": {f"crawler{i % 30}", "null"} for i in range(600)}
    for book in ("b000", "b030"):
        readers_by_book[book].add("person")
    hub_encoded = HubEncodedAudiences.of(
        Audiences.of(memberships(spark, readers_by_book), 1),
        hubs_per_book=2,
        hub_books=10,
    )
    assert_rows(
        hub_encoded.counted_pairs().select("book1", "book2", "n_shared"),
        [("b000", "b030", 3)],
    )


def test_hubs_and_neighbours_are_computed_per_scope(spark):
    regions = {
        "north": make_skewed_reader_sets(1),
        "south": make_skewed_reader_sets(2, n_crawlers=1),
        "west": make_skewed_reader_sets(3, 9),
    }
    df = union_all(
        *(
            memberships(spark, reader_sets).withColumn("region", F.lit(region))
            for region, reader_sets in regions.items()
        )
    )
    result_df = find_nearest_neighbours(
        Audiences.of(df, min_readers=3, scope=["region"]), k=4, hub_books=10
    )
    assert_rows(
        result_df,
        [
            (region, *row)
            for region, reader_sets in regions.items()
            for row in brute_force_neighbours(reader_sets, 3, 4)
        ],
    )


def test_outputs_are_partitioned_by_region(spark, untidy_dir, tmp_path):
    queries.region_book_similarity(spark, untidy_dir, output=str(tmp_path))
    book_readers_sql = """
        SELECT book, list(DISTINCT reader ORDER BY reader) FROM reads
        WHERE userarea = '2' AND ds BETWEEN DATE '2019-05-01' AND DATE '2019-07-29' GROUP BY book
    """
    assert_rows(
        spark.read.parquet(f"{tmp_path}/book_readers/userarea=2"),
        query_reference_rows(book_readers_sql, untidy_dir),
    )
    assert (tmp_path / "similarity" / "userarea=2").is_dir()


@pytest.mark.parametrize("threshold", [0.1, 1 / 3, 0.5, 0.8, 1.0])
def test_prefix_filtering_matches_brute_force(spark, threshold):
    readers_by_book = make_skewed_reader_sets(seed=5, n_books=150)
    expected = [
        (*pair, sim)
        for pair, sim in brute_force_similarities(readers_by_book, 1).items()
        if sim >= threshold
    ]
    assert any(sim == threshold for _, _, sim in expected)
    result_df = find_similar_pairs(
        Audiences.of(memberships(spark, readers_by_book), min_readers=1), threshold
    )
    assert_rows(result_df.select("book1", "book2", "sim"), expected)


def test_nested_scores_include_all_books_with_minimum_support(spark):
    audiences = Audiences.of(
        memberships(
            spark, {"a": set("xy"), "b": set("xyzw"), "c": set("uv"), "d": set("x")}
        ),
        2,
    )
    nested_df = one_vs_all_nested(
        audiences, frame(spark, zip(["a", "a", "d", None]), "book string")
    )
    assert_rows(
        nested_df,
        [
            (
                "a",
                [
                    {"book": "a", "sim": 1.0},
                    {"book": "b", "sim": 0.5},
                    {"book": "c", "sim": 0.0},
                ],
            )
        ],
    )


def test_exploded_nested_query_matches_flat_query(spark, untidy_dir):
    exploded_df = queries.one_vs_all_lists(spark, untidy_dir).select(
        "featured", F.inline("scores")
    )
    assert_same_table(
        exploded_df,
        run_sql(get_reference_sql(queries.one_vs_all_similarity), untidy_dir),
    )


@pytest.mark.parametrize("max_subset_tags", [0, 3, 8])
def test_subset_and_single_tag_neighbours_match_brute_force(spark, max_subset_tags):
    rng = random.Random(3)

    def sample_tags():
        return sorted(set(rng.choices("aaaabbcdefgh", k=rng.randint(1, 6))))

    books = [(f"cold{i}", sample_tags()) for i in range(60)]
    targets = [(f"warm{i}", sample_tags(), rng.randint(10, 12)) for i in range(90)]
    expected = []
    for book, tags in books:
        ranked = sorted(
            (
                -len({*tags} & {*target_tags}) / len({*tags, *target_tags}),
                -n_readers,
                target,
            )
            for target, target_tags, n_readers in targets
        )
        expected += [
            (book, pos, target, -neg_sim)
            for pos, (neg_sim, _, target) in enumerate(ranked[:4], start=1)
            if neg_sim
        ]
    result_df = find_tag_neighbours(
        frame(spark, books, "book string, tags array<string>"),
        frame(spark, targets, "book string, tags array<string>, n_readers long"),
        k=4,
        max_subset_tags=max_subset_tags,
    )
    assert_rows(result_df, expected)
