"""Tests for reader recommendations, including code paths specific to highly active readers."""

from pyspark.sql import functions as F

from coread.recommend import readers
from tests.comparison import assert_rows
from tests.made_up import frame, memberships, make_skewed_reader_sets


def test_popular_recommendations_return_top_unread_books_even_for_crawlers(
    spark, monkeypatch
):
    monkeypatch.setattr(readers, "RANKS_PER_STRETCH", 7)
    readers_by_book = make_skewed_reader_sets(seed=2)
    ranked_books = sorted(
        readers_by_book, key=lambda book: (-len(readers_by_book[book]), book)
    )
    expected = [
        (reader, pos, book)
        for reader in set().union(*readers_by_book.values())
        for pos, book in enumerate(
            [book for book in ranked_books if reader not in readers_by_book[book]][:10],
            start=1,
        )
    ]
    counts_df = frame(
        spark,
        [(book, len(readers_by_book[book])) for book in ranked_books],
        "book string, n_readers long",
    )
    assert_rows(
        readers.recommend_popular_books(
            memberships(spark, readers_by_book), counts_df
        ).drop("n_readers"),
        expected,
    )


def test_neighbour_recommendations_ignore_float_error_in_ties_and_exclude_read_books(
    spark,
):
    neighbour_rows = [
        ("a", "z", 0.1),
        ("b", "z", 0.2),
        ("a", "y", 0.3),
        ("a", "b", 0.9),
    ]
    recommendations_df = readers.recommend_from_neighbours(
        memberships(spark, {"a": {"r"}, "b": {"r"}}),
        frame(spark, neighbour_rows, "book string, neighbour string, sim double"),
    )
    assert 0.1 + 0.2 > 0.3
    assert_rows(
        recommendations_df.select("pos", "book", "n_sources", "because_of"),
        [(1, "y", 1, "a"), (2, "z", 2, "b")],
    )


def test_candidate_expansion_distributes_large_input_partition_across_tasks(spark):
    reads_df = spark.range(0, 160_000, numPartitions=1).selectExpr(
        "id AS reader", "id % 10 AS book"
    )
    neighbours_df = spark.range(50).selectExpr(
        "id % 10 AS book", "id + 10 AS neighbour", "0.5D AS sim"
    )
    candidates_df = readers._expand_candidates(reads_df, F.broadcast(neighbours_df), ())
    rows_per_task = [
        row[1]
        for row in candidates_df.groupBy(F.spark_partition_id())
        .agg(F.count("sim"))
        .collect()
    ]
    assert sum(rows_per_task) == 800_000 and max(rows_per_task) < 120_000
