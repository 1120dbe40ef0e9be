"""Similarity lookups for selected books, without computing the full similarity matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.operators.gathering import collect_sorted_sets
from coread.operators.matrix import with_zeros
from coread.operators.pairing import tiled_join
from coread.operators.reshaping import symmetrize_pairs, add_column_suffix
from coread.similarity.audiences import Audiences
from coread.similarity.pairs import PAIR_COLUMNS, with_jaccard
from coread.storage.scratch import materialize


def join_pair_books(pairs: DataFrame, books: DataFrame) -> DataFrame:
    """Inner join ``pairs`` to ``books`` on both ``book1`` and ``book2``, adding each book's columns."""
    return pairs.join(add_column_suffix(books, "1"), "book1").join(
        add_column_suffix(books, "2"), "book2"
    )


def common_readers(audiences: Audiences, pairs: DataFrame) -> DataFrame:
    """Return one row per pair and shared ``reader``. ``pairs`` should be materialized and have ``PAIR_COLUMNS``.

    Each pair is probed from the book with fewer readers, so the smaller audience bounds the cost even for bestsellers.
    """
    first_is_smaller = F.col("n_readers1") <= F.col("n_readers2")
    probes = pairs.withColumn(
        "book", F.when(first_is_smaller, F.col("book1")).otherwise(F.col("book2"))
    )
    members = audiences.memberships.select(*audiences.by_book, "reader")
    return (
        tiled_join(probes, members, audiences.by_book)
        .withColumn(
            "book", F.when(first_is_smaller, F.col("book2")).otherwise(F.col("book1"))
        )
        .join(members, members.columns, "left_semi")
        .drop("book")
    )


def count_shared_readers(audiences: Audiences, pairs: DataFrame) -> DataFrame:
    """Count :func:`common_readers` per distinct pair as ``n_shared``, omitting pairs that have none."""
    return (
        common_readers(audiences, pairs)
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("n_shared"))
    )


def normalize_requested_pairs(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null requested pairs, normalized so that ``book1`` <= ``book2``."""
    valid_requests = requests.dropna(subset=["book1", "book2"])
    return (
        valid_requests.select(F.least("book1", "book2"), F.greatest("book1", "book2"))
        .toDF("book1", "book2")
        .distinct()
    )


def join_request_scores(
    requests: DataFrame, scores: DataFrame, score_column: str
) -> DataFrame:
    """Add ``score_column`` to each request from its :func:`normalize_requested_pairs` pair, defaulting to 0.0."""
    symmetric_scores = materialize(
        symmetrize_pairs(scores.select("book1", "book2", score_column)).distinct()
    )
    scored_requests = requests.join(symmetric_scores, ["book1", "book2"], "left")
    return scored_requests.select(
        *requests.columns, F.coalesce(score_column, F.lit(0.0)).alias(score_column)
    )


def score_pairs(audiences: Audiences, requests: DataFrame) -> DataFrame:
    """Add ``sim`` to each (``book1``, ``book2``) request; it is 0.0 unless both books are supported."""
    pairs = materialize(
        join_pair_books(normalize_requested_pairs(requests), audiences.books)
    )
    return join_request_scores(
        requests, with_jaccard(count_shared_readers(audiences, pairs)), "sim"
    )


def find_similar_books(audiences: Audiences, query_books: DataFrame) -> DataFrame:
    """Return all pairs of supported books that have a positive ``sim`` and whose ``book1`` is in ``query_books``."""
    members = audiences.supported()
    query_members = members.join(query_books, "book", "left_semi")
    matches = tiled_join(
        add_column_suffix(query_members, "1", ["reader"]),
        add_column_suffix(members, "2", ["reader"]),
        ["reader"],
    )
    counts = matches.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("n_shared"))
    return with_jaccard(counts).select("book1", "book2", "sim")


def one_vs_all(audiences: Audiences, query_books: DataFrame) -> DataFrame:
    """Return the dense form of :func:`find_similar_books`, covering every supported book and including zeros."""
    books = audiences.books.select("book")
    supported_query_books = books.join(query_books, "book", "left_semi")
    return with_zeros(
        find_similar_books(audiences, query_books),
        supported_query_books.toDF("book1"),
        books.toDF("book2"),
    )


def one_vs_all_nested(audiences: Audiences, query_books: DataFrame) -> DataFrame:
    """Collect :func:`one_vs_all` into one ``scores`` array of (``book``, ``sim``) structs per ``book1``."""
    cell = F.struct(F.col("book2").alias("book"), "sim").alias("cell")
    cells = one_vs_all(audiences, query_books).select("book1", cell)
    return collect_sorted_sets(cells, ["book1"], "cell").withColumnRenamed(
        "values", "scores"
    )
