"""Tests that trained models are well formed and perform well on held-out reads."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coread.learning import continuation, queries, retrieval
from coread.learning.classifier import Classifier
from coread.learning.embeddings import embed_books
from coread.learning.factors import Factorization
from coread.learning.retrieval import recommend_from_factors
from coread.learning.segments import ConvergenceError, segment_readers
from coread.registry import with_shared_ctes
from coread.similarity.audiences import Audiences
from coread.sources.tables import Tables
from tests.comparison import as_rows, assert_rows, query_reference_rows, run_sql
from tests.made_up import frame, memberships, make_skewed_reader_sets

TRAINING_FILTER = "run_date = DATE '2019-07-22' AND n_days = 30"
TEST_WEEK_SQL = "SELECT DISTINCT reader, book FROM reads WHERE ds BETWEEN DATE '2019-07-23' AND DATE '2019-07-29'"


@pytest.fixture
def data_dir(sample_root):
    return f"{sample_root}/sf0.1"


def area_under_curve(positives, negatives):
    ranks = pd.Series([*positives, *negatives]).rank()[: len(positives)]
    return (ranks.mean() - (len(positives) + 1) / 2) / len(negatives)


def popularity_baseline(train_pairs):
    """Return (reader, book) pairs for the ten most popular books each reader has not read."""
    reader_counts = Counter(book for _, book in train_pairs)
    book_counts = Counter(reader for reader, _ in train_pairs)
    ranked_books = sorted(reader_counts, key=lambda book: (-reader_counts[book], book))
    return {
        (reader, book)
        for reader, n in book_counts.items()
        for book in [
            book for book in ranked_books[: n + 10] if (reader, book) not in train_pairs
        ][:10]
    }


def count_readers_with_hit(recommendations, test_pairs):
    return len({reader for reader, _ in recommendations & test_pairs})


def assert_full_lists(rows, train_pairs, k=10):
    """Assert that each reader gets ``k`` unread books (all of them if fewer remain) in descending score order."""
    books = {book for _, book in train_pairs}
    scores_by_reader = defaultdict(dict)
    for reader, pos, book, score in sorted(rows):
        assert (
            book in books and (reader, book) not in train_pairs and np.isfinite(score)
        )
        assert all(
            score <= previous_score
            for previous_score in scores_by_reader[reader].values()
        )
        scores_by_reader[reader][book] = score
        assert pos == len(scores_by_reader[reader])
    for reader, n_read in Counter(reader for reader, _ in train_pairs).items():
        assert len(scores_by_reader[reader]) == min(k, len(books) - n_read)


def test_factor_recommendations_predict_test_week_reads(spark, data_dir, tmp_path):
    rows = as_rows(
        queries.factor_model_recommendations(
            spark, data_dir, output=f"{tmp_path}/factors"
        )
    )
    train_pairs = set(
        query_reference_rows(
            f"SELECT reader, book FROM window_supported WHERE {TRAINING_FILTER}",
            data_dir,
        )
    )
    assert_full_lists(rows, train_pairs)
    recommendations = {(reader, book) for reader, _, book, _ in rows}
    test_pairs = set(query_reference_rows(TEST_WEEK_SQL, data_dir))
    assert len({book for _, book in recommendations}) > 100
    assert count_readers_with_hit(
        recommendations, test_pairs
    ) >= 0.7 * count_readers_with_hit(popularity_baseline(train_pairs), test_pairs)
    assert spark.read.parquet(f"{tmp_path}/factors").count() == sum(
        len(set(ids)) for ids in zip(*train_pairs)
    )


def test_hot_and_regular_reader_factors_match_least_squares_solution(spark):
    readers_by_book = make_skewed_reader_sets(seed=3)
    model = Factorization(n_iterations=1)
    rows = as_rows(
        model.fit(memberships(spark, readers_by_book).withColumn("weight", F.lit(1.0)))
    )
    vectors = {key: np.array(factors) for _, key, factors in rows}
    book_factors = np.stack([vectors[book] for book in readers_by_book])
    for reader in set().union(*readers_by_book.values()):
        read_book_factors = book_factors[
            [reader in readers for readers in readers_by_book.values()]
        ]
        normal_matrix = (
            book_factors.T @ book_factors
            + model.confidence * read_book_factors.T @ read_book_factors
            + model.regularization * len(read_book_factors) * np.eye(model.rank)
        )
        expected = np.linalg.solve(
            normal_matrix, (1 + model.confidence) * read_book_factors.sum(axis=0)
        )
        assert vectors[reader] == pytest.approx(expected, abs=1e-5)


def test_reader_is_shuffled_once_per_block_span(spark, monkeypatch):
    original_tiles = retrieval._tiles
    visited_spans = []

    def spy_tiles(readers, n_readers, read, books, spans):
        visited_spans.extend(spans)
        return original_tiles(readers, n_readers, read, books, spans)

    monkeypatch.setattr(retrieval, "_tiles", spy_tiles)
    # The vectors with the smallest norms score highest, so no block can be pruned.
    factors = [
        ("reader", "r", [-1.0]),
        *(("book", f"b{n}", [float(n)]) for n in range(1, 128)),
    ]
    factors_df = frame(spark, factors, "kind string, id string, factors array<float>")
    recommendations = recommend_from_factors(
        factors_df,
        Audiences.of(memberships(spark, {"b2": {"r"}, "b40": {"r"}}), 1),
        k=50,
        block_size=1,
    )
    unread = [n for n in range(1, 53) if n not in (2, 40)]
    assert_rows(
        recommendations,
        [("r", pos, f"b{n}", -float(n)) for pos, n in enumerate(unread, start=1)],
    )
    assert visited_spans == [0, 1, 3, 7, 15, 31, 63, 95]


@pytest.mark.parametrize("block_size", [64, 2048])
def test_factor_recommendations_match_brute_force_top_k(spark, block_size):
    rng = np.random.default_rng(1)
    readers_by_book = make_skewed_reader_sets(seed=1, n_books=600)
    for book in sorted(readers_by_book)[3:]:
        readers_by_book[book].add("has read nearly all")
    books = sorted(readers_by_book)
    readers = sorted(set().union(*readers_by_book.values()))
    # Small integer factors produce exact ties, and one reader has a zero vector.
    vectors = {
        key: rng.integers(-2, 3, 4) * rng.choice([1.0, 1.0, 1.0, 3.0])
        for key in books + readers
    }
    vectors[readers[-1]] *= 0
    factors = [
        (kind, key, vectors[key])
        for kind, keys in (("book", books), ("reader", readers))
        for key in keys
    ]
    expected = []
    for reader in readers:
        ranking = sorted(
            (-vectors[reader] @ vectors[book], book)
            for book in books
            if reader not in readers_by_book[book]
        )
        expected += [
            (reader, pos, book, -float(neg_score))
            for pos, (neg_score, book) in enumerate(ranking[:10], start=1)
        ]
    factors_df = frame(spark, factors, "kind string, id string, factors array<float>")
    assert len(books) > 500
    assert_rows(
        recommend_from_factors(
            factors_df,
            Audiences.of(memberships(spark, readers_by_book), 1),
            block_size=block_size,
        ),
        expected,
    )


def test_similar_books_have_similar_embeddings(spark, data_dir):
    rows = as_rows(queries.book_embeddings(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        query_reference_rows("FROM recent_books", data_dir)
    )
    vectors = {book: np.array(embedding) for book, _, embedding in rows}
    assert all(
        len(vector) == 32 and abs(np.linalg.norm(vector) - 1) < 1e-5
        for vector in vectors.values()
    )

    rng, books = random.Random(1), sorted(vectors)
    similar_pairs = query_reference_rows(
        "SELECT book1, book2 FROM recent_pairs WHERE book1 < book2 AND sim >= 0.1",
        data_dir,
    )
    random_pairs = [rng.sample(books, 2) for _ in range(5000)]
    cosine_sims = (
        [vectors[book1] @ vectors[book2] for book1, book2 in pairs]
        for pairs in (similar_pairs, random_pairs)
    )
    assert area_under_curve(*cosine_sims) >= 0.85


@pytest.mark.parametrize(
    ("regularization", "is_learned"), [(0.05, True), (1e30, False)]
)
def test_embeds_books_without_context_and_logs_collapsed_vectors(
    spark, caplog, regularization, is_learned
):
    first_reads = memberships(spark, {"a": {"x"}, "b": {"y"}}).withColumn(
        "started_at", F.lit(None).cast("timestamp")
    )
    model = Factorization(rank=4, n_iterations=2, regularization=regularization)
    rows = as_rows(
        embed_books(Audiences.of(first_reads, min_readers=1), model).select(
            "embedding", "is_learned"
        )
    )
    assert [(np.linalg.norm(vector), flag) for vector, flag in rows] == [
        (pytest.approx(1), is_learned)
    ] * 2
    assert ("2 books vanished" in caplog.text) != is_learned


def test_segmentation_raises_when_not_converged(spark):
    categories_by_reader = {"x": "a", "y": "aaaaabbbb", "z": "aaaabbbbb"}
    reads = frame(
        spark,
        [
            (reader, category)
            for reader, categories in categories_by_reader.items()
            for category in categories
        ],
        "reader string, category string",
    )
    with pytest.raises(ConvergenceError):
        segment_readers(reads, k=2, max_steps=1)
    assert_rows(
        segment_readers(reads, k=2).readers, [("x", 1, 0), ("y", 9, 1), ("z", 9, 1)]
    )


def test_segments_converge_with_inertia_no_worse_than_top_category_baseline(
    spark, data_dir, tmp_path
):
    reads = run_sql(
        with_shared_ctes(
            "SELECT reader, category FROM recent_members JOIN catalog USING (book)"
        ),
        data_dir,
    )
    counts = (
        reads.to_pandas().query("category != ''").value_counts().unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = (
        queries.reader_segments(spark, data_dir, output=f"{tmp_path}/profiles")
        .toArrow()
        .to_pandas()
    )
    assignments = assignments.set_index("reader", verify_integrity=True).sort_index()
    assert assignments["n_books"].to_dict() == counts.sum(axis=1).to_dict() and set(
        assignments["segment"]
    ) == set(range(8))

    def compute_inertia(segments):
        return (
            ((profiles - profiles.groupby(segments).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = profiles.groupby(assignments["segment"]).mean()
    top_categories = profiles.idxmax(axis=1)
    nearest_segments = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert np.mean(nearest_segments == assignments["segment"]) >= 0.98
    assert compute_inertia(assignments["segment"]) <= compute_inertia(
        top_categories.where(
            top_categories.isin(top_categories.value_counts().index[:7]), ""
        )
    )
    for segment, n_readers, category, mean_share in as_rows(
        spark.read.parquet(f"{tmp_path}/profiles")
    ):
        assert n_readers == sum(
            assignments["segment"] == segment
        ) and mean_share == pytest.approx(centroids[category][segment])


def test_continuation_model_predicts_held_out_week(spark, data_dir, tmp_path):
    rows = as_rows(
        queries.continue_reading_model(spark, data_dir, output=str(tmp_path))
    )
    labels_sql = """
        SELECT reader, book, min(ds), coalesce(list(DISTINCT ds ORDER BY ds)[2] - min(ds) <= 7, false)
        FROM reads GROUP BY reader, book HAVING min(ds) BETWEEN DATE '2019-07-18' AND DATE '2019-07-24'
    """
    assert sorted(row[:4] for row in rows) == sorted(
        query_reference_rows(labels_sql, data_dir)
    )
    positive_scores, negative_scores = (
        [row[4] for row in rows if row[3] is label] for label in (True, False)
    )
    assert area_under_curve(positive_scores, negative_scores) >= 0.65
    assert np.mean(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores) / len(rows), abs=0.05
    )
    assert tuple(Classifier.load(spark, str(tmp_path)).weights) == continuation.FEATURES


def test_continuation_features_do_not_leak_future_data(spark, untidy_dir):
    reads = Tables(spark, untidy_dir).reads(fields=continuation.READ_FIELDS)
    cutoff_date = date(2019, 7, 1)

    def build_features(known_reads):
        return (
            continuation.build_continuation_examples(known_reads)
            .where(F.col("first_ds") <= cutoff_date)
            .drop("continued")
        )

    assert_rows(
        build_features(reads.where(F.col("ds") <= cutoff_date)),
        as_rows(build_features(reads)),
    )


def test_classifier_trained_on_single_class_predicts_smoothed_rate(spark):
    examples = frame(spark, [(1.0, True), (2.0, True)], "x double, y boolean")
    assert_rows(
        examples.select(Classifier.fit(examples, ["x"], "y").probability()),
        [(0.75,)] * 2,
    )


def test_reranker_beats_each_baseline_on_test_week(spark, data_dir):
    rows = as_rows(
        queries.candidate_reranker(spark, data_dir, run_date=date(2019, 7, 22))
    )
    recommendations = {(reader, book) for reader, _, book, _, _ in rows}
    test_pairs = set(query_reference_rows(TEST_WEEK_SQL, data_dir))
    train_pairs = set(
        query_reference_rows(
            f"SELECT reader, book FROM window_members WHERE {TRAINING_FILTER}", data_dir
        )
    )
    assert (
        len(recommendations)
        == len(rows)
        == 10 * len({reader for reader, _ in train_pairs})
        and not recommendations & train_pairs
    )
    neighbour_baseline = set(
        query_reference_rows(
            f"SELECT reader, book FROM window_lists WHERE {TRAINING_FILTER} AND n_neighbours = 20",
            data_dir,
        )
    )
    for baseline in (neighbour_baseline, popularity_baseline(train_pairs)):
        assert count_readers_with_hit(
            recommendations, test_pairs
        ) > count_readers_with_hit(baseline, test_pairs)
