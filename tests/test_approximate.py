"""Tests that approximate results stay within their error bounds."""

import math
import random
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from coread.approximate import neighbours, queries, sketches
from coread.approximate.neighbours import SearchConfig, find_approx_neighbours
from coread.approximate.sampling import sample_books
from coread.days import Days
from coread.similarity.audiences import Audiences
from tests.comparison import as_rows, assert_rows, query_reference_rows
from tests.made_up import (
    frame,
    memberships,
    make_skewed_reader_sets,
    brute_force_similarities,
)


@pytest.fixture(params=["sample", "untidy"])
def data_dir(request, sample_root, untidy_dir):
    return f"{sample_root}/sf0.1" if request.param == "sample" else untidy_dir


def assert_approximate_top_k(rows, exact_sims, k):
    """Assert that the neighbour lists are correctly ranked and close to the exact top ``k``.

    ``rows`` holds (book, pos, neighbour, sim) tuples; ``exact_sims`` maps every directed pair to its similarity.
    """
    neighbours_by_book = defaultdict(list)
    exact_scores_by_book = defaultdict(list)
    for book, pos, neighbour, sim in sorted(rows):
        neighbours_by_book[book].append((-sim, neighbour))
        assert (
            sim == exact_sims[book, neighbour]
            and pos == len(neighbours_by_book[book]) <= k
        )
    for (book, _), sim in exact_sims.items():
        exact_scores_by_book[book].append(sim)
    assert all(ranked == sorted(set(ranked)) for ranked in neighbours_by_book.values())
    assert sum(row[3] for row in rows) >= 0.95 * sum(
        sum(sorted(scores)[-k:]) for scores in exact_scores_by_book.values()
    )
    assert sum(
        -neighbours_by_book[book][0][0] == max(scores)
        for book, scores in exact_scores_by_book.items()
    ) >= 0.95 * len(exact_scores_by_book)


def test_rolling_readers(spark, data_dir):
    exact_counts = query_reference_rows(
        """
        SELECT run_date::DATE, book, count(DISTINCT reader)
        FROM generate_series(DATE '2019-07-01', DATE '2019-07-29', INTERVAL 1 DAY) AS dates (run_date)
        JOIN reads ON ds BETWEEN run_date::DATE - 29 AND run_date::DATE
        GROUP BY ALL
        """,
        data_dir,
    )
    estimates = {
        (day, book): n
        for day, book, n in as_rows(queries.approx_rolling_readers(spark, data_dir))
    }
    assert estimates == {
        (day, book): pytest.approx(n, rel=0.05) for day, book, n in exact_counts
    }


def test_sketches_stay_accurate_at_high_cardinality(spark):
    """Book 0 has readers 0 to 59,999 and book 1 has 30,000 to 89,999, spread over three days."""
    days = Days.ending(date(2019, 7, 3), 3)
    reads = spark.range(120_000).select(
        (F.col("id") % 2).alias("book"),
        (F.floor(F.col("id") / 2) + F.col("id") % 2 * 30_000)
        .cast("string")
        .alias("reader"),
        F.date_add(F.lit(days.first), (F.col("id") % 3).cast("int")).alias("ds"),
    )

    def estimate_rolling_counts(df):
        return sketches.estimate_rolling_readers(
            sketches.build_reader_sketches(df, ["ds", "book"]), days, 2
        )

    estimates = as_rows(estimate_rolling_counts(reads))
    assert all(
        n == pytest.approx(20_000 if day == days.first else 40_000, rel=0.05)
        for day, _, n in estimates
    )
    assert_rows(estimate_rolling_counts(reads.union(reads).repartition(3)), estimates)

    book_sketches = sketches.build_supported_book_sketches(reads)
    assert all(len(sketch) < 9000 for _, sketch in as_rows(book_sketches))
    scores = sketches.estimate_similarity(
        frame(spark, [(0, 1), (1, 1)], "book1 long, book2 long"), book_sketches
    )
    assert sorted(as_rows(scores)) == [
        (0, 1, pytest.approx(1 / 3, abs=0.05)),
        (1, 1, 1.0),
    ]


def test_pair_scores(spark, data_dir):
    reference_sql = "SELECT request_id, sim FROM pair_requests LEFT JOIN recent_pairs USING (book1, book2)"
    exact_sims = dict(query_reference_rows(reference_sql, data_dir))
    estimates = as_rows(
        queries.approx_pair_scores(spark, data_dir).select("request_id", "est_sim")
    )
    assert len(estimates) == len(exact_sims)
    for request_id, estimate in estimates:
        sim = exact_sims[request_id] or 0.0
        assert abs(estimate - sim) <= 0.2 * math.sqrt(sim * (1 - sim))


def test_similar_pairs(spark, data_dir):
    audiences = query_reference_rows(
        "SELECT book, list(reader) FROM reads GROUP BY book", data_dir
    )
    exact_sims = brute_force_similarities(
        {book: set(readers) for book, readers in audiences}, 10
    )
    estimates = {
        (book1, book2): sim
        for book1, book2, sim in as_rows(queries.approx_similar_pairs(spark, data_dir))
    }
    high_sim_pairs = {pair for pair, sim in exact_sims.items() if sim >= 0.3}
    assert high_sim_pairs and len(high_sim_pairs - set(estimates)) <= 0.02 * len(
        high_sim_pairs
    )
    assert all(
        exact_sims[pair] >= 0.1 and abs(exact_sims[pair] - sim) <= 0.1
        for pair, sim in estimates.items()
    )


def test_top_neighbours(spark, data_dir):
    pairs = query_reference_rows(
        "SELECT book1, book2, sim FROM window_pairs WHERE n_days = 90 AND book1 <> book2",
        data_dir,
    )
    exact_sims = {(book1, book2): sim for book1, book2, sim in pairs}
    assert_approximate_top_k(
        as_rows(queries.approx_top_neighbours(spark, data_dir)), exact_sims, 20
    )


@pytest.mark.parametrize("n_crawlers", [0, 3, 12])
def test_top_neighbours_when_crawlers_dominate_overlap(spark, n_crawlers):
    readers_by_book = make_skewed_reader_sets(
        seed=6, n_books=300, n_readers=400, n_crawlers=n_crawlers
    )
    exact_sims = brute_force_similarities(readers_by_book, 3)
    exact_sims |= {(book2, book1): sim for (book1, book2), sim in exact_sims.items()}
    result = find_approx_neighbours(
        Audiences.of(memberships(spark, readers_by_book), 3),
        k=10,
        accuracy=SearchConfig(window=30),
    )
    assert_approximate_top_k(as_rows(result.drop("n_shared")), exact_sims, 10)


def test_top_neighbours_with_many_hub_readers_per_book(spark):
    rng = random.Random(1)
    readers_by_book = make_skewed_reader_sets(seed=7, n_books=400, n_readers=400)
    for readers in readers_by_book.values():
        readers |= {f"hub{i}" for i in rng.sample(range(100), rng.randint(40, 60))}
    exact_sims = brute_force_similarities(readers_by_book, 10)
    exact_sims |= {(book2, book1): sim for (book1, book2), sim in exact_sims.items()}
    result = find_approx_neighbours(
        Audiences.of(memberships(spark, readers_by_book)),
        accuracy=SearchConfig(window=30),
    )
    assert_approximate_top_k(as_rows(result.drop("n_shared")), exact_sims, 20)


def test_top_neighbours_look_up_only_readers_whose_books_were_not_all_paired(
    spark, monkeypatch
):
    readers_by_book = make_skewed_reader_sets(seed=6, n_books=300)
    original_common_readers = neighbours.common_readers
    looked_up_readers = set()

    def spy_common_readers(audiences, pairs):
        result = original_common_readers(audiences, pairs)
        looked_up_readers.update(
            reader for (reader,) in result.select("reader").distinct().collect()
        )
        return result

    monkeypatch.setattr(neighbours, "common_readers", spy_common_readers)
    audiences = Audiences.of(memberships(spark, readers_by_book), 3)
    config = SearchConfig(window=30)
    result = find_approx_neighbours(audiences, k=10, accuracy=config)
    exact_sims = brute_force_similarities(readers_by_book, 3)
    exact_sims |= {(book2, book1): sim for (book1, book2), sim in exact_sims.items()}
    assert_approximate_top_k(as_rows(result.drop("n_shared")), exact_sims, 10)
    hub_readers = {
        reader
        for reader, n_books in as_rows(audiences.readers())
        if n_books > config.window + config.anchors
    }
    assert hub_readers and looked_up_readers == hub_readers


def test_similarity_quantiles(spark, data_dir):
    bands = query_reference_rows(
        """
        SELECT CASE WHEN greatest(n_readers1, n_readers2) < 30 THEN 'small'
                    WHEN greatest(n_readers1, n_readers2) < 300 THEN 'medium' ELSE 'large' END, list(sim ORDER BY sim)
        FROM recent_pairs WHERE book1 < book2 GROUP BY 1
        """,
        data_dir,
    )
    estimates = as_rows(queries.approx_similarity_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(bands)
    for band, pct, n_pairs, estimate in estimates:
        exact_sims = dict(bands)[band]
        target_rank = pct / 100 * n_pairs
        rank_tolerance = 1 + 0.001 * n_pairs
        assert n_pairs == len(exact_sims)
        assert (
            estimate
            in exact_sims[
                max(math.ceil(target_rank - rank_tolerance) - 1, 0) : math.floor(
                    target_rank + rank_tolerance
                )
            ]
        )


def test_sampled_books(spark, data_dir):
    books_by_reader = dict(
        query_reference_rows(
            "SELECT reader, list(book) FROM recent_members GROUP BY reader", data_dir
        )
    )
    sampled_by_reader = defaultdict(set)
    for reader, book, n_books, weight in as_rows(
        queries.sample_books_per_reader(spark, data_dir)
    ):
        assert (
            book in books_by_reader[reader]
            and n_books == len(books_by_reader[reader])
            and weight == n_books / min(n_books, 20)
        )
        sampled_by_reader[reader].add(book)
    assert all(
        len(sampled_by_reader[reader]) == min(len(books), 20)
        for reader, books in books_by_reader.items()
    )


def test_sampling_is_uniform_and_deterministic(spark):
    population = memberships(
        spark,
        {f"b{book}": {f"r{reader}" for reader in range(1000)} for book in range(10)},
    )
    sample = sample_books(population, k=3)
    assert all(250 < n < 350 for _, n in as_rows(sample.groupBy("book").count()))
    assert_rows(sample_books(population.repartition(3), k=3), as_rows(sample))
    assert sorted(as_rows(sample_books(population, k=3, seed=1))) != sorted(
        as_rows(sample)
    )
