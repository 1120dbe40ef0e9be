"""Check that models recover known preferences from small synthetic tables with edge-case IDs and malformed lines."""

import random
from datetime import timedelta

import numpy as np
import pytest

from coread.defaults import RUN_DATE, WEEK_DAYS
from coread.learning import queries
from tests.comparison import as_rows, query_reference_rows
from tests.made_up import (
    EDGE_CASE_IDS,
    EDGE_CASE_TIMESTAMPS,
    make_read_line,
    write_tables,
)

N_TASTES = 4
BOOK_NUMBERS = [*EDGE_CASE_IDS, *map(str, range(1, 70))]
READERS = [*EDGE_CASE_IDS, *(f"u{i}" for i in range(309))]
TASTE_OF_BOOK = {
    f"i_{book_number}": idx % N_TASTES for idx, book_number in enumerate(BOOK_NUMBERS)
}
TASTE_OF_READER = {reader: idx % N_TASTES for idx, reader in enumerate(READERS)}
# Only these books are read again on the following day.
HIGH_ENGAGEMENT_BOOKS = BOOK_NUMBERS[::3]
RANDOM_BASELINE_RECALL = 10 / len(BOOK_NUMBERS)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(1)
    log = [
        (RUN_DATE, ""),
        (RUN_DATE, make_read_line("0", 1)),
        (RUN_DATE, make_read_line("u1", 1)[1:]),
    ]
    for reader, taste in TASTE_OF_READER.items():
        for book_number in rng.sample(BOOK_NUMBERS[taste::N_TASTES], 8):
            day = RUN_DATE - timedelta(days=rng.randint(0, 36))
            line = make_read_line(
                reader,
                book_number,
                rng.choices(
                    [f"{day} 10:00:00", rng.choice(EDGE_CASE_TIMESTAMPS)], [9, 1]
                )[0],
            )
            log += [(day, line)] * rng.randint(1, 2) + [
                (day + timedelta(days=1), line)
            ] * (book_number in HIGH_ENGAGEMENT_BOOKS)
    catalog = [
        (RUN_DATE - timedelta(days=90), f"{book}\tcategory\t{taste}")
        for book, taste in TASTE_OF_BOOK.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("tastes"), read_log=log, book_lines=catalog
    )


def last_week_recall(recommendations_df, data_dir):
    new_reads = set(
        query_reference_rows(
            "SELECT reader, book FROM reads GROUP BY ALL HAVING min(ds) >= DATE '2019-07-23'",
            data_dir,
        )
    )
    return len(
        new_reads & set(as_rows(recommendations_df.select("reader", "book")))
    ) / len(new_reads)


def test_factor_model_recall_beats_random_baseline(spark, data_dir):
    recommendations_df = queries.factor_model_recommendations(spark, data_dir)
    assert last_week_recall(recommendations_df, data_dir) > 3 * RANDOM_BASELINE_RECALL


def test_reranker_recall_beats_random_baseline_without_shelves_or_tags(spark, data_dir):
    recommendations_df = queries.candidate_reranker(
        spark, data_dir, run_date=RUN_DATE - timedelta(days=WEEK_DAYS)
    )
    assert last_week_recall(recommendations_df, data_dir) > 3 * RANDOM_BASELINE_RECALL


def test_nearest_book_embedding_is_in_same_taste_group(spark, data_dir):
    books, _, embeddings = zip(*as_rows(queries.book_embeddings(spark, data_dir)))
    vectors = np.array(embeddings)
    labels = np.array([TASTE_OF_BOOK[book] for book in books])
    nearest_indexes = (vectors @ vectors.T - 2 * np.eye(len(books))).argmax(axis=1)
    assert (
        set(books) == set(TASTE_OF_BOOK)
        and np.mean(labels[nearest_indexes] == labels) >= 0.95
    )


def test_reader_segments_map_one_to_one_to_taste_groups(spark, data_dir):
    segments = {
        reader: segment
        for reader, _, segment in as_rows(queries.reader_segments(spark, data_dir))
    }
    assert (
        len({(taste, segments[reader]) for reader, taste in TASTE_OF_READER.items()})
        == N_TASTES
    )
    assert len(set(segments.values())) == N_TASTES


def test_continue_reading_model_identifies_high_engagement_books(spark, data_dir):
    rows = as_rows(queries.continue_reading_model(spark, data_dir))
    assert all(
        continued == (book.removeprefix("i_") in HIGH_ENGAGEMENT_BOOKS)
        for _, book, _, continued, _ in rows
    )
    assert (
        np.mean(
            [continued == (probability > 0.5) for *_, continued, probability in rows]
        )
        >= 0.95
    )
