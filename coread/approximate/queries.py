"""Named queries that estimate audience sizes and similarities."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coread.approximate import sketches
from coread.approximate.minhash import find_similar_pairs
from coread.approximate.neighbours import find_approx_neighbours
from coread.approximate.quantiles import quantiles_by_band
from coread.approximate.sampling import sample_books
from coread.days import Days
from coread.defaults import MONTH_DAYS, QUARTER_DAYS, RUN_DATE
from coread.similarity.audiences import Audiences
from coread.similarity.lookup import join_request_scores, normalize_requested_pairs
from coread.similarity.pairs import compute_jaccard_pairs
from coread.sources.tables import Tables
from coread.storage.scratch import materialize, scratch_path, write_and_reload


def approx_rolling_readers(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Estimate each book's rolling 30-day reader count for every day of the month to date.

    The daily sketches are written to ``output``.
    """
    run_dates = Days(run_date.replace(day=1), run_date)
    reads = Tables(spark, data_dir).reads(
        Days.ending(run_date, len(run_dates) + MONTH_DAYS - 1)
    )
    daily_sketches = write_and_reload(
        sketches.build_reader_sketches(reads, ["ds", "book"]),
        output or scratch_path(spark, "daily-sketches"),
    )
    return sketches.estimate_rolling_readers(daily_sketches, run_dates, MONTH_DAYS)


def approx_pair_scores(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Estimate the similarity of each requested pair from one sketch per supported book, written to ``output``."""
    tables = Tables(spark, data_dir)
    reads = tables.reads(Days.ending(run_date, MONTH_DAYS))
    requests = tables["pair_requests"]
    book_sketches = write_and_reload(
        sketches.build_supported_book_sketches(reads),
        output or scratch_path(spark, "book-sketches"),
    )
    return join_request_scores(
        requests,
        sketches.estimate_similarity(
            normalize_requested_pairs(requests), book_sketches
        ),
        "est_sim",
    )


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar book pairs in the full log: nearly all with a similarity of at least 0.3, none far below 0.2."""
    return find_similar_pairs(Audiences.of(Tables(spark, data_dir).memberships()))


def approx_top_neighbours(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find each book's approximate top 20 neighbours over three months, with exact similarity scores."""
    return find_approx_neighbours(
        Audiences.recent(Tables(spark, data_dir), run_date, QUARTER_DAYS)
    ).drop("n_shared")


def approx_similarity_quantiles(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate percentiles of the positive similarities by audience size, to help choose thresholds."""
    return quantiles_by_band(
        compute_jaccard_pairs(Audiences.recent(Tables(spark, data_dir), run_date))
    )


def sample_books_per_reader(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Randomly sample 20 recent books per reader, keeping all books of readers who have fewer."""
    return sample_books(
        materialize(
            Tables(spark, data_dir).memberships(Days.ending(run_date, MONTH_DAYS))
        )
    )
