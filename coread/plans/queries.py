"""Named queries that run the nightly jobs.

The jobs read text folders, so each query first exports its input tables in that format.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import MONTH_DAYS, RUN_DATE, WEEK_DAYS
from coread.plans.backfill import Backfill, summarize_books
from coread.plans.daily import DailyRun
from coread.plans.lists import run_lists_job
from coread.plans.prepare import read_prepared, run_prepare_job
from coread.plans.regional import RegionalRun
from coread.plans.score import run_score_job
from coread.plans.stored import run_one_vs_all_job, run_pairs_job
from coread.sources.tables import Tables
from coread.sources.text_files import as_day_folders, as_text_folder
from coread.storage.scratch import scratch_path


def prepare_book_readers(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """First job: build dictionaries and per-book reader lists from 30 days of log folders."""
    output = output or scratch_path(spark, "prepared")
    paths = {
        name: f"{output}/{name}" for name in ("reader_map", "book_map", "book_readers")
    }
    days = Days.ending(run_date, MONTH_DAYS)
    with as_day_folders(Tables(spark, data_dir).log(), days) as log_root:
        run_prepare_job(spark, log_root, days, **paths)
    return read_prepared(spark, **paths)


def book_similarity_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Second job: score book pairs from stored reader lists and decode their indexes with the book dictionary."""
    with _stored_run_folders(Tables(spark, data_dir)) as folders:
        return run_score_job(
            spark, **folders, similarity=output or scratch_path(spark, "similarity")
        ).pairs


def score_stored_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each requested book pair from a stored run's reader lists, without reading the log."""
    tables = Tables(spark, data_dir)
    with _stored_run_folders(tables) as folders:
        output = output or scratch_path(spark, "scored-pairs")
        return run_pairs_job(
            spark, **folders, requests=tables["pair_requests"], output=output
        )


def stored_one_vs_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each featured book against every reader list of a stored run, including self-pairs and zero scores."""
    tables = Tables(spark, data_dir)
    with _stored_run_folders(tables) as folders:
        output = output or scratch_path(spark, "one-vs-all")
        return run_one_vs_all_job(
            spark, **folders, chosen=tables.featured(), output=output
        )


def recommendation_list_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Third job: build one recommendation list per book from a stored similarity file."""
    return _run_book_lists(Tables(spark, data_dir), output, include_owner=True)


def neighbour_list_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the third job, excluding each book from its own list."""
    return _run_book_lists(Tables(spark, data_dir), output, include_owner=False)


def daily_recommendation_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Run the daily pipeline from log folders to recommendation lists, returning one row per list element."""
    with as_day_folders(
        Tables(spark, data_dir).log(), Days.ending(run_date, MONTH_DAYS)
    ) as log_root:
        return DailyRun(
            spark, log_root, output or scratch_path(spark, "runs"), run_date
        ).finish()


def region_recommendation_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compute similarity per region class over three months and recommend ten books based on each reader's shelf."""
    tables = Tables(spark, data_dir)
    run = RegionalRun(
        spark,
        tables.log,
        tables["shelf_changes"],
        output or scratch_path(spark, "runs"),
        run_date,
    )
    run.start()
    return run.table("region_lists").select(
        "userarea", "reader", "pos", "book", "score"
    )


def backfill_daily_runs(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Backfill the similarity tables for a week of missed runs and summarize them by book."""
    dates = Days.ending(run_date, WEEK_DAYS)
    backfill = Backfill(spark, output or scratch_path(spark, "runs"))
    backfill.run(Tables(spark, data_dir).log, dates)
    return summarize_books(backfill.tables(dates))


@contextmanager
def _stored_run_folders(tables: Tables) -> Iterator[dict[str, str]]:
    with as_text_folder(tables["book_reader_lines"]) as book_readers, as_text_folder(
        tables["book_map_lines"]
    ) as book_map:
        yield {"book_readers": book_readers, "book_map": book_map}


def _run_book_lists(
    tables: Tables, output: str | None, include_owner: bool
) -> DataFrame:
    output = output or scratch_path(tables.spark, "lists")
    with as_text_folder(tables["similarity_lines"]) as similarity_path:
        book_lists = run_lists_job(
            tables.spark,
            similarity=similarity_path,
            lists=output,
            include_owner=include_owner,
        )
    return book_lists.withColumn("n_elements", F.size("elements").cast("long"))
