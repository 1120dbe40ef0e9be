"""Named queries that incrementally update the tables stored in ``output`` and return them."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import MONTH_DAYS, RUN_DATE
from coread.incremental.dictionaries import extend_dictionaries
from coread.incremental.feeds import Catalog, ReadingHistory, Shelves
from coread.incremental.publishing import PublishedSimilarity
from coread.incremental.sliding import SlidingSimilarity
from coread.operators.dictionaries import KINDS, select_dictionary
from coread.operators.reshaping import union_all
from coread.similarity.audiences import Audiences
from coread.similarity.pairs import compute_jaccard_pairs
from coread.sources.stage_files import (
    get_dictionary_entries,
    format_dictionary,
    similarity_links,
)
from coread.sources.tables import Tables
from coread.sources.text_files import write_lines
from coread.storage.scratch import materialize, scratch_path

# Number of consecutive date-range batches used to load a full feed.
N_LOADS = 3


def extend_id_dictionaries(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Add the readers and books of the last 30 days to the stored dictionaries, preserving existing indexes.

    The dictionaries are written to ``reader_map`` and ``book_map`` under ``output``, in the input text format.
    """
    tables = Tables(spark, data_dir)
    output = output or scratch_path(spark, "dictionaries")
    entries = (
        get_dictionary_entries(tables[f"{kind}_map_lines"]).withColumn(
            "kind", F.lit(kind)
        )
        for kind in KINDS
    )
    extended = materialize(
        extend_dictionaries(
            union_all(*entries), tables.reads(Days.ending(run_date, MONTH_DAYS))
        ),
        "kind",
    )
    for kind in KINDS:
        write_lines(
            format_dictionary(select_dictionary(extended, kind)), f"{output}/{kind}_map"
        )
    return extended


def catalog_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the daily attribute exports into the book catalog."""
    exports = Tables(spark, data_dir)["book_lines"]
    catalog = Catalog(spark, output or scratch_path(spark, "catalog"))
    for date_range in Days.spanning(exports).split(N_LOADS):
        catalog.load(exports.filter(date_range.covers()))
    return catalog.books("name", "author", "category", "status")


def shelf_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a change feed of adds and removes into each reader's bookshelf, handling late and duplicate events."""
    feed = Tables(spark, data_dir)["shelf_changes"]
    received_date = F.to_date("received_at")
    shelves = Shelves(spark, output or scratch_path(spark, "shelves"))
    for date_range in Days.spanning(feed, received_date).split(N_LOADS):
        shelves.load(feed.filter(date_range.covers(received_date)))
    return shelves.shelved()


def reading_history_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new log partitions into the reading history, keeping one row per reader and book.

    The last batch is replayed to simulate a scheduler retry; the replay is a no-op.
    """
    log = Tables(spark, data_dir).log()
    history = ReadingHistory(spark, output or scratch_path(spark, "history"))
    batch_ranges = Days.spanning(log).split(N_LOADS)
    for date_range in [*batch_ranges, batch_ranges[-1]]:
        history.load(log, date_range)
    return history.pairs()


def slide_similarity_window(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Advance the similarity window ending on ``run_date`` by one day and return the changed pairs."""
    reads = Tables(spark, data_dir).reads()
    similarity = SlidingSimilarity(
        spark, output or scratch_path(spark, "sliding-similarity")
    )
    similarity.advance_to(run_date, reads)
    similarity.advance_to(run_date + timedelta(days=1), reads)
    return similarity.changes()


def publish_similarity_changes(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Merge recomputed scores into the published similarity table and return the changelog."""
    tables = Tables(spark, data_dir)
    published = PublishedSimilarity(spark, output or scratch_path(spark, "published"))
    published.adopt(similarity_links(tables["similarity_lines"]))
    published.publish(compute_jaccard_pairs(Audiences.recent(tables, run_date)))
    return published.changes()
