"""Named queries for book, author and reader similarity.

Unless stated otherwise they cover the 30 days up to ``run_date`` and the books with at least ten readers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import MONTH_DAYS, QUARTER_DAYS, RUN_DATE
from coread.operators.gathering import collect_sorted_sets
from coread.similarity import cleaning, lookup, measures
from coread.similarity.audiences import REGION, Audiences, extract_regional_memberships
from coread.similarity.neighbours import find_nearest_neighbours
from coread.similarity.pairs import (
    compute_jaccard_pairs,
    similarity_table,
    compute_upper_triangle,
)
from coread.similarity.threshold import find_similar_pairs
from coread.sources.stage_files import list_members
from coread.sources.tables import Tables
from coread.storage.scratch import materialize, scratch_path, write_and_reload

STRONG_SIMILARITY_THRESHOLD = 0.5
MIN_BOOKS_PER_READER = 10
N_SIMILAR_AUTHORS = 10


def book_similarity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the full similarity table from the log, with both directions and self pairs but no zero scores."""
    return similarity_table(Audiences.recent(Tables(spark, data_dir), run_date))


def region_book_similarity(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compute a separate similarity table for each region class from three months of logs.

    Writes ``book_readers`` and ``similarity`` under ``output``, both partitioned by region class.
    """
    output = output or scratch_path(spark, "regions")
    log = Tables(spark, data_dir).log(Days.ending(run_date, QUARTER_DAYS))
    audiences = Audiences.of(extract_regional_memberships(log), scope=[REGION])
    reader_lists = collect_sorted_sets(
        audiences.memberships, audiences.by_book, "reader"
    ).withColumnRenamed("values", "readers")
    reader_lists.write.parquet(f"{output}/book_readers", partitionBy=REGION)
    return write_and_reload(
        similarity_table(audiences).drop("n_shared"),
        f"{output}/similarity",
        partition_by=REGION,
    )


def top_neighbours(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each book's 20 nearest neighbours, excluding itself, ranked for serving."""
    return find_nearest_neighbours(Audiences.recent(Tables(spark, data_dir), run_date))


def similarity_upper_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the strict upper triangle of a stored run's similarity matrix, including zeros."""
    members = list_members(Tables(spark, data_dir)["book_reader_lines"])
    return compute_upper_triangle(Audiences.of(members.toDF("book", "reader"))).toDF(
        "index1", "index2", "sim"
    )


def score_requested_pairs(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score each requested book pair, using 0.0 if either book is missing from the model."""
    tables = Tables(spark, data_dir)
    return lookup.score_pairs(
        Audiences.recent(tables, run_date), tables["pair_requests"]
    )


def one_vs_all_similarity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score each featured book against every book that meets minimum support, including self pairs and zeros."""
    tables = Tables(spark, data_dir)
    return lookup.one_vs_all(
        Audiences.recent(tables, run_date), tables.featured()
    ).toDF("featured", "book", "sim")


def one_vs_all_lists(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each featured book with an array of its scores against every book that meets minimum support."""
    tables = Tables(spark, data_dir)
    return lookup.one_vs_all_nested(
        Audiences.recent(tables, run_date), tables.featured()
    ).toDF("featured", "scores")


def association_measures(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute cosine, overlap, confidence and lift alongside Jaccard for comparison."""
    return measures.compute_association_measures(
        Audiences.recent(Tables(spark, data_dir), run_date)
    )


def depth_weighted_similarity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute Jaccard similarity weighted by reading depth, so reading more chapters carries more weight."""
    return measures.compute_depth_weighted_jaccard(
        Tables(spark, data_dir).reads(Days.ending(run_date, MONTH_DAYS), ["chapter"])
    )


def activity_damped_similarity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute cosine similarity with highly active readers down-weighted."""
    return measures.compute_activity_damped_cosine(
        Audiences.recent(Tables(spark, data_dir), run_date)
    )


def time_decayed_similarity(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute cosine similarity over three months, with older reads down-weighted by time decay."""
    return measures.compute_time_decayed_cosine(
        Tables(spark, data_dir).reads(Days.ending(run_date, QUARTER_DAYS)), run_date
    )


def similarity_without_crawlers(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compute similarity excluding crawlers (readers of implausibly many books), which are written to ``output``."""
    memberships = materialize(
        Tables(spark, data_dir).memberships(Days.ending(run_date, MONTH_DAYS))
    )
    crawlers = write_and_reload(
        cleaning.crawlers(memberships), output or scratch_path(spark, "crawlers")
    )
    audiences = Audiences.of_stored(memberships.join(crawlers, "reader", "left_anti"))
    return compute_jaccard_pairs(audiences).select("book1", "book2", "n_shared", "sim")


def edition_merged_similarity(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compute work similarity, merging readers across editions. Writes the book-to-work mapping to ``output``."""
    tables = Tables(spark, data_dir)
    works = write_and_reload(
        cleaning.works(tables.catalog("name", "author")),
        output or scratch_path(spark, "works"),
    )
    work_memberships = cleaning.merge_editions(
        tables.memberships(Days.ending(run_date, MONTH_DAYS)), works
    )
    return (
        compute_jaccard_pairs(Audiences.of(work_memberships))
        .select("book1", "book2", "sim")
        .toDF("work1", "work2", "sim")
    )


def author_neighbours(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the ten most similar authors for each author, by audience overlap."""
    tables = Tables(spark, data_dir)
    authors = tables.catalog("author").filter(F.col("author") != "")
    author_memberships = tables.memberships(Days.ending(run_date, MONTH_DAYS)).join(
        authors, "book"
    )
    audiences = Audiences.of(
        author_memberships.select("reader", F.col("author").alias("book")).distinct()
    )
    return (
        find_nearest_neighbours(audiences, N_SIMILAR_AUTHORS)
        .drop("n_shared")
        .withColumnRenamed("book", "author")
    )


def strong_book_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find books with highly similar audiences over the full log, such as sequels or books promoted by account rings."""
    pairs = find_similar_pairs(
        Audiences.of(Tables(spark, data_dir).memberships()), STRONG_SIMILARITY_THRESHOLD
    )
    return pairs.select("book1", "book2", "n_readers1", "n_readers2", "n_shared", "sim")


def similar_readers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find readers of at least ten books with highly similar reading histories, such as account rings."""
    memberships = Tables(spark, data_dir).memberships(Days.ending(run_date, MONTH_DAYS))
    transposed = memberships.select(
        F.col("reader").alias("book"), F.col("book").alias("reader")
    )
    pairs = find_similar_pairs(
        Audiences.of(transposed, MIN_BOOKS_PER_READER), STRONG_SIMILARITY_THRESHOLD
    )
    return pairs.select(
        F.col("book1").alias("reader1"),
        F.col("book2").alias("reader2"),
        "n_shared",
        "sim",
    )
