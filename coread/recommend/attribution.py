"""Attribute book starts to the related-books lists that recommended them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.functions.text import as_time
from coread.operators.lookup import lookup
from coread.operators.ranking import rank_rows
from coread.operators.reshaping import symmetrize_pairs, with_columns_once
from coread.storage.scratch import materialize

ATTRIBUTION_FIELDS = ("time", "origin", "chapter")
# Origin value for reads opened from another book's related-books list.
RELATED_ORIGIN = "related"


def attribute_starts(reads: DataFrame, links: DataFrame) -> DataFrame:
    """Return each ``reader`` and ``book`` whose first read, at ``started_at``, came from a related-books list.

    ``source_book`` is the book of the reader's preceding read, ``pos`` is the started book's rank among
    the source's ``links``, and ``n_chapters`` is the number of distinct chapters the reader opened.
    Each reader's timestamps are ranked across tasks to handle skew, such as a shared id with a third of all reads.
    """
    events = with_columns_once(reads, at=as_time(F.col("time"))).filter(
        F.col("at").isNotNull()
    )
    is_related = F.col("origin") == RELATED_ORIGIN
    chapter = F.nullif("chapter", F.lit(""))
    events = materialize(
        events.select(
            "reader",
            "book",
            "at",
            is_related.alias("is_related"),
            chapter.alias("chapter"),
        )
    )
    first_read = F.min(F.struct("at", (~F.col("is_related")).alias("is_unrelated")))
    starts = events.groupBy("reader", "book").agg(
        first_read.alias("first"), F.count_distinct("chapter").alias("n_chapters")
    )
    starts = starts.filter(~F.col("first.is_unrelated")).select(
        "reader", "book", "first.at", "n_chapters"
    )

    read_times = materialize(
        events.groupBy("reader", "at").agg(F.min("book").alias("source_book"))
    )
    read_times = materialize(rank_rows(read_times, ["reader"], ["at"]))
    previous_reads = read_times.select(
        "reader", (F.col("rank") + 1).alias("rank"), "source_book"
    )
    ranked_starts = starts.join(read_times.drop("source_book"), ["reader", "at"])
    attributed = materialize(
        ranked_starts.join(previous_reads, ["reader", "rank"], "left")
    )

    source_books = attributed.select(F.col("source_book").alias("book1")).distinct()
    source_links = symmetrize_pairs(links).join(source_books, "book1", "left_semi")
    ranked_links = rank_rows(
        materialize(source_links), ["book1"], [F.desc("sim"), "book2"]
    )
    join_key = F.struct(
        F.col("source_book").alias("book1"), F.col("book").alias("book2")
    )
    with_positions = lookup(
        attributed,
        join_key,
        ranked_links.select(F.struct("book1", "book2"), "rank").toDF("key", "pos"),
    )
    return with_positions.select(
        "reader",
        "book",
        F.col("at").alias("started_at"),
        "source_book",
        "pos",
        "n_chapters",
    )
