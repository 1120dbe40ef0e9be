"""K-core filtering of the bipartite reader-book graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.defaults import MIN_READERS
from coread.operators.dictionaries import extract_ids
from coread.storage.scratch import IterationCheckpoint

MIN_BOOKS = 3


def find_bipartite_core(
    memberships: DataFrame, min_readers: int = MIN_READERS, min_books: int = MIN_BOOKS
) -> DataFrame:
    """Return the largest subset of memberships in which every book and reader meets its minimum degree.

    Iteratively prunes nodes below the minimum. Adds ``n_readers`` and ``n_books``, counted within the core.
    """
    is_book = F.col("kind") == "book"
    is_below_min_degree = F.col("count") < F.when(is_book, min_readers).otherwise(
        min_books
    )
    core_checkpoint = IterationCheckpoint()
    degree_checkpoint = IterationCheckpoint()
    while True:
        memberships, _ = core_checkpoint.advance(memberships)
        degrees, metrics = degree_checkpoint.advance(
            extract_ids(memberships).groupBy("kind", "id").count(),
            n_weak=F.count_if(is_below_min_degree),
        )
        books = degrees.filter(is_book).select("id", "count").toDF("book", "n_readers")
        readers = (
            degrees.filter(~is_book).select("id", "count").toDF("reader", "n_books")
        )
        if not metrics["n_weak"]:
            return memberships.join(books, "book").join(readers, "reader")
        pruned_by_book = memberships.join(
            books.filter(F.col("n_readers") < min_readers), "book", "left_anti"
        )
        memberships = pruned_by_book.join(
            readers.filter(F.col("n_books") < min_books), "reader", "left_anti"
        )
