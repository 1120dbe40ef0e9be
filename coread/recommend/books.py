"""Related-books lists for book pages, and each book's exposure across those lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.defaults import LIST_LENGTH
from coread.operators.ranking import top_k
from coread.operators.reshaping import symmetrize_pairs
from coread.recommend.readers import generate_neighbour_candidates
from coread.similarity.audiences import Audiences

OFFLINE = "offline"
MAX_PER_AUTHOR = 2


def build_display_lists(
    links: DataFrame,
    catalog: DataFrame,
    k: int = LIST_LENGTH,
    max_per_author: int = MAX_PER_AUTHOR,
) -> DataFrame:
    """Return each book's ``k`` most similar available books, with at most ``max_per_author`` by the same author."""
    available_books = catalog.filter(F.col("status") != OFFLINE).select(
        F.col("book").alias("neighbour"), "name", "author"
    )
    candidates = (
        symmetrize_pairs(links)
        .toDF("book", "neighbour", "sim")
        .join(available_books, "neighbour")
    )
    sort_order = [F.desc("sim"), "neighbour"]
    # Give each book without an author its own group so the per-author cap does not apply.
    candidates = candidates.withColumn(
        "unattributed", F.when(F.col("author") == "", F.col("neighbour"))
    )
    author_capped = top_k(
        candidates, ["book", "author", "unattributed"], sort_order, max_per_author
    )
    return top_k(author_capped, ["book"], sort_order, k).select(
        "book", "pos", "neighbour", "sim", "name", "author"
    )


def compute_exposure(audiences: Audiences, neighbours: DataFrame) -> DataFrame:
    """Return list appearances, best rank and potential new reader count for each book that meets minimum support."""
    list_stats = neighbours.groupBy(F.col("neighbour").alias("book")).agg(
        F.count("*").alias("n_lists"), F.min("pos").alias("best_pos")
    )
    candidates = generate_neighbour_candidates(audiences.memberships, neighbours)
    return (
        audiences.books.join(list_stats, "book", "left")
        .join(
            candidates.groupBy("book").agg(F.count("*").alias("new_audience")),
            "book",
            "left",
        )
        .fillna(0, ["n_lists", "new_audience"])
    )
