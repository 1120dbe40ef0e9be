"""Third job: build one recommendation list per book from a similarity file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.operators.gathering import collect_sorted_sets
from coread.operators.reshaping import symmetrize_pairs
from coread.sources import stage_files
from coread.sources.text_files import read_lines, write_lines
from coread.storage.files import Folder
from coread.storage.scratch import materialize, write_and_reload


def build_list_elements(triples: DataFrame, include_owner: bool = True) -> DataFrame:
    """Return the distinct ``element_book`` and ``score`` entries in the list of each ``book``.

    Each triple adds both of its books, with its score, to both books' lists. A list therefore also contains
    its own book, once per distinct score, unless ``include_owner`` is false. Scores remain strings.
    """
    canonical_pairs = triples.select(
        F.least("book1", "book2"), F.greatest("book1", "book2"), "score"
    )
    directed = symmetrize_pairs(
        canonical_pairs.toDF("book1", "book2", "score").distinct()
    )
    elements = directed.filter(F.col("book1") != F.col("book2"))
    if include_owner:
        elements = elements.union(
            directed.select("book1", "score")
            .distinct()
            .select("book1", "book1", "score")
        )
    return elements.toDF("book", "element_book", "score")


def build_book_lists(
    similarity_lines: DataFrame, include_owner: bool = True
) -> DataFrame:
    """Return each ``book`` in a similarity file with its formatted ``elements`` in ascending order."""
    elements = build_list_elements(
        stage_files.similarity_triples(similarity_lines), include_owner
    )
    return collect_sorted_sets(
        elements.withColumn("text", stage_files.element_text()), ["book"], "text"
    ).toDF("book", "elements")


def run_lists_job(
    spark: SparkSession,
    *,
    similarity: str,
    lists: str,
    include_owner: bool = True,
    as_table: bool = False,
) -> DataFrame:
    """Write the result of :func:`build_book_lists`, one line per book, and return it.

    :param as_table: write the long format from :func:`build_list_elements` as Parquet and return that instead.
    """
    Folder(spark, lists).require_absent()
    lines = read_lines(spark, similarity)
    if as_table:
        return write_and_reload(
            build_list_elements(stage_files.similarity_triples(lines), include_owner),
            lists,
        )
    book_lists = materialize(build_book_lists(lines, include_owner))
    write_lines(stage_files.format_book_lists(book_lists), lists)
    return book_lists
