"""Exact Jaccard similarity for all pairs of books that share a reader.

Pairs without a shared reader are never generated, so the cost scales with the number of co-reads
rather than the square of the catalog size. Each membership row includes its book's reader count, so
the pairs, by far the largest table, are pre-aggregated map-side, shuffled once by pair, and never joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.functions.sets import jaccard
from coread.operators.matrix import triangle_with_zeros
from coread.operators.pairing import co_occurrences
from coread.operators.reshaping import symmetrize_pairs
from coread.similarity.audiences import Audiences

# Grouping key for a book pair when counting its shared readers.
PAIR_COLUMNS = ("book1", "book2", "n_readers1", "n_readers2")


def aggregate_shared_readers(audiences: Audiences, **aggregations: Column) -> DataFrame:
    """Return both books' columns and ``n_shared`` for each pair ``book1`` < ``book2`` with a shared reader.

    ``aggregations`` are additional aggregates over the shared readers. They can reference a
    membership column ``x`` as ``x1`` and ``x2``.
    """
    book_columns = [
        name for name in audiences.books.columns if name not in audiences.scope
    ]
    return (
        co_occurrences(audiences.supported(), audiences.by_reader, "book")
        .groupBy(
            *audiences.scope,
            *(name + suffix for name in book_columns for suffix in "12"),
        )
        .agg(
            F.count("*").alias("n_shared"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
    )


def with_jaccard(pairs: DataFrame) -> DataFrame:
    """Add the Jaccard similarity ``sim``, computed from ``n_shared``, ``n_readers1`` and ``n_readers2``."""
    return pairs.withColumn(
        "sim", jaccard(F.col("n_shared"), F.col("n_readers1"), F.col("n_readers2"))
    )


def compute_jaccard_pairs(audiences: Audiences) -> DataFrame:
    """Return the pairs from :func:`aggregate_shared_readers` with their Jaccard similarity ``sim``."""
    return with_jaccard(aggregate_shared_readers(audiences))


def build_full_similarity_table(
    pairs: DataFrame, books: DataFrame, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Symmetrize the scored pairs and add a self pair for each row of ``books``."""
    columns = [*scope, "book1", "book2", "n_shared", "sim"]
    self_pairs = books.select(*scope, "book", "book", "n_readers", F.lit(1.0)).toDF(
        *columns
    )
    return symmetrize_pairs(pairs.select(*columns)).unionByName(self_pairs)


def similarity_table(audiences: Audiences) -> DataFrame:
    """Return every ordered pair with positive ``sim``, including self pairs, along with ``n_shared``."""
    return build_full_similarity_table(
        compute_jaccard_pairs(audiences), audiences.books, audiences.scope
    )


def compute_upper_triangle(audiences: Audiences) -> DataFrame:
    """Compute ``sim`` for every pair ``book1`` < ``book2``, including zeros. The output is inherently quadratic."""
    return triangle_with_zeros(
        compute_jaccard_pairs(audiences), audiences.books.select("book")
    )
