"""Crawler detection and edition deduplication, applied to memberships before computing similarity."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.storage.scratch import materialize

MAX_BOOKS_PER_READER = 100


def crawlers(
    memberships: DataFrame, max_books: int = MAX_BOOKS_PER_READER
) -> DataFrame:
    """Return each ``reader`` with more than ``max_books`` books, along with their ``n_books``."""
    return (
        memberships.groupBy("reader")
        .agg(F.count("*").alias("n_books"))
        .filter(F.col("n_books") > max_books)
    )


def works(catalog: DataFrame) -> DataFrame:
    """Map each catalog ``book`` to its canonical ``work``, the smallest key among its editions.

    Editions share the same non-empty ``name`` and ``author``, ignoring spaces and ASCII case.
    """
    titles = catalog.select(
        "book",
        _normalize_attribute("name").alias("name"),
        _normalize_attribute("author").alias("author"),
    )
    valid_titles = titles.filter((F.col("name") != "") & (F.col("author") != ""))
    canonical_editions = materialize(
        valid_titles.groupBy("name", "author").agg(F.min("book").alias("work"))
    )
    matched = titles.join(canonical_editions, ["name", "author"], "left")
    return matched.select("book", F.coalesce("work", "book").alias("work"))


def merge_editions(memberships: DataFrame, work_mapping: DataFrame) -> DataFrame:
    """Replace each ``book`` with its work and deduplicate the memberships. Unmapped books keep their key."""
    joined = memberships.join(work_mapping, "book", "left")
    return joined.select("reader", F.coalesce("work", "book").alias("book")).distinct()


def _normalize_attribute(attribute: str) -> Column:
    return F.translate(attribute, string.ascii_uppercase + " ", string.ascii_lowercase)
