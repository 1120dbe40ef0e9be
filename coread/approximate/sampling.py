"""Downsample the books of very active readers to cap the number of pairs generated per reader."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.defaults import SEED
from coread.operators.ranking import top_k

SAMPLE_SIZE = 20


def sample_books(
    memberships: DataFrame, k: int = SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to ``k`` of each reader's ``n_books`` books, with an inverse-probability ``weight``.

    Sampling uses a hash of seed, reader and book, so it is deterministic regardless of row order or task retries.
    """
    book_counts = memberships.groupBy("reader").agg(F.count("*").alias("n_books"))
    sampled = top_k(
        memberships, ["reader"], [F.xxhash64(F.lit(seed), "reader", "book"), "book"], k
    )
    weight = F.col("n_books") / F.least("n_books", F.lit(k))
    return sampled.join(book_counts, "reader").select(
        "reader", "book", "n_books", weight.alias("weight")
    )
