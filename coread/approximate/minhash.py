"""Finding clearly similar books by MinHash banding, without counting every pair that shares a reader.

A band names the two readers of a book that come first under two hash functions. Books meet when they
agree in a band, which happens with about the square of their similarity. With 80 bands, over 99.5% of
the pairs at 0.3 meet, and more above that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.approximate.sketches import (
    SIMILARITY_PRECISION,
    estimate_similarity,
    build_reader_sketches,
)
from coread.operators.pairing import co_occurrences
from coread.similarity.audiences import Audiences
from coread.storage.scratch import materialize

# Bands are computed in groups, as one aggregate of them all would be too wide for generated code.
BAND_GROUPS = 5
BANDS_PER_GROUP = 16

MIN_ESTIMATE = 0.2

# The low bits of every hash are the same for one reader, and so tell whose hash a minimum is.
READER_MASK = 2**20 - 1


def find_similar_pairs(
    audiences: Audiences, min_estimate: float = MIN_ESTIMATE
) -> DataFrame:
    """The ``book1`` < ``book2`` that meet in a band and whose ``est_sim`` is at least ``min_estimate``."""
    sizes = "n_readers1", "n_readers2"
    met = co_occurrences(materialize(_build_lsh_bands(audiences)), ["band"], "book")
    candidates = (
        met.filter(F.least(*sizes) >= min_estimate * F.greatest(*sizes))
        .select("book1", "book2")
        .distinct()
    )
    sketches = materialize(
        build_reader_sketches(audiences.supported(), ["book"], SIMILARITY_PRECISION)
    )
    return estimate_similarity(candidates, sketches).filter(
        F.col("est_sim") >= min_estimate
    )


def _build_lsh_bands(audiences: Audiences) -> DataFrame:
    def first_reader(function: int) -> Column:
        order = F.xxhash64("identity", "group", F.lit(function))
        return F.min(
            order.bitwiseAND(~READER_MASK).bitwiseOR(
                F.col("identity").bitwiseAND(READER_MASK)
            )
        )

    minima = [
        F.struct(
            first_reader(2 * band).alias("one"),
            first_reader(2 * band + 1).alias("other"),
        )
        for band in range(BANDS_PER_GROUP)
    ]
    bands = (
        audiences.supported()
        .withColumn("identity", F.xxhash64("reader"))
        .withColumn("group", F.explode(F.sequence(F.lit(1), F.lit(BAND_GROUPS))))
        .groupBy("book", "n_readers", "group")
        .agg(F.array(*minima).alias("minima"))
        .select("book", "n_readers", F.inline("minima"))
    )
    # A band that names one reader twice would gather all the books of a crawler.
    two_readers = F.col("one").bitwiseXOR(F.col("other")).bitwiseAND(READER_MASK) != 0
    return bands.filter(two_readers).select(
        F.xxhash64("one", "other").alias("band"), "book", "n_readers"
    )
