"""Set similarity join: find all pairs that meet a Jaccard threshold without scoring every pair.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik 2006; Xiao et al. 2008), with the prefixes
extended by one member (Wang, Li and Feng 2012). Each set's members are ordered by ascending frequency.
If two sets share at least ``t`` members, their two rarest shared members precede the last ``t - 2``
positions of both sets. The most frequent members, which would generate nearly all pairs, sort last
and are only used to verify the few remaining candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coread.operators.pairing import tiled_join
from coread.operators.reshaping import symmetrize_pairs, add_column_suffix
from coread.similarity.audiences import Audiences
from coread.similarity.lookup import count_shared_readers
from coread.similarity.pairs import PAIR_COLUMNS, with_jaccard
from coread.storage.scratch import materialize


def find_similar_pairs(audiences: Audiences, threshold: float) -> DataFrame:
    """Return pairs ``book1`` < ``book2`` with ``sim`` >= ``threshold``, with their reader counts and ``n_shared``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")

    def min_overlap(size1: Column, size2: Column) -> Column:
        """Return the required overlap of two sets, with a tolerance so floating-point error cannot inflate it."""
        return F.ceil((size1 + size2) * (threshold / (1 + threshold) * (1 - 1e-12)))

    size = F.col("n_readers")
    size1 = F.col("n_readers1")
    size2 = F.col("n_readers2")
    # The larger set's match is at least `threshold` times its size; the smaller set's match is at least its own size.
    overlap_bound = F.col("remaining") + 1
    larger_prefixes = materialize(
        _with_remaining_count(audiences).filter(
            overlap_bound >= min_overlap(size, size * threshold)
        )
    )
    smaller_prefixes = larger_prefixes.filter(overlap_bound >= min_overlap(size, size))

    candidates = (
        tiled_join(
            add_column_suffix(smaller_prefixes, "1", ["reader"]),
            add_column_suffix(larger_prefixes, "2", ["reader"]),
            ["reader"],
        )
        .filter(
            (size1 < size2) | ((size1 == size2) & (F.col("book1") < F.col("book2")))
        )
        .filter(
            F.least(size1, F.col("remaining1") + 1, F.col("remaining2") + 1)
            >= min_overlap(size1, size2)
        )
        .groupBy(*PAIR_COLUMNS)
        .count()
        .filter(F.col("count") >= F.least(min_overlap(size1, size2), F.lit(2)))
        .drop("count")
    )
    scored_pairs = with_jaccard(
        count_shared_readers(audiences, materialize(candidates))
    )
    return symmetrize_pairs(scored_pairs.filter(F.col("sim") >= threshold)).filter(
        F.col("book1") < F.col("book2")
    )


def _with_remaining_count(audiences: Audiences) -> DataFrame:
    """Return memberships with ``remaining``, the number of set members at least as frequent as the current one.

    The count is derived from a per-set frequency histogram, so no task has to sort the members of a large set.
    """
    members = (
        audiences.supported()
        .join(materialize(audiences.readers()), "reader")
        .filter(F.col("n_books") > 1)
    )
    histogram = members.groupBy("book", "n_books").count()
    remaining = F.sum("count").over(
        Window.partitionBy("book").orderBy(F.desc("n_books"))
    )
    remaining_counts = materialize(
        histogram.select("book", "n_books", remaining.alias("remaining"))
    )
    return members.join(remaining_counts, ["book", "n_books"]).select(
        "reader", "book", "n_readers", "remaining"
    )
