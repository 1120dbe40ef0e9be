"""Approximate nearest neighbours of each book, at a cost linear in the number of memberships.

Each reader's books are sorted and paired within a sliding window. The sort key is a weighted MinHash of
each book's most active readers, so books with overlapping audiences tend to sort close together. It is
seeded per reader, giving a pair another chance of being found with each shared reader. A shared reader
contributes most when the audience is small, so a reader's few least-read books (anchors) are paired with
all the rest. Candidates are ranked using a lower bound on their shared readers, and the best are counted exactly.

Most readers have so few books that all their pairs are generated, so their contribution is already exact. Only
the remaining *heavy* readers need sorting, are carried in the pairs' signatures, and are looked up at the end.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.defaults import N_NEIGHBOURS
from coread.operators.pairing import co_occurrences, repartition_by_output_size
from coread.operators.ranking import rank_rows, top_k
from coread.operators.reshaping import symmetrize_pairs, add_column_suffix, union_all
from coread.similarity.audiences import Audiences
from coread.similarity.lookup import common_readers, join_pair_books
from coread.similarity.neighbours import select_top_k_pairs, rank_neighbours
from coread.similarity.pairs import PAIR_COLUMNS
from coread.storage.scratch import materialize, materialize_with_metrics

ORDER_DEPTH = 6


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the search. Increasing any of them improves recall at a higher cost.

    :param window: number of subsequent books in a reader's sorted list that each book is paired with.
    :param anchors: number of a reader's least-read books that are paired with all the others.
    :param signature: number of a book's most active readers that are compared for every candidate pair.
    :param shortlist: number of candidate pairs that are counted exactly per requested neighbour.
    """

    window: int = 128
    anchors: int = 32
    signature: int = 64
    shortlist: int = 3


def find_approx_neighbours(
    audiences: Audiences, k: int = N_NEIGHBOURS, accuracy: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to ``k`` rows per ``book`` with ``pos``, ``neighbour`` and the exact ``n_shared`` and ``sim``."""
    members = materialize(
        audiences.supported().join(materialize(audiences.readers()), "reader")
    )
    top_readers = top_k(
        members, ["book"], [F.desc("n_books"), "reader"], accuracy.signature
    )
    signature = F.collect_list(
        F.struct(F.xxhash64("reader").alias("id"), "n_books")
    ).alias("signature")
    books = materialize(top_readers.groupBy("book", "n_readers").agg(signature))

    heavy_threshold = accuracy.anchors + accuracy.window
    is_heavy = F.col("n_books") > heavy_threshold
    heavy_members = members.filter(is_heavy)
    ordinary_members = members.filter(~is_heavy).select("reader", "book")
    pair_occurrences = union_all(
        co_occurrences(ordinary_members, ["reader"], "book").select(
            "book1", "book2", F.lit(True).alias("is_ordinary")
        ),
        _generate_candidate_pairs(
            _rank_memberships(heavy_members, books, accuracy.anchors), accuracy
        ),
    )
    pair_counts = pair_occurrences.groupBy("book1", "book2").agg(
        F.count_if("is_ordinary").alias("n_ordinary"),
        F.count_if(~F.col("signs_both")).alias("n_met"),
    )
    heavy_reader_ids = F.filter(
        "signature", lambda reader: reader["n_books"] > heavy_threshold
    )["id"]
    pairs = join_pair_books(
        pair_counts, materialize(books.withColumn("signature", heavy_reader_ids))
    )
    lower_bound = (
        F.col("n_ordinary")
        + F.col("n_met")
        + F.size(F.array_intersect("signature1", "signature2"))
    )
    candidates = pairs.select(
        *PAIR_COLUMNS, "n_ordinary", lower_bound.alias("n_shared")
    )
    shortlist = materialize(
        select_top_k_pairs(symmetrize_pairs(candidates), accuracy.shortlist * k).select(
            *PAIR_COLUMNS, "n_ordinary"
        )
    )

    pair_readers = union_all(
        shortlist,
        common_readers(replace(audiences, memberships=heavy_members), shortlist),
    )
    n_shared = F.col("n_ordinary") + F.count("reader")
    return rank_neighbours(
        pair_readers.groupBy(*shortlist.columns).agg(n_shared.alias("n_shared")), k
    )


def _rank_memberships(
    members: DataFrame, books: DataFrame, n_anchors: int
) -> DataFrame:
    """Add each book's ``rank`` per reader, anchors first; ``signs`` flags readers in the book's signature."""

    def weighted_hash(signature_entry: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(signature_entry["id"], "reader"), 11) + 1
        ) / 2.0**53
        return -F.log(uniform) / signature_entry["n_books"]

    anchors = top_k(members, ["reader"], ["n_readers", "book"], n_anchors).select(
        "reader", "book", "pos"
    )
    sort_key = F.when(
        F.col("pos").isNull(),
        F.slice(F.sort_array(F.transform("signature", weighted_hash)), 1, ORDER_DEPTH),
    )
    in_signature = F.array_contains("signature.id", F.xxhash64("reader"))
    enriched = members.join(anchors, ["reader", "book"], "left").join(
        books.drop("n_readers"), "book"
    )
    keyed = materialize(
        enriched.select(
            "reader",
            "book",
            "n_books",
            in_signature.alias("signs"),
            sort_key.alias("order"),
        )
    )
    return rank_rows(keyed, ["reader"], ["order", "book"]).drop("order")


def _generate_candidate_pairs(ranked: DataFrame, accuracy: SearchConfig) -> DataFrame:
    """Generate each reader's window and anchor pairs (``book1`` < ``book2``).

    ``signs_both`` is true when the reader is in the signatures of both books.
    """
    pairs_per_row = F.least("rank", F.lit(accuracy.window + accuracy.anchors))
    ranked, metrics = materialize_with_metrics(ranked, n_pairs=F.sum(pairs_per_row))
    current_bucket, last_bucket = (
        F.floor(F.col(col_name) / accuracy.window) for col_name in ("rank", "n_books")
    )
    target_buckets = F.sequence(
        current_bucket,
        F.when(F.col("rank") <= accuracy.anchors, last_bucket).otherwise(
            current_bucket + 1
        ),
    )
    join_keys = ["reader", "stretch"]
    left, right = (
        repartition_by_output_size(
            add_column_suffix(ranked.withColumn("stretch", bucket), suffix, join_keys),
            join_keys,
            metrics["n_pairs"] or 0,
        )
        for bucket, suffix in ((F.explode(target_buckets), "1"), (current_bucket, "2"))
    )
    distance = F.col("rank2") - F.col("rank1")
    pairs = left.join(right.hint("merge"), join_keys).filter(
        (distance > 0)
        & ((distance <= accuracy.window) | (F.col("rank1") <= accuracy.anchors))
    )
    return pairs.select(
        F.least("book1", "book2").alias("book1"),
        F.greatest("book1", "book2").alias("book2"),
        (F.col("signs1") & F.col("signs2")).alias("signs_both"),
    )
