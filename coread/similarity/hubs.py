"""Pruning of book pairs that co-occur only through a hub, such as a crawler or a shared placeholder id.

A hub generates a quadratic number of pairs, few of which matter to jobs that need only the most similar or
most frequent ones. Each book therefore encodes its largest hubs in a short array. The self-join on reader
skips a hub when both books encode it; if they co-occur through another reader, the size of the intersection
of their arrays is added to the count. This works for any number of hubs and keeps counts exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.functions.sets import subsets
from coread.operators.pairing import tiled_join
from coread.operators.ranking import top_k
from coread.operators.reshaping import symmetrize_pairs, add_column_suffix
from coread.similarity.audiences import Audiences
from coread.similarity.pairs import PAIR_COLUMNS
from coread.storage.scratch import materialize, materialize_with_count

# Only readers with more supported books than this are worth encoding as hubs.
HUB_BOOKS = 256
# Candidates are generated for each of the 2 ** SLICE_HUBS subsets of each slice of a book's hub array.
SLICE_HUBS = 6


@dataclass(frozen=True)
class HubEncodedAudiences:
    """Audiences with each book's largest hubs encoded as an array.

    Generated pairs have ``PAIR_COLUMNS`` and ``n_shared``, of which the encoded hubs contribute ``n_folded``.

    :param books: each supported ``book`` with ``n_readers`` and the ids of its encoded ``hubs``, if any.
    :param members: the same columns for each ``reader`` of the book, plus their ``hub`` id (null for non-hubs).
    """

    books: DataFrame
    members: DataFrame
    scope: tuple[str, ...]

    @classmethod
    def of(
        cls, audiences: Audiences, hubs_per_book: int, hub_books: int = HUB_BOOKS
    ) -> HubEncodedAudiences | None:
        """Encode up to ``hubs_per_book`` hubs for each book, or return None if there are no hubs."""
        hub_readers = audiences.readers().filter(F.col("n_books") > hub_books)
        hubs, n_hubs = materialize_with_count(
            hub_readers.withColumn("hub", F.monotonically_increasing_id())
        )
        if not n_hubs:
            return None
        book_keys = audiences.by_book
        reader_keys = audiences.by_reader
        members = audiences.memberships.join(hubs, reader_keys, "left")
        top_hubs = top_k(
            members.filter(F.col("hub").isNotNull()),
            book_keys,
            [F.desc("n_books"), "reader"],
            hubs_per_book,
        )
        hub_arrays = top_hubs.groupBy(*book_keys).agg(
            F.sort_array(F.collect_list("hub")).alias("hubs")
        )
        books = materialize(audiences.books.join(hub_arrays, book_keys, "left"))
        return cls(
            books,
            materialize(members.drop("n_books").join(books, book_keys)),
            audiences.scope,
        )

    def counted_pairs(self) -> DataFrame:
        """Return exact counts for pairs ``book1`` < ``book2`` that share a reader who is not in both hub arrays."""
        reader_keys = [*self.scope, "reader"]
        is_ordered = F.col("book1") < F.col("book2")
        members = self.members.withColumn(
            "is_folded", F.array_contains("hubs", F.col("hub")).eqNullSafe(True)
        )
        unencoded = members.filter(~F.col("is_folded"))
        matches = tiled_join(
            add_column_suffix(unencoded, "1", reader_keys),
            add_column_suffix(members, "2", reader_keys),
            reader_keys,
        )
        # Two unencoded memberships match in both directions; keep one to avoid double counting.
        deduplicated = matches.filter(F.col("is_folded2") | is_ordered).select(
            *self.scope, *PAIR_COLUMNS, _count_shared_hubs()
        )
        grouped_pairs = (
            symmetrize_pairs(deduplicated)
            .filter(is_ordered)
            .groupBy(*deduplicated.columns)
        )
        return grouped_pairs.agg((F.count("*") + F.col("n_folded")).alias("n_shared"))

    def hub_offers(self, k: int) -> DataFrame:
        """Pair each ``book1`` with the ``k`` least-read books that share each subset of its hub array.

        For a fixed set of shared readers, similarity decreases with audience size. So if no array is longer
        than ``SLICE_HUBS``, these candidates include every pair missing from :meth:`counted_pairs` that could
        be in a book's top ``k``. Only encoded hubs are counted.
        """
        subset_keys = [*self.scope, "part"]
        hub_subsets = (
            self.books.filter(F.col("hubs").isNotNull())
            .withColumn(
                "start",
                F.explode(F.sequence(F.lit(1), F.size("hubs"), F.lit(SLICE_HUBS))),
            )
            .withColumn(
                "part", F.explode_outer(subsets(F.slice("hubs", "start", SLICE_HUBS)))
            )
            .drop("start")
        )
        # Take k + 1 because a book may match itself.
        least_read = materialize(
            top_k(hub_subsets, subset_keys, ["n_readers", "book"], k + 1)
        )
        candidates = add_column_suffix(hub_subsets, "1", subset_keys).join(
            add_column_suffix(least_read, "2", subset_keys), subset_keys
        )
        pairs = (
            candidates.filter(F.col("book1") != F.col("book2"))
            .select(*self.scope, *PAIR_COLUMNS, _count_shared_hubs())
            .distinct()
        )
        return pairs.withColumn("n_shared", F.col("n_folded").cast("long"))


def _count_shared_hubs() -> Column:
    return F.coalesce(
        F.array_size(F.array_intersect("hubs1", "hubs2")), F.lit(0)
    ).alias("n_folded")
