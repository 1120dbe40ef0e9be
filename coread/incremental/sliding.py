"""Incrementally maintain a similarity table over a sliding date window, without recounting all pairs.

A membership is active while its latest read is in the window and its book meets minimum support. When
the window advances, only memberships that become active or inactive are paired with their reader's
other books, and the resulting deltas are added to the stored shared-reader counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import MIN_READERS, MONTH_DAYS
from coread.functions.sets import jaccard
from coread.incremental.publishing import KEEP, classify_changes
from coread.operators.pairing import tiled_join
from coread.operators.reshaping import add_column_suffix, union_all
from coread.similarity.lookup import join_pair_books
from coread.storage.scratch import materialize
from coread.storage.tables import StoredTable


class SlidingSimilarity:
    """Persisted window state: reader-book memberships and each pair's score before and after the last advance."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_days: int = MONTH_DAYS,
        min_readers: int = MIN_READERS,
    ) -> None:
        self.n_days = n_days
        self.min_readers = min_readers
        self._members = StoredTable(
            spark, f"{path}/members", "reader string, book string, last_ds date"
        )
        self._pairs = StoredTable(
            spark,
            f"{path}/pairs",
            "book1 string, book2 string, n_shared long, old_sim double, new_sim double",
        )

    def last_day(self) -> date | None:
        """Return the window's end date, or None if it has never been advanced."""
        end_date = self._members.version().notes.get("last_day")
        return date.fromisoformat(end_date) if end_date else None

    def table(self) -> DataFrame:
        """Return the pairs (``book1`` < ``book2``) that share a reader in the window, with ``n_shared`` and ``sim``."""
        active_pairs = self._pairs.read().filter(F.col("n_shared") > 0)
        return active_pairs.select(
            "book1", "book2", "n_shared", F.col("new_sim").alias("sim")
        )

    def changes(self) -> DataFrame:
        """Return the pairs inserted, updated or deleted by the last advance."""
        return classify_changes(self._pairs.read()).filter(F.col("change_kind") != KEEP)

    def advance_to(self, end_date: date, reads: DataFrame) -> None:
        """Advance the window to ``end_date``, loading only the newly covered days from ``reads``.

        Pairs are committed before the memberships they were derived from. If the job fails between the
        two commits, a retry skips the pairs and still sees the previous memberships.
        """
        window = Days.ending(end_date, self.n_days)
        previous_end_date = self.last_day()
        load_id = end_date.toordinal()
        if self._members.has_load(load_id):
            return
        reads = (
            reads
            if previous_end_date is None
            else reads.filter(F.col("ds") > previous_end_date)
        )
        existing = self._members.read().withColumn("was_in", F.lit(True))
        incoming = reads.select(
            "reader", "book", F.col("ds").alias("last_ds"), F.lit(False).alias("was_in")
        )
        memberships = materialize(
            union_all(existing, incoming.filter(window.covers("last_ds")))
            .groupBy("reader", "book")
            .agg(F.max("last_ds").alias("last_ds"), F.bool_or("was_in").alias("was_in"))
            .withColumn("is_in", window.covers("last_ds"))
        )
        if not self._pairs.has_load(load_id):
            self._pairs.replace(self._rescored(memberships), load_id)
        self._members.replace(
            memberships.filter("is_in"), load_id, last_day=str(window.last)
        )

    def _rescored(self, memberships: DataFrame) -> DataFrame:
        reader_counts = memberships.groupBy("book").agg(
            F.count_if("was_in").alias("n_old"), F.count_if("is_in").alias("n_new")
        )
        supported_books = materialize(
            reader_counts.filter(F.greatest("n_old", "n_new") >= self.min_readers)
        )
        flagged_memberships = memberships.join(supported_books, "book").select(
            "reader",
            "book",
            (F.col("was_in") & (F.col("n_old") >= self.min_readers)).alias("counted"),
            (F.col("is_in") & (F.col("n_new") >= self.min_readers)).alias("counts"),
        )
        pair_counts = (
            union_all(
                self.table(),
                compute_pair_deltas(
                    flagged_memberships.filter(F.col("counted") | F.col("counts"))
                ),
            )
            .groupBy("book1", "book2")
            .agg(F.sum("n_shared").alias("n_shared"), F.max("sim").alias("old_sim"))
        )
        n_shared = F.col("n_shared")
        new_sim = F.when(
            n_shared > 0, jaccard(n_shared, F.col("n_new1"), F.col("n_new2"))
        )
        return join_pair_books(pair_counts, supported_books).withColumn(
            "new_sim", new_sim
        )


def compute_pair_deltas(memberships: DataFrame) -> DataFrame:
    """Return a row with an ``n_shared`` delta of 1 or -1 for each shared reader that a pair gains or loses.

    :param memberships: ``reader`` and ``book`` rows, flagged as previously active (``counted``) and
        currently active (``counts``).
    """

    def has_changed(suffix: str) -> Column:
        return F.col(f"counted{suffix}") != F.col(f"counts{suffix}")

    def both_active(flag: str) -> Column:
        return (F.col(f"{flag}1") & F.col(f"{flag}2")).cast("long")

    changed_memberships = add_column_suffix(memberships, "1", ["reader"]).filter(
        has_changed("1")
    )
    all_memberships = add_column_suffix(memberships, "2", ["reader"])
    # Avoid double counting: a pair matches twice when both of its memberships changed.
    matches = tiled_join(changed_memberships, all_memberships, ["reader"]).filter(
        ~has_changed("2") | (F.col("book1") < F.col("book2"))
    )
    return matches.select(
        F.least("book1", "book2").alias("book1"),
        F.greatest("book1", "book2").alias("book2"),
        (both_active("counts") - both_active("counted")).alias("n_shared"),
    ).filter(F.col("n_shared") != 0)
