"""Common input to all similarity measures: books that meet the minimum reader count, and their readers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import MIN_READERS, MONTH_DAYS, REGION_CLASSES
from coread.sources.events import extract_reads
from coread.sources.tables import Tables
from coread.storage.scratch import materialize

REGION = "userarea"


def extract_regional_memberships(log: DataFrame) -> DataFrame:
    """Return distinct (region class, ``book``, ``reader``) rows for reads with a known region class."""
    reads = extract_reads(log, [REGION])
    return (
        reads.filter(F.col(REGION).isin(*REGION_CLASSES))
        .select(REGION, "book", "reader")
        .distinct()
    )


@dataclass(frozen=True)
class Audiences:
    """Reader sets, stored as one row per member so that a bestseller's set is distributed across tasks.

    Other sets, such as an author's readers or a reader's books, can be compared using the same column names.

    :param memberships: distinct ``reader`` and ``book`` rows, including unsupported books, with optional weights.
    :param books: each supported ``book`` (one with enough readers), with ``n_readers`` and any extra aggregates.
    :param scope: grouping columns in both DataFrames, such as a region; each group is a separate model.
    """

    memberships: DataFrame
    books: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        memberships: DataFrame,
        min_readers: int = MIN_READERS,
        scope: Sequence[str] = (),
        **aggregates: Column,
    ) -> Audiences:
        """Materialize already distinct memberships and find the supported books, computing ``aggregates`` per book."""
        return cls.of_stored(materialize(memberships), min_readers, scope, **aggregates)

    @classmethod
    def of_stored(
        cls,
        memberships: DataFrame,
        min_readers: int = MIN_READERS,
        scope: Sequence[str] = (),
        **aggregates: Column,
    ) -> Audiences:
        """Like :meth:`of`, for memberships that are already materialized or cheap to rescan."""
        books = memberships.groupBy(*scope, "book").agg(
            F.count("*").alias("n_readers"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        return cls(
            memberships,
            materialize(books.filter(F.col("n_readers") >= min_readers)),
            tuple(scope),
        )

    @classmethod
    def recent(
        cls, tables: Tables, run_date: date, n_days: int = MONTH_DAYS
    ) -> Audiences:
        """Build audiences from the ``n_days`` of logs up to and including ``run_date``."""
        return cls.of(tables.memberships(Days.ending(run_date, n_days)))

    @property
    def by_book(self) -> list[str]:
        return [*self.scope, "book"]

    @property
    def by_reader(self) -> list[str]:
        return [*self.scope, "reader"]

    def supported(self) -> DataFrame:
        """Return the memberships of supported books, joined with the per-book columns."""
        return self.memberships.join(self.books, self.by_book)

    def readers(self) -> DataFrame:
        """Return each ``reader`` of a supported book, with their count of supported books as ``n_books``."""
        return (
            self.supported().groupBy(*self.by_reader).agg(F.count("*").alias("n_books"))
        )

    def only_readers(self, readers: DataFrame) -> Audiences:
        """Filter the memberships to the given readers, leaving per-book counts unchanged."""
        return replace(
            self,
            memberships=self.memberships.join(readers, self.by_reader, "left_semi"),
        )
