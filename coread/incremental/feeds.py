"""Current-state tables for the catalog, shelf and reading history feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.sources.books import (
    extract_keyed_exports,
    latest_exports,
    project_attributes,
)
from coread.sources.events import extract_reads
from coread.sources.shelves import (
    CHANGE_SCHEMA,
    classify_changes,
    last_changes,
    filter_valid_changes,
)
from coread.sources.tables import SCHEMAS
from coread.storage.tables import MergedTable, merge_by


class Catalog:
    """The latest export line for each book. Daily loads are idempotent and may arrive out of order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._books = MergedTable(
            spark,
            path,
            "book string, line string, first_ds date, last_ds date",
            latest_exports,
        )

    def load(self, exports: DataFrame) -> None:
        """Upsert books from export rows with ``ds`` and ``line`` columns."""
        self._books.append(extract_keyed_exports(exports))

    def books(self, *attributes: str) -> DataFrame:
        """Return each ``book`` with the requested attributes and its first and last export dates."""
        return project_attributes(self._books.read(), attributes).select(
            "book", *attributes, "first_ds", "last_ds"
        )


class Shelves:
    """Every reader's bookshelf. Removals are kept as tombstones so that an older, late-arriving add cannot undo them."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._last_changes = MergedTable(
            spark, f"{path}/last_changes", CHANGE_SCHEMA, last_changes
        )
        rejected_schema = f"{SCHEMAS['shelf_changes']}, reason string"
        self._rejected = MergedTable(
            spark, f"{path}/rejected", rejected_schema, lambda df: df.distinct()
        )

    def load(self, feed: DataFrame) -> None:
        """Apply valid changes and quarantine invalid ones."""
        self._rejected.append(
            classify_changes(feed).filter(F.col("reason").isNotNull())
        )
        self._last_changes.append(filter_valid_changes(feed))

    def shelved(self) -> DataFrame:
        """Return the current shelf entries (``reader``, ``book``) with the timestamp and id of the change that added each."""
        added = self._last_changes.read().filter("is_add")
        return added.select(
            "reader", "book", F.col("changed_at").alias("added_at"), "change_id"
        )

    def rejected(self) -> DataFrame:
        """Return the deduplicated rejected changes, each with its ``reason``."""
        return self._rejected.read()


class ReadingHistory:
    """Reads aggregated per reader and book, so that later runs need not decode old log partitions again.

    The loaded dates are committed together with the rows to prevent double counting.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._pairs = MergedTable(
            spark,
            path,
            "reader string, book string, first_ds date, last_ds date, n_days long, n_reads long",
            merge_by(
                ["reader", "book"],
                first_ds=F.min,
                last_ds=F.max,
                n_days=F.sum,
                n_reads=F.sum,
            ),
        )

    def load(self, log: DataFrame, date_range: Days) -> None:
        """Load the unprocessed days in ``date_range``, scanning no other log partitions. Each day must be complete."""
        loaded_days = self._pairs.version().notes.get("days", [])
        new_days = sorted(set(date_range) - set(map(date.fromisoformat, loaded_days)))
        if not new_days:
            return
        reads = extract_reads(
            log.filter(
                Days(new_days[0], new_days[-1]).covers() & F.col("ds").isin(new_days)
            )
        )
        summary = reads.groupBy("reader", "book").agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count_distinct("ds").alias("n_days"),
            F.count("*").alias("n_reads"),
        )
        self._pairs.append(summary, days=sorted([*loaded_days, *map(str, new_days)]))

    def pairs(self) -> DataFrame:
        return self._pairs.read()
