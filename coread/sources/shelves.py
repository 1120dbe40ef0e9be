"""Parse and validate the bookshelf change feed."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.functions.ids import book_key, reader_id

ADD, REMOVE = "add", "remove"

CHANGE_SCHEMA = (
    "reader string, book string, changed_at timestamp, change_id long, is_add boolean"
)


def classify_changes(feed: DataFrame) -> DataFrame:
    """Add ``reader``, ``book`` and a rejection ``reason`` (null if the change is valid)."""
    reader = reader_id(F.col("uid"), F.col("appudid"))
    book = book_key(F.col("gid"))
    reason = (
        F.when(reader.isNull(), "no_reader")
        .when(book.isNull(), "no_book")
        .when(F.col("changed_at").isNull(), "no_time")
        .when(F.col("op").isNull() | ~F.col("op").isin(ADD, REMOVE), "unknown_op")
    )
    return feed.withColumns({"reader": reader, "book": book, "reason": reason})


def filter_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the valid changes, projected to ``CHANGE_SCHEMA``."""
    valid_changes = classify_changes(feed).filter(F.col("reason").isNull())
    return valid_changes.select(
        "reader",
        "book",
        "changed_at",
        "change_id",
        (F.col("op") == ADD).alias("is_add"),
    )


def last_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each reader and book, breaking ties by highest ``change_id``."""
    latest_change = F.max(F.struct("changed_at", "change_id", "is_add"))
    return (
        changes.groupBy("reader", "book")
        .agg(latest_change.alias("last"))
        .select("reader", "book", "last.*")
    )


def get_shelves_as_of(feed: DataFrame, as_of_date: date) -> DataFrame:
    """Return a snapshot of shelved ``reader`` and ``book`` pairs at the end of the given UTC day."""
    cutoff = datetime.combine(as_of_date + timedelta(days=1), time(), timezone.utc)
    changes = filter_valid_changes(feed).filter(F.col("changed_at") < cutoff)
    return last_changes(changes).filter("is_add").select("reader", "book")
