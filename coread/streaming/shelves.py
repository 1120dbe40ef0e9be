"""Streaming jobs on the bookshelf change feed."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coread.operators.reshaping import union_all
from coread.sources.events import extract_timed_reads
from coread.sources.shelves import filter_valid_changes
from coread.storage.scratch import materialize
from coread.storage.tables import MergedTable, merge_by
from coread.streaming.job import TableJob
from coread.streaming.state import batch_marker

MATCH_SECONDS = 24 * 3600


class ShelfCounts(TableJob):
    """Counts, per book, the readers whose latest change is an add and those whose latest change is a removal.

    The state store holds the changes for each (reader, book), tagged with their batch. The latest change retracts
    the contribution of the latest one from earlier batches and adds its own. Only these deltas are written.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._counts = MergedTable(
            spark,
            f"{path}/counts",
            "book string, n_shelved long, n_removed long, last_changed_at timestamp",
            merge_by(["book"], n_shelved=F.sum, n_removed=F.sum, last_changed_at=F.max),
        )

    def events(self, change_feed: DataFrame) -> DataFrame:
        changes = filter_valid_changes(change_feed).withColumn(
            "changed_at", F.unix_micros("changed_at")
        )
        tagged = changes.mapInPandas(
            _deduplicate_within_batches, changes.schema
        ).withColumn("batch", batch_marker())
        change = F.struct("changed_at", "change_id", "is_add", "batch")
        latest_changes = (
            tagged.groupBy("reader", "book")
            .agg(F.collect_set(change).alias("changes"))
            .select(
                "book",
                F.array_max(
                    F.filter("changes", lambda entry: entry["batch"] != batch_marker())
                ).alias("before"),
                F.array_max("changes").alias("after"),
            )
        )
        return latest_changes.select(
            "book",
            _count_delta(is_add=True).alias("n_shelved"),
            _count_delta(is_add=False).alias("n_removed"),
            F.timestamp_micros("after.changed_at").alias("last_changed_at"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.append(materialize(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class ShelfToRead(TableJob):
    """Matches each shelf add to the reader's first read of that book less than ``match_seconds`` later.

    Time is bucketed into periods of that length, and each add is assigned to its own period and the next. The
    state store holds the adds and the distinct read times (in seconds) per (reader, book, period), and emits only
    the keys a batch updates. A window in descending time order finds the next read for each add, which avoids
    joining every add to every read. An add's match is the earliest read found in any batch.
    """

    PERIOD = ("reader", "book", "period")

    def __init__(
        self, spark: SparkSession, path: str, match_seconds: int = MATCH_SECONDS
    ) -> None:
        super().__init__(spark, path)
        self.match_seconds = match_seconds
        self._matches = MergedTable(
            spark,
            f"{path}/matches",
            "change_id long, reader string, book string, added_at timestamp, first_read_at timestamp",
            merge_by(["change_id", "reader", "book", "added_at"], first_read_at=F.min),
        )

    def events(self, change_feed: DataFrame, log: DataFrame) -> DataFrame:
        """Return the full ``timeline`` of each updated period that has an add. Reads have a null ``change_id``."""
        period = F.floor(F.unix_seconds("at") / self.match_seconds)
        adds = (
            filter_valid_changes(change_feed)
            .where("is_add")
            .drop("is_add")
            .withColumnRenamed("changed_at", "at")
        )
        events = union_all(
            adds.withColumn("period", F.explode(F.array(period, period + 1))),
            extract_timed_reads(log, "time").withColumn("period", period),
        )
        timelines = events.groupBy(*self.PERIOD).agg(
            F.collect_set(F.struct("at", "change_id")).alias("timeline")
        )
        return timelines.where(
            F.exists("timeline", lambda event: event["change_id"].isNotNull())
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_read = F.col("change_id").isNull()
        desc_window = Window.partitionBy(*self.PERIOD).orderBy(F.desc("at"))
        events = materialize(batch_df).select(*self.PERIOD, F.inline("timeline"))
        with_next_read = events.withColumn(
            "next_read", F.min(F.when(is_read, F.col("at"))).over(desc_window)
        )
        is_match = (
            F.unix_micros("next_read") - F.unix_micros("at")
            < self.match_seconds * 10**6
        )
        matches = with_next_read.where(~is_read).withColumn(
            "first_read_at", F.when(is_match, F.col("next_read"))
        )
        self._matches.append(matches.withColumnRenamed("at", "added_at"), batch_id)

    def result(self) -> DataFrame:
        return self._matches.read()


def _deduplicate_within_batches(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep the latest change per (reader, book) in each Arrow batch, to reduce hot-key skew before the shuffle."""
    for changes in batches:
        sorted_changes = changes.sort_values(["changed_at", "change_id", "is_add"])
        yield sorted_changes.drop_duplicates(["reader", "book"], keep="last")


def _count_delta(is_add: bool) -> Column:
    """Return the change in the add or removal count when ``after`` replaces ``before``, which may be null."""
    before, after = (
        F.col(name)["is_add"].eqNullSafe(is_add).cast("long")
        for name in ("before", "after")
    )
    return after - before
