"""Streaming sessionization of each reader's reads."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from coread.operators.gathering import collect_sorted_sets
from coread.operators.reshaping import union_all
from coread.sources.events import extract_timed_reads
from coread.storage.scratch import materialize
from coread.storage.tables import UpsertTable, StoredTable
from coread.streaming.job import TableJob
from coread.streaming.state import pre_aggregate, update_by_key

GAP_SECONDS = 1800

_INTERVAL = "reader string, start long, end long, n_reads long"


class ReadingSessions(TableJob):
    """Sessionizes reads by device time. A session ends after more than ``gap_seconds`` of inactivity.

    Reads in the same time slot of that length always share a session, so they are pre-aggregated into an
    interval before any shuffle. The state store holds each reader's session intervals, so late data can extend
    a session or merge two. Books are stored as separate rows by slot, so even for the unbounded session of a
    shared id, a batch writes only its own books.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = GAP_SECONDS
    ) -> None:
        super().__init__(spark, path)
        self.gap_seconds = gap_seconds
        self._sessions = UpsertTable(
            spark, f"{path}/sessions", _INTERVAL, ["reader", "start"]
        )
        self._books = StoredTable(
            spark, f"{path}/session_books", "reader string, slot long, book string"
        )

    def events(self, log: DataFrame) -> DataFrame:
        """Return changed sessions and the ``book`` of each read. Zero ``n_reads`` marks a session for deletion."""
        read_ts = F.unix_seconds("at")
        reads = extract_timed_reads(log, "time").withColumns(
            {
                "slot": self._slot(read_ts),
                "start": read_ts,
                "end": read_ts,
                "n_reads": F.lit(1).cast("long"),
            }
        )
        intervals = pre_aggregate(
            reads, ["reader", "slot"], start="min", end="max", n_reads="sum"
        ).drop("slot")
        update_state = partial(_merge_sessions, gap_seconds=self.gap_seconds)
        changes = update_by_key(
            intervals,
            ["reader"],
            update_state,
            "sessions array<array<long>>",
            _INTERVAL,
        )
        return union_all(changes, reads.select("reader", "slot", "book"))

    def apply(self, events: DataFrame, batch_id: int) -> None:
        events = materialize(events)
        self._books.append(
            events.select("reader", "slot", "book").dropna().distinct(), batch_id
        )
        self._sessions.upsert(
            events.filter(F.col("n_reads") > 0),
            batch_id,
            delete=events.filter(F.col("n_reads") == 0),
        )

    def result(self) -> DataFrame:
        slots = F.explode(
            F.sequence(self._slot(F.col("start")), self._slot(F.col("end")))
        )
        # Force a sort-merge join. Both tables grow with the log and must not be broadcast, however small their files.
        books = self._books.read().hint("merge")
        session_books = (
            self._sessions.read()
            .withColumn("slot", slots)
            .join(books, ["reader", "slot"])
        )
        return collect_sorted_sets(
            session_books, ["reader", "start", "end", "n_reads"], "book"
        ).select(
            "reader",
            F.timestamp_seconds("start").alias("started_at"),
            F.timestamp_seconds("end").alias("ended_at"),
            "n_reads",
            F.col("values").alias("books"),
        )

    def _slot(self, seconds: Column) -> Column:
        return F.floor(seconds / self.gap_seconds)


def _merge_sessions(
    key: tuple, pieces: Iterator[tuple], state: GroupState, gap_seconds: int
) -> Iterator[tuple]:
    """Merge ``(start, end, n_reads)`` intervals into a reader's sessions and yield upserts and tombstones."""
    previous = set(map(tuple, state.get[0])) if state.exists else set()
    merged: list[tuple] = []
    for start, end, n_reads in sorted([*previous, *pieces]):
        if merged and start - merged[-1][1] <= gap_seconds:
            start, prev_end, prev_n_reads = merged.pop()
            end, n_reads = max(end, prev_end), n_reads + prev_n_reads
        merged.append((start, end, n_reads))
    state.update((list(map(list, merged)),))
    starts = {start for start, _, _ in merged}
    yield from ((*key, *session) for session in merged if session not in previous)
    yield from (
        (*key, start, end, 0) for start, end, _ in previous if start not in starts
    )
