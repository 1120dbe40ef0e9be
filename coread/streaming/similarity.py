"""Incrementally maintained book similarity over a sliding window, replacing the nightly rebuild."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.defaults import MIN_READERS, MONTH_DAYS
from coread.operators.pairing import tiled_join
from coread.operators.reshaping import add_column_suffix
from coread.similarity.lookup import join_pair_books
from coread.similarity.pairs import PAIR_COLUMNS, with_jaccard
from coread.sources.events import classify_lines
from coread.storage.scratch import materialize, materialize_with_metrics
from coread.storage.tables import MergedTable
from coread.streaming.job import TableJob

DAY_SECONDS = 86_400


class LiveSimilarity(TableJob):
    """Maintains book similarity over a sliding window that ends on the day of the latest log line.

    The state store holds each reader's recent reads. Each micro-batch appends only the per-book and per-pair
    reader count deltas for the readers it contains. A reader is counted under the day they last read a book, and
    for a pair under the earlier of the two days, so a day expires by dropping its counts without reprocessing its
    readers. Pairs are counted even if their books are still below minimum support, and scores are computed at
    read time, so a new reader of a popular book does not rewrite all of its pairs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        n_days: int = MONTH_DAYS,
        min_readers: int = MIN_READERS,
    ) -> None:
        super().__init__(spark, path)
        self.n_days = n_days
        self.min_readers = min_readers

    def events(self, log: DataFrame) -> DataFrame:
        """Return all ``reads`` for each reader and span in the batch. New reads are tagged with the current ``batch``.

        Spans are twice the window length and overlap by half, so the window is always contained in the next span
        to end. The state store evicts a span as soon as the watermark passes it.
        """
        # Keep lines that are not reads, with a null reader and book, because their day also advances the window.
        id_cols = (
            F.when(F.col("reason").isNull(), F.col(name)).alias(name)
            for name in ("reader", "book")
        )
        day = F.unix_date("ds")
        midnight = F.timestamp_seconds(day.cast("long") * DAY_SECONDS)
        # In a streaming query this is constant within a micro-batch and is checkpointed for replay.
        batch = F.current_timestamp().alias("batch")
        lines = classify_lines(log).select(
            *id_cols, day.alias("day"), midnight.alias("midnight"), batch
        )
        span = F.window("midnight", f"{2 * self.n_days} days", f"{self.n_days} days")
        by_span = lines.withWatermark("midnight", "0 days").groupBy("reader", span)
        spans = by_span.agg(
            F.collect_set(F.struct("book", "day", "batch")).alias("reads")
        )
        return spans.select(
            "reader",
            "reads",
            batch,
            (F.unix_seconds("window.end") / DAY_SECONDS).alias("span_end"),
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        spans, metrics = materialize_with_metrics(
            events, last_day=F.max(F.array_max("reads.day"))
        )
        if metrics["last_day"] is None:
            return
        last_day = max(
            metrics["last_day"], self._pairs().version().notes.get("last_day", 0)
        )
        members = materialize(self._members(spans, last_day))
        sizes = self._sizes(last_day)
        pairs = self._pairs(last_day)
        sizes.append(_count_deltas(members, "n_readers"), batch_id)
        pair_deltas = _count_deltas(_changed_reader_pairs(members), "n_shared")
        pairs.append(
            pair_deltas, batch_id, sizes=sizes.version().number, last_day=last_day
        )

    def result(self) -> DataFrame:
        # The sizes table is committed first, so each pairs version records its matching sizes version.
        version = self._pairs().version()
        last_day = version.notes.get("last_day", 0)
        sizes = self._sizes(last_day)
        pairs = self._pairs(last_day)
        by_book = sizes.read(
            version=sizes.version(version.notes.get("sizes", 0))
        ).groupBy("book")
        books = by_book.agg(F.sum("n_readers").alias("n_readers"))
        books = materialize(books.filter(F.col("n_readers") >= self.min_readers))
        daily_pairs = join_pair_books(
            pairs.read(books.select(F.col("book").alias("book1")), version), books
        )
        scored = with_jaccard(
            daily_pairs.groupBy(*PAIR_COLUMNS).agg(F.sum("n_shared").alias("n_shared"))
        )
        return scored.select("book1", "book2", "n_shared", "sim")

    def _members(self, spans: DataFrame, last_day: int) -> DataFrame:
        """Return the last read day ``before`` and ``after`` the batch for each ``reader`` and ``book`` in the window."""
        current_spans = spans.filter(
            F.col("span_end") == (last_day // self.n_days + 1) * self.n_days
        )
        reads = current_spans.select(
            "reader", "batch", F.explode("reads").alias("read")
        )
        day = F.col("read.day")
        prior_read_day = F.when(F.col("read.batch") != F.col("batch"), day)
        by_member = reads.filter(day > last_day - self.n_days).groupBy(
            "reader", "read.book"
        )
        return by_member.agg(
            F.max(prior_read_day).alias("before"), F.max(day).alias("after")
        )

    def _sizes(self, last_day: int = 0) -> MergedTable:
        return self._daily_counts("sizes", "book string", "n_readers", last_day)

    def _pairs(self, last_day: int = 0) -> MergedTable:
        return self._daily_counts(
            "pairs", "book1 string, book2 string", "n_shared", last_day
        )

    def _daily_counts(
        self, name: str, key_schema: str, count_col: str, last_day: int
    ) -> MergedTable:
        """Return a table that sums count deltas, dropping those that net to zero or have expired by ``last_day``."""

        def merge_deltas(df: DataFrame) -> DataFrame:
            by_key = df.filter(F.col("day") > last_day - self.n_days).groupBy(
                *df.drop(count_col).columns
            )
            return by_key.agg(F.sum(count_col).alias(count_col)).filter(
                F.col(count_col) != 0
            )

        return MergedTable(
            self.spark,
            f"{self.path}/{name}",
            f"{key_schema}, day int, {count_col} long",
            merge_deltas,
        )


def _changed_reader_pairs(members: DataFrame) -> DataFrame:
    """Return each reader's pairs involving a changed book, with the day they count under ``before`` and ``after``."""
    changed = add_column_suffix(members.filter(_has_changed()), "1", ["reader"])
    all_members = add_column_suffix(members, "2", ["reader"])
    # Deduplicate pairs in which both books changed, since the join emits them twice.
    matches = tiled_join(changed, all_members, ["reader"]).filter(
        ~_has_changed("2") | (F.col("book1") < F.col("book2"))
    )
    was_shared = F.col("before1").isNotNull() & F.col("before2").isNotNull()
    return matches.select(
        F.least("book1", "book2").alias("book1"),
        F.greatest("book1", "book2").alias("book2"),
        F.when(was_shared, F.least("before1", "before2")).alias("before"),
        F.least("after1", "after2").alias("after"),
    )


def _count_deltas(df: DataFrame, count_col: str) -> DataFrame:
    """For each changed row, emit a ``count_col`` of +1 for its new ``day`` and -1 for its previous day, if any."""
    deltas = F.stack(
        F.lit(2), "after", F.lit(1).cast("long"), "before", F.lit(-1).cast("long")
    ).alias("day", count_col)
    return (
        df.filter(_has_changed()).select("*", deltas).filter(F.col("day").isNotNull())
    )


def _has_changed(suffix: str = "") -> Column:
    return ~F.col(f"before{suffix}").eqNullSafe(F.col(f"after{suffix}"))
