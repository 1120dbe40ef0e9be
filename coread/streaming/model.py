"""Streaming counterparts of the nightly jobs: id dictionaries and book support."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.defaults import MIN_READERS
from coread.operators.dictionaries import KINDS, extract_ids, assign_indexes
from coread.operators.ranking import top_k
from coread.sources.events import extract_reads
from coread.storage.scratch import materialize, materialize_with_metrics
from coread.storage.tables import UpsertTable, MergedTable, StoredTable, merge_by
from coread.streaming.job import TableJob
from coread.streaming.state import batch_marker


class IdDictionaries(TableJob):
    """Assigns indexes to readers and books in order of first-seen date. An assigned index never changes."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._ids = StoredTable(
            spark, f"{path}/ids", "kind string, id string, first_ds date, idx long"
        )

    def events(self, log: DataFrame) -> DataFrame:
        return _track_first_seen(extract_ids(extract_reads(log), "ds"), "kind", "id")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        is_kind = {kind: F.col("kind") == kind for kind in KINDS}
        new_ids = batch_df.filter("is_new")
        new_ids, n_new = materialize_with_metrics(
            new_ids, **{kind: F.count_if(is_kind[kind]) for kind in KINDS}
        )
        n_existing = self._ids.version().notes.get("sizes", dict.fromkeys(KINDS, 0))
        offset = F.coalesce(
            *(F.when(is_kind[kind], n_existing[kind]) for kind in KINDS)
        )
        indexed_ids = assign_indexes(new_ids, order=["first_ds", "id"]).withColumn(
            "idx", offset + F.col("idx")
        )
        self._ids.append(
            indexed_ids,
            batch_id,
            sizes={kind: n_existing[kind] + n_new[kind] for kind in KINDS},
        )

    def result(self) -> DataFrame:
        return self._ids.read()


class BookSupport(TableJob):
    """Tracks books with at least ``min_readers`` distinct readers and the date each reached that threshold.

    The tables store only a book's reader count and its earliest ``min_readers`` readers. A reader's
    first-seen date can only decrease, so a reader can enter that set only in a batch that contains them.
    """

    def __init__(
        self, spark: SparkSession, path: str, min_readers: int = MIN_READERS
    ) -> None:
        super().__init__(spark, path)
        self.min_readers = min_readers
        self._sizes = MergedTable(
            spark,
            f"{path}/sizes",
            "book string, n_readers long",
            merge_by(["book"], n_readers=F.sum),
        )
        self._earliest = MergedTable(
            spark,
            f"{path}/earliest",
            "book string, reader string, first_ds date",
            self._keep_earliest,
        )
        self._supported = UpsertTable(
            spark,
            f"{path}/supported",
            "book string, n_readers long, first_ds date, supported_ds date",
            ["book"],
        )

    def events(self, log: DataFrame) -> DataFrame:
        return _track_first_seen(extract_reads(log), "book", "reader")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        book_readers = materialize(batch_df)
        self._sizes.append(
            book_readers.withColumn("n_readers", F.col("is_new").cast("long")), batch_id
        )
        self._earliest.append(book_readers, batch_id)

        affected_books = book_readers.select("book").distinct()
        by_book = self._earliest.read(matching=affected_books).groupBy("book")
        support_dates = by_book.agg(
            F.min("first_ds").alias("first_ds"), F.max("first_ds").alias("supported_ds")
        )
        supported_books = self._sizes.read(matching=affected_books).filter(
            F.col("n_readers") >= self.min_readers
        )
        self._supported.upsert(supported_books.join(support_dates, "book"), batch_id)

    def result(self) -> DataFrame:
        return self._supported.read()

    def _keep_earliest(self, book_readers: DataFrame) -> DataFrame:
        first_reads = book_readers.groupBy("book", "reader").agg(
            F.min("first_ds").alias("first_ds")
        )
        return top_k(
            first_reads, ["book"], ["first_ds", "reader"], self.min_readers
        ).drop("pos")


def _track_first_seen(stream: DataFrame, *keys: str) -> DataFrame:
    """Return each key in a batch with its earliest date so far (``first_ds``) and whether it is new (``is_new``).

    Uses a single aggregation because any task parallel to or downstream of the stateful operator would also
    report metrics for every state partition.
    """
    by_key = stream.withColumn("batch", batch_marker()).groupBy(*keys)
    return by_key.agg(
        F.min("ds").alias("first_ds"),
        (F.min("batch") == F.max("batch")).alias("is_new"),
    )
