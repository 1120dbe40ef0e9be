"""Per-reader 'read next' recommendations, refreshed whenever the reader opens a book."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.operators.ranking import rank_rows
from coread.operators.reshaping import symmetrize_pairs
from coread.recommend.readers import get_top_unread, build_ranking_lookup
from coread.sources.events import SERVER_TIME, extract_timed_reads
from coread.storage.scratch import materialize
from coread.storage.tables import UpsertTable
from coread.streaming.job import TableJob

READ_NEXT_LENGTH = 5
# Placeholder ids that faulty clients send for many different readers.
PLACEHOLDER_IDS = ("null", " 0", "0000000000000000")
SALT_BUCKETS_PER_PLACEHOLDER = 32


class ReadNext(TableJob):
    """Recommends the unread books most similar to the one a reader opened last.

    Similarities come from the static ``links`` table (``book1``, ``book2``, ``sim``). The state store holds the
    set of books each reader has opened, bounded by the catalog size. The ``placeholder_ids`` are hot keys that
    approach this bound, so their state is salted. This setting must not change across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        links: DataFrame,
        k: int = READ_NEXT_LENGTH,
        placeholder_ids: Sequence[str] = PLACEHOLDER_IDS,
    ) -> None:
        super().__init__(spark, path)
        self.k = k
        self.placeholder_ids = list(placeholder_ids)
        directed = symmetrize_pairs(links).withColumnsRenamed(
            {"book1": "current_book", "book2": "book"}
        )
        self._rankings = build_ranking_lookup(
            rank_rows(directed, ["current_book"], [F.desc("sim"), "book"]),
            ["current_book"],
        )
        self._lists = UpsertTable(
            spark,
            f"{path}/lists",
            "reader string, entries array<struct<pos: int, current_book: string, book: string, sim: double>>",
            ["reader"],
        )

    def events(self, log: DataFrame) -> DataFrame:
        """Return every salt bucket of each reader in a batch, with its ``books`` so far and the ``latest`` read."""
        n_salts = F.when(
            F.col("reader").isin(self.placeholder_ids), SALT_BUCKETS_PER_PLACEHOLDER
        ).otherwise(1)
        # Replicate a read to all of its reader's buckets so the state store emits them all. Only one stores the book.
        reads = extract_timed_reads(log, SERVER_TIME).withColumn(
            "part", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        book = F.when(
            F.pmod(F.xxhash64("book"), n_salts) == F.col("part"), F.col("book")
        )
        latest = F.min(F.struct((-F.unix_seconds("at")).alias("age"), "book"))
        return reads.groupBy("reader", "part").agg(
            F.collect_set(book).alias("books"), latest.alias("latest")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        buckets = materialize(batch_df)
        read_books = buckets.select("reader", F.explode("books").alias("book"))
        readers = buckets.groupBy("reader").agg(
            F.min("latest")["book"].alias("current_book"),
            F.sum(F.size("books")).alias("n_books"),
        )
        recommendations = get_top_unread(
            readers, self._rankings, read_books, self.k, ["current_book"]
        )
        entry = F.struct("pos", "current_book", "book", "sim")
        reader_lists = recommendations.groupBy("reader").agg(
            F.sort_array(F.collect_list(entry)).alias("entries")
        )
        self._lists.upsert(reader_lists, batch_id, delete=buckets)

    def result(self) -> DataFrame:
        return self._lists.read().select("reader", F.inline("entries"))
