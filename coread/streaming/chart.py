"""Sliding-window ranking of the most read books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.defaults import LIST_LENGTH
from coread.operators.ranking import top_k
from coread.operators.reshaping import deduplicate_within_batches
from coread.sources.events import SERVER_TIME, extract_timed_reads
from coread.storage.tables import MergedTable
from coread.streaming.job import TableJob

WINDOW_SECONDS = 24 * 3600
SLIDE_SECONDS = 6 * 3600


class LiveChart(TableJob):
    """Ranks the top ``k`` books by distinct readers over 24-hour windows of server time that slide every six hours.

    Spark's state store tracks the (reader, book) pairs in each window, so a batch emits only the counts
    that increased. Counts never decrease, so a window's new top ``k`` can be computed from those updates
    and its previous top ``k``.

    Late reads are always counted unless ``max_lateness`` sets a watermark, such as ``'14 days'``. Windows
    then close after that delay and their state is evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        k: int = LIST_LENGTH,
        max_lateness: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.k = k
        self.max_lateness = max_lateness
        self._leaders = MergedTable(
            spark,
            f"{path}/chart",
            "window_start timestamp, book string, n_readers long",
            self._chart,
        )

    def events(self, log: DataFrame) -> DataFrame:
        slide_start = F.timestamp_seconds(
            F.floor(F.unix_seconds("at") / SLIDE_SECONDS) * SLIDE_SECONDS
        )
        reads = deduplicate_within_batches(
            extract_timed_reads(log, SERVER_TIME).withColumn("at", slide_start)
        )
        if self.max_lateness:
            reads = reads.withWatermark("at", self.max_lateness)
        window = F.window("at", f"{WINDOW_SECONDS} seconds", f"{SLIDE_SECONDS} seconds")
        return (
            reads.select(window, "book", "reader")
            .dropDuplicates()
            .groupBy("window", "book")
            .agg(F.count("*").alias("n_readers"))
            .withColumn("window_start", F.col("window.start"))
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # Omit the load id so that a replayed batch is not skipped. Writing the same counts again is idempotent.
        self._leaders.append(batch_df)

    def result(self) -> DataFrame:
        return self._chart(self._leaders.read()).select(
            "window_start", "pos", "book", "n_readers"
        )

    def _chart(self, counts: DataFrame) -> DataFrame:
        latest_counts = counts.groupBy("window_start", "book").agg(
            F.max("n_readers").alias("n_readers")
        )
        return top_k(
            latest_counts, ["window_start"], [F.desc("n_readers"), "book"], self.k
        )
