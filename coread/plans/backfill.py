"""Backfill missed daily runs.

The windows of consecutive dates contain nearly the same reads, so log parsing and pair generation run once
per batch of dates. A bitmask on each (reader, book) row records which windows contain it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import MIN_READERS, MONTH_DAYS
from coread.functions.sets import bit_mask
from coread.plans.runs import get_run_folder
from coread.similarity.audiences import Audiences
from coread.similarity.lookup import join_pair_books
from coread.similarity.pairs import (
    build_full_similarity_table,
    aggregate_shared_readers,
    with_jaccard,
)
from coread.sources.events import extract_reads
from coread.storage.outputs import JobOutputs
from coread.storage.scratch import materialize, scratch_scope

DATES_PER_PASS = 16
TABLE_SCHEMA = "run_date date, book1 string, book2 string, n_shared long, sim double"


class Backfill:
    """Writes a full similarity table for each date as Parquet, with a success marker.

    The output path is ``<run date>/<n>-days/similarity_table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_root: str,
        n_days: int | str = MONTH_DAYS,
        min_readers: int = MIN_READERS,
    ) -> None:
        self.spark = spark
        self.output_root = output_root
        self.n_days = n_days
        self.min_readers = min_readers

    def run(self, read_log: Callable[[Days], DataFrame], dates: Days) -> list[date]:
        """Backfill the incomplete dates and return them. ``read_log`` loads the log lines for a date range."""
        pending = [
            run_date for run_date in dates if not self._output(run_date).is_finished()
        ]
        for i in range(0, len(pending), DATES_PER_PASS):
            with scratch_scope(self.spark):
                self._build(
                    read_log,
                    [
                        Days.ending(end, self.n_days)
                        for end in pending[i : i + DATES_PER_PASS]
                    ],
                )
        return pending

    def tables(self, dates: Days) -> DataFrame:
        """Read the similarity tables for the completed dates in ``dates``."""
        outputs = [self._output(run_date) for run_date in dates]
        paths = [
            path
            for output in outputs
            if output.is_finished()
            for path in output.paths().values()
        ]
        return self.spark.read.schema(TABLE_SCHEMA).parquet(*paths)

    def _build(
        self, read_log: Callable[[Days], DataFrame], windows: list[Days]
    ) -> None:
        reads = extract_reads(read_log(Days(windows[0].first, windows[-1].last)))
        window_mask = F.bit_or(bit_mask([window.covers() for window in windows])).alias(
            "windows"
        )
        audiences = Audiences.of(
            reads.groupBy("reader", "book").agg(window_mask), self.min_readers
        )

        def count_by_window(mask: Column) -> Column:
            return F.array(
                *(F.sum(F.getbit(mask, F.lit(i))) for i in range(len(windows)))
            )

        shared_mask = F.col("windows1").bitwiseAND(F.col("windows2"))
        shared = materialize(
            aggregate_shared_readers(audiences, n=count_by_window(shared_mask)).select(
                "book1", "book2", "n"
            )
        )
        sizes = materialize(
            audiences.supported()
            .groupBy("book")
            .agg(count_by_window(F.col("windows")).alias("n"))
        )
        for i, window in enumerate(windows):
            reader_count = F.col("n")[i]
            books = sizes.filter(reader_count >= self.min_readers).select(
                "book", reader_count.alias("n_readers")
            )
            pairs = shared.filter(reader_count > 0).select(
                "book1", "book2", reader_count.alias("n_shared")
            )
            table = build_full_similarity_table(
                with_jaccard(join_pair_books(pairs, books)), books
            )
            (path,) = self._output(window.last).begin().values()
            table.withColumn("run_date", F.lit(window.last)).write.parquet(path)

    def _output(self, run_date: date) -> JobOutputs:
        folder = get_run_folder(
            self.spark, self.output_root, Days.ending(run_date, self.n_days)
        )
        return JobOutputs(folder, ["similarity_table"])


def summarize_books(similarities: DataFrame) -> DataFrame:
    """Return the reader count, similar-book count and top match for each date and book with minimum support."""
    is_non_self_pair = F.col("book1") != F.col("book2")
    summary = materialize(
        similarities.groupBy("run_date", F.col("book1").alias("book")).agg(
            F.max(F.when(~is_non_self_pair, F.col("n_shared"))).alias("n_readers"),
            F.count_if(is_non_self_pair).alias("n_similar"),
            F.max(F.when(is_non_self_pair, F.col("sim"))).alias("best_sim"),
        )
    )
    # Aggregating a string column would sort the full tables, so restrict it to the top-scoring pairs first.
    join_keys = ["run_date", "book", "best_sim"]
    pairs = (
        similarities.filter(is_non_self_pair)
        .select("run_date", "book1", "sim", "book2")
        .toDF(*join_keys, "other")
    )
    top_matches = (
        pairs.join(summary, join_keys, "left_semi")
        .groupBy("run_date", "book")
        .agg(F.min("other").alias("best_book"))
    )
    joined = summary.join(top_matches, ["run_date", "book"], "left")
    return joined.select(
        "run_date", "book", "n_readers", "n_similar", "best_book", "best_sim"
    )
