"""Score selected books from a stored run's reader lists, without rereading the log."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.defaults import MIN_READERS
from coread.operators.dictionaries import decode
from coread.operators.lookup import lookup
from coread.similarity.audiences import Audiences
from coread.similarity.lookup import one_vs_all, one_vs_all_nested, score_pairs
from coread.sources import stage_files
from coread.sources.text_files import read_lines
from coread.storage.files import Folder
from coread.storage.scratch import (
    materialize,
    materialize_with_source_metric,
    write_and_reload,
)

logger = logging.getLogger(__name__)


class BadIndexError(ValueError):
    """Raised in strict mode when input lines have a non-numeric index."""


@dataclass(frozen=True)
class StoredRun:
    """A run's reader lists (``audiences``, keyed by book index) and its book dictionary (``keys``)."""

    audiences: Audiences
    keys: DataFrame
    n_bad_list_indexes: int
    n_bad_dictionary_indexes: int

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        book_readers: str,
        book_map: str,
        min_readers: int = MIN_READERS,
        strict: bool = False,
    ) -> StoredRun:
        """Load a run, scanning each folder once. Count and skip lines with an invalid index, or raise if ``strict``."""
        bad_index_count = F.count_if("bad_index")
        reader_lists = stage_files.parse_reader_lists(read_lines(spark, book_readers))
        members, n_bad_lists = materialize_with_source_metric(
            reader_lists, bad_index_count, stage_files.members_of
        )
        dictionary = stage_files.parse_dictionary(read_lines(spark, book_map))
        keys, n_bad_entries = materialize_with_source_metric(
            dictionary, bad_index_count, stage_files.entries_of
        )
        if n_bad_lists or n_bad_entries:
            message = f"lines with a bad index: {n_bad_lists} in {book_readers}, {n_bad_entries} in {book_map}"
            if strict:
                raise BadIndexError(message)
            logger.warning(message)
        return cls(
            Audiences.of_stored(members.toDF("book", "reader"), min_readers),
            keys,
            n_bad_lists,
            n_bad_entries,
        )

    def score_pairs(self, requests: DataFrame) -> DataFrame:
        """Add ``index1``, ``index2`` and ``sim`` to each requested pair of ``book1`` and ``book2`` keys.

        A key with multiple indexes resolves to the smallest. The score is 0.0 unless both books meet the
        minimum reader count.
        """
        min_indexes = self.keys.groupBy("id").agg(F.min("idx"))
        for side in "12":
            requests = lookup(
                requests, F.col(f"book{side}"), min_indexes.toDF("key", f"index{side}")
            )
        index_pairs = (
            materialize(requests)
            .select(F.struct("*"), "index1", "index2")
            .toDF("request", "book1", "book2")
        )
        return score_pairs(self.audiences, index_pairs).select("request.*", "sim")

    def one_vs_all(self, chosen: DataFrame) -> DataFrame:
        """Score each reader list of a selected ``book`` key against all lists, including self-pairs and zero scores."""
        scores = one_vs_all(self.audiences, self._indexes(chosen)).toDF(
            "featured_index", "book_index", "sim"
        )
        decoded = decode(
            self._with_featured_key(scores, chosen), self.keys, "book_index", "book"
        )
        return decoded.select("featured_index", "featured", "book_index", "book", "sim")

    def one_vs_all_nested(self, chosen: DataFrame) -> DataFrame:
        """Like :meth:`one_vs_all`, but return one ``scores`` array (``book_index``, ``sim``) per selected list."""
        score_lists = one_vs_all_nested(self.audiences, self._indexes(chosen)).toDF(
            "featured_index", "scores"
        )
        scores = F.col("scores").cast("array<struct<book_index: long, sim: double>>")
        return self._with_featured_key(score_lists, chosen).select(
            "featured_index", "featured", scores
        )

    def _entries(self, chosen: DataFrame) -> DataFrame:
        return self.keys.join(
            chosen.select(F.col("book").alias("id")), "id", "left_semi"
        ).select("idx", "id")

    def _indexes(self, chosen: DataFrame) -> DataFrame:
        return materialize(self._entries(chosen).select(F.col("idx").alias("book")))

    def _with_featured_key(self, df: DataFrame, chosen: DataFrame) -> DataFrame:
        return lookup(
            df, F.col("featured_index"), self._entries(chosen).toDF("key", "featured")
        )


def run_pairs_job(
    spark: SparkSession,
    *,
    book_readers: str,
    book_map: str,
    requests: DataFrame,
    output: str,
) -> DataFrame:
    """Score the requested pairs, write the result to a new Parquet folder and return it."""
    Folder(spark, output).require_absent()
    return write_and_reload(
        StoredRun.read(spark, book_readers, book_map).score_pairs(requests), output
    )


def run_one_vs_all_job(
    spark: SparkSession,
    *,
    book_readers: str,
    book_map: str,
    chosen: DataFrame,
    output: str,
    nested: bool = False,
) -> DataFrame:
    """Score the selected books against all reader lists, write the result to a new Parquet folder and return it."""
    Folder(spark, output).require_absent()
    run = StoredRun.read(spark, book_readers, book_map)
    return write_and_reload(
        run.one_vs_all_nested(chosen) if nested else run.one_vs_all(chosen), output
    )
