"""Second job: compute pairwise similarity from stored reader lists for books that meet the minimum reader count."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coread.defaults import MIN_READERS
from coread.operators.dictionaries import decode
from coread.plans.stored import StoredRun
from coread.similarity.pairs import build_full_similarity_table, compute_jaccard_pairs
from coread.sources import stage_files
from coread.sources.text_files import write_lines
from coread.storage.files import Folder
from coread.storage.scratch import materialize

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoreResult:
    """Job metrics and the non-empty output lines as ``index1``, ``index2``, ``book1``, ``book2`` and ``sim``."""

    n_books: int
    n_bad_list_indexes: int
    n_bad_dictionary_indexes: int
    pairs: DataFrame


def run_score_job(
    spark: SparkSession,
    *,
    book_readers: str,
    book_map: str,
    similarity: str,
    min_readers: int = MIN_READERS,
    strict: bool = False,
    as_table: bool = False,
) -> ScoreResult:
    """Write one line per ordered book pair with a shared reader, including self-pairs.

    A pair with an index missing from the dictionary produces an empty line. Input lines with an invalid index
    are counted and skipped; with ``strict`` they fail the job before any output is written.

    :param as_table: write the result's ``pairs`` as Parquet instead of text.
    """
    Folder(spark, similarity).require_absent()
    run = StoredRun.read(spark, book_readers, book_map, min_readers, strict)
    n_books = run.audiences.books.count()
    logger.info("%d books have at least %d readers", n_books, min_readers)

    unordered_pairs = materialize(
        compute_jaccard_pairs(run.audiences).select("book1", "book2", "n_shared", "sim")
    )
    index_pairs = build_full_similarity_table(
        unordered_pairs, run.audiences.books
    ).withColumnsRenamed({"book1": "index1", "book2": "index2"})
    decoded = decode(
        decode(index_pairs, run.keys, "index1", "book1"), run.keys, "index2", "book2"
    )
    pairs = decoded.select("index1", "index2", "book1", "book2", "sim").dropna()
    if as_table:
        pairs.write.parquet(similarity)
    else:
        write_lines(stage_files.format_similarities(decoded), similarity)
    return ScoreResult(
        n_books, run.n_bad_list_indexes, run.n_bad_dictionary_indexes, pairs
    )
