"""First job: build the reader and book dictionaries and per-book reader lists from raw log folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.operators.dictionaries import (
    decode,
    encode,
    extract_ids,
    assign_indexes,
    select_dictionary,
)
from coread.operators.gathering import collect_sorted_sets
from coread.sources import stage_files
from coread.sources.events import extract_reads
from coread.sources.text_files import read_day_folders, read_lines, write_lines
from coread.storage.files import Folder
from coread.storage.scratch import materialize


def run_prepare_job(
    spark: SparkSession,
    log_root: str,
    days: Days,
    *,
    reader_map: str,
    book_map: str,
    book_readers: str,
    skip_missing_days: bool = False,
    as_table: bool = False,
) -> None:
    """Write both dictionaries, then the reader lists. The output paths must not already exist.

    :param as_table: write Parquet instead of text, with the lists in long format (one row per book and reader).
    """
    for path in (reader_map, book_map, book_readers):
        Folder(spark, path).require_absent()
    reads = extract_reads(read_day_folders(spark, log_root, days, skip_missing_days))
    memberships = materialize(reads.select("reader", "book").distinct())
    dictionaries = materialize(
        assign_indexes(extract_ids(memberships).distinct()), partition_by="kind"
    )
    readers = select_dictionary(dictionaries, "reader")
    books = select_dictionary(dictionaries, "book")
    encoded = encode(
        encode(memberships, readers, "reader", "reader_index"),
        books,
        "book",
        "book_index",
    )

    for df, formatter, path in (
        (readers, stage_files.format_dictionary, reader_map),
        (books, stage_files.format_dictionary, book_map),
        (
            encoded.select("book_index", "reader_index"),
            stage_files.format_reader_lists,
            book_readers,
        ),
    ):
        if as_table:
            df.write.parquet(path)
        else:
            write_lines(formatter(df), path)


def read_prepared(
    spark: SparkSession, *, reader_map: str, book_map: str, book_readers: str
) -> DataFrame:
    """Read and decode the job's output as ``book``, ``book_index``, ascending ``readers`` and ``n_readers``."""
    readers, books = (
        stage_files.parse_dictionary_lossless(read_lines(spark, path))
        for path in (reader_map, book_map)
    )
    members = stage_files.list_members(read_lines(spark, book_readers))
    decoded = decode(
        members.withColumn("member", F.col("member").cast("long")),
        readers,
        "member",
        "reader",
    )
    reader_lists = collect_sorted_sets(decoded, ["book_index"], "reader")
    return decode(reader_lists, books, "book_index", "book").select(
        "book",
        "book_index",
        F.col("values").alias("readers"),
        F.size("values").cast("long").alias("n_readers"),
    )
