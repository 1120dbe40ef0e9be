"""Named queries that decode the log, the book exports and the files of stored runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import MONTH_DAYS, RUN_DATE
from coread.functions.text import as_index
from coread.operators.dictionaries import decode, extract_ids, assign_indexes
from coread.sources.books import decode_attributes, project_attributes
from coread.sources.events import (
    POSITIONAL_FIELDS,
    READ_FIELDS,
    SERVER_TIME,
    decode_events,
    extract_field_maps,
)
from coread.sources.stage_files import get_dictionary_entries, list_members
from coread.sources.tables import Tables
from coread.sources.text_files import repartition_by_day
from coread.storage.scratch import materialize, scratch_path, write_and_reload

DISPLAY_ATTRIBUTES = ("name", "author", "category", "status", "cover")


def decode_read_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each log line into named fields and write the result to ``output``, partitioned by day."""
    events = decode_events(
        repartition_by_day(Tables(spark, data_dir).log()),
        [*POSITIONAL_FIELDS, SERVER_TIME, *READ_FIELDS],
    )
    return write_and_reload(
        events.drop("line"), output or scratch_path(spark, "events"), partition_by="ds"
    )


def event_field_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all field names and values from each well-formed log line, including unknown fields."""
    field_maps = extract_field_maps(Tables(spark, data_dir).log())
    return field_maps.select(
        "ds",
        F.map_keys("fields").alias("field_names"),
        F.map_values("fields").alias("field_values"),
    )


def resolve_reads(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Resolve the last 30 days of the log to readers and books, using the device id when there is no account."""
    return Tables(spark, data_dir).reads(Days.ending(run_date, MONTH_DAYS))


def build_id_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a dense zero-based index, ordered by id, to every reader and every book in the log."""
    return assign_indexes(extract_ids(Tables(spark, data_dir).reads()).distinct())


def decode_book_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all attribute names and values from each exported book line."""
    books = decode_attributes(Tables(spark, data_dir)["book_lines"])
    names = F.map_keys("attributes")
    values = F.map_values("attributes")
    return books.select(
        "ds", "book", names.alias("attr_names"), values.alias("attr_values")
    )


def project_book_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the app's display attributes from each exported book line as top-level columns."""
    return project_attributes(Tables(spark, data_dir)["book_lines"], DISPLAY_ATTRIBUTES)


def decode_stored_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a stored run's reader lists to book keys and reader ids, with null for missing dictionary entries."""
    tables = Tables(spark, data_dir)
    book_map = materialize(get_dictionary_entries(tables["book_map_lines"]))
    reader_map = materialize(get_dictionary_entries(tables["reader_map_lines"]))
    members = list_members(tables["book_reader_lines"]).withColumn(
        "number", as_index(F.col("member"))
    )
    decoded = decode(
        decode(members, book_map, "book_index", "book"), reader_map, "number", "reader"
    )
    return decoded.select(
        "book_index", F.col("member").alias("reader_index"), "book", "reader"
    )
