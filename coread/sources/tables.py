"""The raw Parquet tables that the named queries read."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.session import apply_runtime_defaults
from coread.sources.books import (
    extract_keyed_exports,
    latest_exports,
    project_attributes,
)
from coread.sources.events import extract_reads
from coread.sources.stage_files import similarity_links
from coread.storage.scratch import materialize

SCHEMAS = {
    "read_log": "ds date, line string",
    "book_lines": "ds date, line string",
    "shelf_changes": (
        "change_id long, uid string, appudid string, gid string, op string, "
        "changed_at timestamp, received_at timestamp"
    ),
    "reader_map_lines": "line string",
    "book_map_lines": "line string",
    "book_reader_lines": "line string",
    "similarity_lines": "line string",
    "pair_requests": "request_id long, book1 string, book2 string",
    "featured_books": "slot string, book string",
}


@dataclass(frozen=True)
class Tables:
    """Loads the tables in ``SCHEMAS``, each stored under ``folder`` as a ``<name>.parquet`` file or directory.

    Named queries use an externally created session, so :func:`apply_runtime_defaults` is called on it here.
    """

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        apply_runtime_defaults(self.spark)

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def log(self, days: Days | None = None) -> DataFrame:
        """Return the log lines, optionally filtered to a date range."""
        return (
            self["read_log"] if days is None else self["read_log"].filter(days.covers())
        )

    def reads(self, days: Days | None = None, fields: Sequence[str] = ()) -> DataFrame:
        """Return one row per read event: ``ds``, ``reader``, ``book``, ``via_device`` and the requested ``fields``."""
        return extract_reads(self.log(days), fields)

    def memberships(self, days: Days | None = None) -> DataFrame:
        """Return the distinct ``reader`` and ``book`` pairs from the read events."""
        return self.reads(days).select("reader", "book").distinct()

    def catalog_lines(self, on: date | None = None) -> DataFrame:
        """Return the latest ``line`` for each exported book, optionally as of the date ``on``."""
        exports = (
            self["book_lines"]
            if on is None
            else self["book_lines"].filter(F.col("ds") <= on)
        )
        return latest_exports(extract_keyed_exports(exports)).select("line")

    def catalog(self, *attributes: str, on: date | None = None) -> DataFrame:
        """Materialize and return each ``book`` from :meth:`catalog_lines` with the given attributes."""
        return materialize(project_attributes(self.catalog_lines(on), attributes))

    def links(self) -> DataFrame:
        """Materialize and return the published similarities as pairs ``book1`` < ``book2`` with ``sim``."""
        return materialize(similarity_links(self["similarity_lines"]))

    def featured(self) -> DataFrame:
        """Return the ``book`` in each editorial slot. Values may be duplicated, null or unknown."""
        return self["featured_books"].select("book")
