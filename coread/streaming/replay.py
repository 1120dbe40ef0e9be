"""Replay stored tables through a streaming job to backfill its state."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.days import Days
from coread.operators.reshaping import union_all
from coread.sources.text_files import stream_day_folders, write_day_folders
from coread.storage.files import Folder
from coread.storage.scratch import temporary_path
from coread.streaming.job import StreamJob

N_DELIVERIES = 3
# Small row groups let several tasks read one landing file in parallel.
ROW_GROUP_BYTES = 2**21


@dataclass(frozen=True)
class Feed:
    """A table replayed as a stream of Parquet files, in the order of its ``arrival`` column."""

    rows: DataFrame
    arrival: str = "ds"

    def arriving(self, date_range: Days) -> DataFrame:
        return self.rows.filter(date_range.covers(F.to_date(self.arrival)))

    def deliver(self, date_range: Days, path: str) -> DataFrame:
        """Append the rows in the date range to the landing folder at ``path`` and return a stream that reads it."""
        self.arriving(date_range).write.mode("append").option(
            "parquet.block.size", ROW_GROUP_BYTES
        ).parquet(path)
        return self.rows.sparkSession.readStream.schema(self.rows.schema).parquet(path)


class DayFolderFeed(Feed):
    """A log replayed as a stream of text files in daily folders."""

    def deliver(self, date_range: Days, path: str) -> DataFrame:
        write_day_folders(self.arriving(date_range), path)
        return stream_day_folders(self.rows.sparkSession, path)


def replay(job: StreamJob, *feeds: Feed, n_deliveries: int = N_DELIVERIES) -> DataFrame:
    """Deliver the feeds to the job in consecutive date ranges and return its result.

    The job stops after each delivery and resumes from its checkpoint for the next. It must not
    have run before, or it would reprocess the same rows as new data.
    """
    Folder(job.spark, job.path).require_absent()
    arrival_dates = union_all(
        *(feed.rows.select(F.to_date(feed.arrival).alias("ds")) for feed in feeds)
    )
    with temporary_path(job.spark, "landing") as landing_path:
        for date_range in Days.spanning(arrival_dates).split(n_deliveries):
            sources = [
                feed.deliver(date_range, f"{landing_path}/{index}")
                for index, feed in enumerate(feeds)
            ]
            job.start(*sources).awaitTermination()
    return job.result()
