"""Named queries that replay the tables through a streaming job. State goes to ``output``, which must be a new path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coread.sources.tables import Tables
from coread.storage.scratch import scratch_path
from coread.streaming.chart import LiveChart
from coread.streaming.ingest import ReadIngest
from coread.streaming.model import BookSupport, IdDictionaries
from coread.streaming.read_next import ReadNext
from coread.streaming.replay import DayFolderFeed, Feed, replay
from coread.streaming.sessions import ReadingSessions
from coread.streaming.shelves import ShelfCounts, ShelfToRead
from coread.streaming.similarity import LiveSimilarity


def stream_ingest_reads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse incoming log files into a clean table of reads, processing each line exactly once."""
    job = ReadIngest(spark, output or scratch_path(spark, "ingest"))
    return replay(job, DayFolderFeed(Tables(spark, data_dir).log()))


def stream_id_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign stable indexes to readers and books as they first appear."""
    job = IdDictionaries(spark, output or scratch_path(spark, "ids"))
    return replay(job, Feed(Tables(spark, data_dir).log()))


def stream_book_support(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit each book once it has ten distinct readers and is eligible for the model."""
    job = BookSupport(spark, output or scratch_path(spark, "support"))
    return replay(job, Feed(Tables(spark, data_dir).log()))


def stream_similarity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the 30-day book similarity as log files arrive."""
    job = LiveSimilarity(spark, output or scratch_path(spark, "similarity"))
    return replay(job, Feed(Tables(spark, data_dir).log()))


def stream_live_chart(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank the ten most read books over 24-hour windows that slide every six hours."""
    job = LiveChart(spark, output or scratch_path(spark, "chart"))
    return replay(job, Feed(Tables(spark, data_dir).log()))


def stream_reading_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize incoming reads per reader, including offline reads that are uploaded days later."""
    job = ReadingSessions(spark, output or scratch_path(spark, "sessions"))
    return replay(job, Feed(Tables(spark, data_dir).log()))


def stream_shelf_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count the shelves that contain each book, from the shelf change feed."""
    job = ShelfCounts(spark, output or scratch_path(spark, "shelf-counts"))
    return replay(job, Feed(Tables(spark, data_dir)["shelf_changes"], "received_at"))


def stream_shelf_to_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Match shelf adds with reads to find which shelved books are opened within a day."""
    tables = Tables(spark, data_dir)
    job = ShelfToRead(spark, output or scratch_path(spark, "shelf-to-read"))
    return replay(job, Feed(tables["shelf_changes"], "received_at"), Feed(tables.log()))


def stream_recommend_on_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh a reader's 'read next' list from the published similarities whenever they open a book."""
    tables = Tables(spark, data_dir)
    job = ReadNext(spark, output or scratch_path(spark, "read-next"), tables.links())
    return replay(job, Feed(tables.log()))
