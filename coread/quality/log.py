"""Log quality checks: field profiling and malformed, duplicate and late-arriving lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coread.functions.text import extract_date
from coread.sources.events import (
    NO_BOOK,
    NO_READER,
    SHORT,
    explode_fields,
    classify_lines,
    extract_reads,
)
from coread.storage.scratch import materialize


def profile_fields(log: DataFrame) -> DataFrame:
    """Return each field's line count, non-empty count, distinct non-empty value count and first and last dates."""
    by_value = explode_fields(log).groupBy("name", "value")
    value_stats = by_value.agg(
        F.count("*").alias("n"),
        F.min("ds").alias("first_ds"),
        F.max("ds").alias("last_ds"),
    )
    is_non_empty = F.col("value") != ""
    return value_stats.groupBy(F.col("name").alias("field_name")).agg(
        F.sum("n").alias("n_lines"),
        _count_lines_where(is_non_empty).alias("n_filled"),
        F.count_if(is_non_empty).alias("n_values"),
        F.min("first_ds").alias("first_ds"),
        F.max("last_ds").alias("last_ds"),
    )


def triage_lines(log: DataFrame) -> DataFrame:
    """Parse and classify the log once, for :func:`get_rejected_lines` and :func:`count_lines_by_day`.

    Valid reads keep only the SHA-256 ``digest`` of the raw line.
    """
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    rejected_line = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
    return materialize(
        classify_lines(log).select("ds", rejected_line, "reason", "via_device", digest)
    )


def get_rejected_lines(classified_lines: DataFrame) -> DataFrame:
    """Return the raw lines that are not valid reads, with their rejection ``reason``."""
    return classified_lines.filter(F.col("reason").isNotNull()).select(
        "ds", "line", "reason"
    )


def count_lines_by_day(classified_lines: DataFrame) -> DataFrame:
    """Count lines per calendar day by validation outcome, filling missing days with zeros."""
    reason = F.col("reason")
    line_counts = classified_lines.groupBy("ds", "reason", "via_device", "digest").agg(
        F.count("*").alias("n")
    )
    daily_counts = line_counts.groupBy("ds").agg(
        F.sum("n").alias("n_lines"),
        _count_lines_where(reason == SHORT).alias("n_short"),
        _count_lines_where(reason == NO_READER).alias("n_no_reader"),
        _count_lines_where(reason == NO_BOOK).alias("n_no_book"),
        _count_lines_where(reason.isNull()).alias("n_reads"),
        _count_lines_where(reason.isNull() & F.col("via_device")).alias("n_via_device"),
        F.sum(F.col("n") - 1).alias("n_repeats"),
    )
    daily_counts = materialize(daily_counts)
    date_spine = daily_counts.select(
        F.explode(F.sequence(F.min("ds"), F.max("ds"))).alias("ds")
    )
    return date_spine.join(daily_counts, "ds", "left").fillna(0)


def deduplicate_events(log: DataFrame) -> DataFrame:
    """Return one row per device event, with its first and last log dates and its number of copies."""
    event_key = ["phone_udid", "event_id", "time"]
    return (
        extract_reads(log, event_key)
        .groupBy("reader", "book", *event_key)
        .agg(
            F.min("ds").alias("first_ds"),
            F.max("ds").alias("last_ds"),
            F.count("*").alias("n_copies"),
        )
        .withColumnRenamed("time", "client_time")
    )


def count_lateness_by_day(log: DataFrame) -> DataFrame:
    """Count each day's reads, bucketed by the lag between the client event date and the partition date."""
    lag = F.col("lag")
    lateness = (
        F.when(lag.isNull(), "invalid")
        .when(lag < 0, "future")
        .when(lag == 0, "same_day")
        .when(lag == 1, "next_day")
        .when(lag <= 7, "week")
        .when(lag <= 30, "month")
        .otherwise("older")
    )
    return (
        extract_reads(log, ["time"])
        .withColumn("lag", F.datediff("ds", extract_date(F.col("time"))))
        .groupBy("ds", lateness.alias("lateness"))
        .agg(
            F.count("*").alias("n_reads"), F.count_distinct("reader").alias("n_readers")
        )
        .withColumn(
            "share", F.col("n_reads") / F.sum("n_reads").over(Window.partitionBy("ds"))
        )
    )


def _count_lines_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("n")).otherwise(0))
