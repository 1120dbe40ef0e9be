"""Named data quality queries for the log, stored runs and the model."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import MONTH_DAYS, QUARTER_DAYS, RUN_DATE, WEEK_DAYS
from coread.operators.reshaping import union_all
from coread.quality import log, model, stored_runs
from coread.similarity.audiences import Audiences
from coread.sources.books import decode_attributes
from coread.sources.tables import Tables
from coread.storage.scratch import scratch_path

logger = logging.getLogger(__name__)

SWEPT_WINDOWS = (WEEK_DAYS, MONTH_DAYS, QUARTER_DAYS)
SWEPT_MINIMUMS = (5, 10, 20, 50)


def event_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the log's fields: how often each is present and populated, and its date range."""
    return log.profile_fields(Tables(spark, data_dir).log())


def log_quality_by_day(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report missing days, malformed lines, missing ids and duplicates. Quarantine rejected lines in ``output``."""
    lines = log.triage_lines(Tables(spark, data_dir).log())
    log.get_rejected_lines(lines).write.parquet(
        output or scratch_path(spark, "quarantine")
    )
    return log.count_lines_by_day(lines)


def drop_resent_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reads to one row per event, including copies logged on different days."""
    return log.deduplicate_events(Tables(spark, data_dir).log())


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving reads per daily partition, to help decide when a day is complete enough to process."""
    return log.count_lateness_by_day(Tables(spark, data_dir).log())


def audit_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a stored run's dictionaries are one-to-one with no index gaps and its lists use only known indexes."""
    tables = Tables(spark, data_dir)
    book_map = tables["book_map_lines"]
    reader_map = tables["reader_map_lines"]
    reports = {
        "book_map_lines": stored_runs.audit_dictionary(book_map),
        "reader_map_lines": stored_runs.audit_dictionary(reader_map),
        "book_reader_lines": stored_runs.audit_reader_lists(
            tables["book_reader_lines"], book_map, reader_map
        ),
    }
    return union_all(
        *(
            report.select(F.lit(name).alias("file_name"), "*")
            for name, report in reports.items()
        )
    )


def audit_similarity_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report similarity pairs with invalid or conflicting scores, or a missing reverse pair or self-pair."""
    lines = Tables(spark, data_dir)["similarity_lines"]
    n_skipped = stored_runs.count_malformed_similarity_lines(lines)
    logger.log(
        logging.WARNING if n_skipped else logging.INFO,
        "%d similarity lines are no triples",
        n_skipped,
    )
    return stored_runs.audit_similarity_pairs(lines)


def reader_pair_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the 100 readers that generate the most book pairs, usually crawlers and shared ids."""
    return model.rank_readers_by_pair_count(
        Audiences.recent(Tables(spark, data_dir), run_date)
    )


def support_window_sweep(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report model size for each combination of log window length and minimum reader count."""
    reads = Tables(spark, data_dir).reads(Days.ending(run_date, max(SWEPT_WINDOWS)))
    return model.compute_model_sizes(reads, run_date, SWEPT_WINDOWS, SWEPT_MINIMUMS)


def catalog_coverage(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the share of recent reader-book memberships covered by each catalog attribute."""
    tables = Tables(spark, data_dir)
    memberships = tables.memberships(Days.ending(run_date, MONTH_DAYS))
    return model.compute_attribute_coverage(
        decode_attributes(tables.catalog_lines()), memberships
    )


def neighbour_drift(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Measure the drift in each book's nearest neighbours since the previous 30-day window."""
    tables = Tables(spark, data_dir)
    return model.compute_neighbour_drift(
        Audiences.recent(tables, run_date - timedelta(days=MONTH_DAYS)),
        Audiences.recent(tables, run_date),
    )
