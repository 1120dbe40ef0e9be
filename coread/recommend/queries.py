"""Named queries that generate and evaluate recommendations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import (
    MONTH_DAYS,
    N_NEIGHBOURS,
    REGION_CLASSES,
    RUN_DATE,
    WEEK_DAYS,
)
from coread.recommend import (
    attribution,
    books,
    charts,
    evaluation,
    readers,
    sequences,
    tags,
)
from coread.similarity.audiences import Audiences
from coread.similarity.neighbours import find_nearest_neighbours
from coread.sources.shelves import get_shelves_as_of
from coread.sources.tables import Tables
from coread.storage.scratch import materialize, scratch_path, write_and_reload

TRIED_WINDOWS = (WEEK_DAYS, MONTH_DAYS, 2 * MONTH_DAYS)
TRIED_NEIGHBOUR_COUNTS = (5, N_NEIGHBOURS)


def shelf_recommendations(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Recommend ten books per reader based on their shelf, and write them to ``output`` under the run date."""
    tables = Tables(spark, data_dir)
    neighbours = materialize(
        find_nearest_neighbours(Audiences.recent(tables, run_date))
    )
    shelves = materialize(get_shelves_as_of(tables["shelf_changes"], run_date))
    recommendations = readers.recommend_from_neighbours(shelves, neighbours).select(
        "reader", "pos", "book", "score", "n_sources"
    )
    return write_and_reload(
        recommendations, f"{output or scratch_path(spark, 'shelf-lists')}/{run_date}"
    )


def history_recommendations(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Recommend ten unread books per reader from recent history, each with its most similar source book."""
    audiences = Audiences.recent(Tables(spark, data_dir), run_date)
    recommendations = readers.recommend_from_neighbours(
        audiences.memberships, materialize(find_nearest_neighbours(audiences))
    )
    return recommendations.select("reader", "pos", "book", "score", "because_of")


def featured_book_audiences(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Select the top 1,000 readers to target when promoting each featured book."""
    tables = Tables(spark, data_dir)
    promotion_audiences = readers.build_promotion_audiences(
        Audiences.recent(tables, run_date), tables.featured()
    )
    return promotion_audiences.withColumnRenamed("book", "featured")


def display_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare published similarities for display: add titles, keep available books and cap books per author."""
    tables = Tables(spark, data_dir)
    return books.build_display_lists(
        tables.links(), tables.catalog("name", "author", "status")
    )


def list_exposure(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count how often each book is recommended, to identify overexposed and never-recommended books."""
    audiences = Audiences.recent(Tables(spark, data_dir), run_date)
    return books.compute_exposure(
        audiences, materialize(find_nearest_neighbours(audiences))
    )


def cold_start_neighbours(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find neighbours for books with too few readers, using tag similarity to books with enough readers."""
    tables = Tables(spark, data_dir)
    supported = Audiences.of_stored(
        tables.memberships(Days.ending(run_date, MONTH_DAYS))
    ).books
    tag_sets = tags.extract_tag_sets(tables.catalog("tags"))
    return tags.find_tag_neighbours(
        tag_sets.join(supported, "book", "left_anti"), tag_sets.join(supported, "book")
    )


def next_book_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from each book to the next one started, for directed 'read next' recommendations."""
    return sequences.transitions(Tables(spark, data_dir).reads(fields=["time"]))


def recommendation_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each start from a related-books list to the previous book read, with its rank in that book's list."""
    tables = Tables(spark, data_dir)
    return attribution.attribute_starts(
        tables.reads(fields=attribution.ATTRIBUTION_FIELDS), tables.links()
    )


def region_top_books(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return this week's top books per region class, with each book's rank from last week."""
    reads = Tables(spark, data_dir).reads(
        Days.ending(run_date, 2 * WEEK_DAYS), ["userarea"]
    )
    regional_reads = reads.filter(F.col("userarea").isin(*REGION_CLASSES))
    return charts.build_chart_with_previous_rank(
        regional_reads, Days.ending(run_date, WEEK_DAYS), "userarea"
    )


def audience_rollup(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count reads and distinct readers by book, region class and app, including all subtotals."""
    reads = Tables(spark, data_dir).reads(
        Days.ending(run_date, MONTH_DAYS), ["userarea", "appid"]
    )
    return charts.build_audience_cube(reads, ["book", "userarea", "appid"])


def holdout_evaluation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train on 30 days and evaluate on the following week's first reads, against a popularity baseline."""
    reads = Tables(spark, data_dir).reads(Days.ending(run_date, MONTH_DAYS + WEEK_DAYS))
    return evaluation.compare_with_popularity_baseline(
        reads, Days.ending(run_date, WEEK_DAYS)
    )


def tune_window_and_neighbours(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find the training window and neighbour count that best predict the books started in the last week."""
    reads = Tables(spark, data_dir).reads()
    return evaluation.compare_settings(
        reads, Days.ending(run_date, WEEK_DAYS), TRIED_WINDOWS, TRIED_NEIGHBOUR_COUNTS
    )
