"""Popularity charts (the fallback for readers without personalized recommendations) and audience breakdowns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.days import Days
from coread.operators.ranking import rank_rows, top_k
from coread.storage.scratch import materialize

CHART_LENGTH = 50


def build_chart_with_previous_rank(
    reads: DataFrame, period: Days, group_col: str, k: int = CHART_LENGTH
) -> DataFrame:
    """Return the top ``k`` books by reader count per group, with their previous-period rank even if it exceeds ``k``."""
    previous_period = period.before(len(period))
    memberships = reads.groupBy(group_col, "book", "reader").agg(
        F.bool_or(period.covers()).alias("now"),
        F.bool_or(previous_period.covers()).alias("earlier"),
    )
    counts = materialize(
        memberships.groupBy(group_col, "book").agg(
            F.count_if("now").alias("n_readers"),
            F.count_if("earlier").alias("last_readers"),
        )
    )
    chart = top_k(
        counts.filter(F.col("n_readers") > 0),
        [group_col],
        [F.desc("n_readers"), "book"],
        k,
    )
    previous_chart = rank_rows(
        counts.filter(F.col("last_readers") > 0),
        [group_col],
        [F.desc("last_readers"), "book"],
    )
    previous_ranks = previous_chart.select(
        group_col, "book", F.col("rank").alias("last_pos")
    )
    with_previous_rank = chart.join(previous_ranks, [group_col, "book"], "left")
    return with_previous_rank.select(
        group_col, "pos", "book", "n_readers", "last_pos", "last_readers"
    )


def build_audience_cube(reads: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count reads and exact distinct readers for every subset of the dimensions; null marks a subtotal."""
    # Pre-aggregate chapter reads per reader before the cube multiplies the row count.
    by_reader = reads.groupBy(*dimensions, "reader").count()
    return by_reader.cube(*dimensions).agg(
        F.sum("count").alias("n_reads"), F.count_distinct("reader").alias("n_readers")
    )
