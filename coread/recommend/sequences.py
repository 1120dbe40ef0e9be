"""Sequence analysis of the order in which readers start books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.functions.text import as_time
from coread.operators.ranking import rank_rows
from coread.storage.scratch import materialize


def get_start_times(reads: DataFrame) -> DataFrame:
    """Return the earliest valid ``time`` per ``reader`` and ``book`` as ``started_at``, or null if there is none."""
    return reads.groupBy("reader", "book").agg(
        F.min(as_time(F.col("time"))).alias("started_at")
    )


def followers(start_times: DataFrame, max_distance: int = 1) -> DataFrame:
    """Pair each ``book`` with each ``next_book`` that the same reader started ``distance`` positions later.

    Null start times sort last, and ties are broken by ascending book key. Uses a self-join on rank,
    so a crawler's long sequence does not have to fit in a single task.
    """
    ranked = rank_rows(
        start_times, ["reader"], [F.asc_nulls_last("started_at"), "book"]
    )
    positions = materialize(ranked.select("reader", "rank", "book"))
    successors = positions.withColumn(
        "distance", F.explode(F.sequence(F.lit(1), F.lit(max_distance)))
    ).select(
        "reader",
        (F.col("rank") - F.col("distance")).alias("rank"),
        F.col("book").alias("next_book"),
        "distance",
    )
    return positions.join(successors, ["reader", "rank"]).select(
        "book", "next_book", "distance"
    )


def transitions(reads: DataFrame) -> DataFrame:
    """Count readers per direct ``book`` to ``next_book`` transition, with their ``share`` of the book's transitions."""
    consecutive_pairs = followers(
        get_start_times(reads).filter(F.col("started_at").isNotNull())
    )
    counts = materialize(
        consecutive_pairs.groupBy("book", "next_book").agg(
            F.count("*").alias("n_readers")
        )
    )
    totals = materialize(counts.groupBy("book").agg(F.sum("n_readers").alias("total")))
    return counts.join(totals, "book").select(
        *counts.columns, (F.col("n_readers") / F.col("total")).alias("share")
    )
