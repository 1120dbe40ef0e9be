"""Offline evaluation of recommendations against the books that readers later started."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate, product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coread.days import Days
from coread.defaults import LIST_LENGTH
from coread.operators.reshaping import union_all
from coread.recommend.readers import recommend_from_neighbours, recommend_popular_books
from coread.similarity.audiences import Audiences
from coread.similarity.neighbours import find_nearest_neighbours
from coread.storage.scratch import materialize, materialize_with_count


def get_first_reads(reads: DataFrame) -> DataFrame:
    """Materialize and return the earliest ``ds`` for each ``reader`` and ``book``."""
    return materialize(reads.groupBy("reader", "book").agg(F.min("ds").alias("ds")))


def get_holdout_targets(first_reads: DataFrame, test_days: Days) -> DataFrame:
    """Filter :func:`get_first_reads` output to the test period, keeping only readers active before it."""
    known_readers = materialize(
        first_reads.filter(F.col("ds") < test_days.first).select("reader").distinct()
    )
    return (
        first_reads.filter(test_days.covers())
        .join(known_readers, "reader")
        .select("reader", "book")
    )


def compute_ranking_metrics(
    recommendations: DataFrame, targets: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return one row with hit rate, precision, recall and NDCG at ``k``, averaged over readers with targets."""
    ranked_targets = targets.join(
        recommendations.filter(F.col("pos") <= k), ["reader", "book"], "left"
    )
    reader_stats = ranked_targets.groupBy("reader").agg(
        F.count("*").alias("n_targets"),
        F.count("pos").alias("n_hits"),
        F.coalesce(F.sum(1 / F.log2(F.col("pos") + 1)), F.lit(0.0)).alias("gain"),
    )
    ideal_dcg_values = F.lit(
        list(accumulate(1 / math.log2(pos + 1) for pos in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(
        ideal_dcg_values, F.least("n_targets", F.lit(k)).cast("int")
    )
    n_hits = F.col("n_hits")
    return reader_stats.agg(
        F.count("*").alias("n_readers"),
        F.avg((n_hits > 0).cast("int")).alias("hit_rate"),
        F.avg(n_hits / k).alias(f"precision_at_{k}"),
        F.avg(n_hits / F.col("n_targets")).alias(f"recall_at_{k}"),
        F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def compare_recommenders(
    approaches: Mapping[str, DataFrame], targets: DataFrame
) -> DataFrame:
    """Return one row of :func:`compute_ranking_metrics` per named ``approach``."""
    reports = {
        name: compute_ranking_metrics(recommendations, targets)
        for name, recommendations in approaches.items()
    }
    return union_all(
        *(
            report.select(F.lit(name).alias("approach"), "*")
            for name, report in reports.items()
        )
    )


def compare_with_popularity_baseline(reads: DataFrame, test_days: Days) -> DataFrame:
    """Compare the neighbour recommender with a popularity baseline, training both on reads before the test period."""
    first_reads = get_first_reads(reads)
    training = first_reads.filter(F.col("ds") < test_days.first).select(
        "reader", "book"
    )
    targets = materialize(get_holdout_targets(first_reads, test_days))
    eval_history = _filter_to_target_readers(training, targets)
    neighbours = materialize(find_nearest_neighbours(Audiences.of_stored(training)))
    popularity = training.groupBy("book").agg(F.count("*").alias("n_readers"))
    approaches = {
        "neighbours": recommend_from_neighbours(eval_history, neighbours),
        "popular": recommend_popular_books(eval_history, popularity),
    }
    return compare_recommenders(approaches, targets)


def compare_settings(
    reads: DataFrame,
    test_days: Days,
    window_lengths: Sequence[int],
    neighbour_counts: Sequence[int],
) -> DataFrame:
    """Run a grid search over training window lengths and neighbour counts, reporting recall for each combination.

    The log is decoded once, each window is a separate scope of a single model, and shorter neighbour
    lists are obtained by truncating the longest.
    """
    age = F.datediff(F.lit(test_days.first), "ds")
    history = materialize(
        reads.groupBy("reader", "book").agg(
            F.min("ds").alias("ds"), F.min(F.when(age > 0, age)).alias("age")
        )
    )
    targets, n_targets = materialize_with_count(get_holdout_targets(history, test_days))
    windowed = history.withColumn("n_days", F.explode(F.lit(list(window_lengths))))
    training = windowed.filter(F.col("age") <= F.col("n_days")).select(
        "n_days", "reader", "book"
    )

    param_columns = ["n_days", "n_neighbours"]
    exploded_counts = F.explode(F.lit(list(neighbour_counts)))
    all_neighbours = find_nearest_neighbours(
        Audiences.of_stored(training, scope=["n_days"]), max(neighbour_counts)
    )
    neighbours = all_neighbours.withColumn("n_neighbours", exploded_counts).filter(
        F.col("pos") <= F.col("n_neighbours")
    )
    eval_history = _filter_to_target_readers(training, targets).withColumn(
        "n_neighbours", exploded_counts
    )
    hits = recommend_from_neighbours(
        eval_history, materialize(neighbours), scope=param_columns
    ).join(targets, ["reader", "book"])

    result_structs = [
        F.struct(
            F.lit(n_days).alias("n_days"),
            F.lit(n_neighbours).alias("n_neighbours"),
            F.lit(n_targets).cast("long").alias("n_targets"),
            F.count_if(
                (F.col("n_days") == n_days) & (F.col("n_neighbours") == n_neighbours)
            ).alias("n_hits"),
        )
        for n_days, n_neighbours in product(window_lengths, neighbour_counts)
    ]
    report = hits.agg(F.array(*result_structs).alias("outcomes")).select(
        F.inline("outcomes")
    )
    is_best = F.row_number().over(Window.orderBy(F.desc("n_hits"), *param_columns)) == 1
    return report.withColumns(
        {"recall": F.try_divide("n_hits", "n_targets"), "is_best": is_best}
    )


def _filter_to_target_readers(memberships: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep the memberships of readers with a target, since other readers do not affect the metrics."""
    return materialize(
        memberships.join(materialize(targets.select("reader").distinct()), "reader")
    )
