"""Reports on model size, compute cost, coverage and drift."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coread.days import Days
from coread.functions.sets import array_jaccard, bit_mask
from coread.operators.pairing import co_occurrences
from coread.operators.ranking import top_k
from coread.operators.reshaping import union_all
from coread.similarity.audiences import Audiences
from coread.similarity.neighbours import find_nearest_neighbours
from coread.storage.scratch import materialize

N_REPORTED_READERS = 100


def rank_readers_by_pair_count(
    audiences: Audiences, k: int = N_REPORTED_READERS
) -> DataFrame:
    """Return the ``k`` readers who generate the most book pairs, with their share of all pairs."""
    n_books = F.col("n_books")
    readers = audiences.readers().filter(n_books > 1)
    pair_counts = materialize(
        readers.withColumn("n_pairs", F.shiftright(n_books * (n_books - 1), 1))
    )
    total_pairs = pair_counts.agg(F.sum("n_pairs")).scalar()
    return top_k(pair_counts, [], [F.desc("n_pairs"), "reader"], k).select(
        "pos",
        *pair_counts.columns,
        (F.col("n_pairs") / total_pairs).alias("share"),
        (F.sum("n_pairs").over(Window.orderBy("pos")) / total_pairs).alias(
            "running_share"
        ),
    )


def compute_model_sizes(
    reads: DataFrame,
    end_date: date,
    window_lengths: Sequence[int],
    support_thresholds: Sequence[int],
) -> DataFrame:
    """Count the model's books, readers, memberships and pairs for each window length and minimum reader count.

    Up to 63 settings are evaluated in one pass: each membership carries a bitmask of the settings that include it.
    """
    settings = list(product(window_lengths, support_thresholds))
    in_window = {
        n_days: Days.ending(end_date, n_days).covers() for n_days in window_lengths
    }
    latest_reads = materialize(
        reads.filter(F.col("ds") <= end_date)
        .groupBy("reader", "book")
        .agg(F.max("ds").alias("ds"))
    )

    support_mask = bit_mask(
        [
            F.count_if(in_window[n_days]) >= min_readers
            for n_days, min_readers in settings
        ]
    )
    books = materialize(
        latest_reads.groupBy("book")
        .agg(support_mask.alias("kept"))
        .filter(F.col("kept") != 0)
    )
    membership_mask = F.col("kept").bitwiseAND(
        bit_mask([in_window[n_days] for n_days, _ in settings])
    )
    memberships = materialize(
        latest_reads.join(books, "book")
        .filter(membership_mask != 0)
        .select("reader", "book", membership_mask.alias("kept"))
    )
    co_reads = co_occurrences(memberships, ["reader"], "book").withColumn(
        "kept", F.col("kept1").bitwiseAND(F.col("kept2"))
    )
    metric_inputs = {
        "n_books": books,
        "n_readers": memberships.groupBy("reader").agg(F.bit_or("kept").alias("kept")),
        "n_memberships": memberships,
        "n_book_pairs": co_reads.groupBy("book1", "book2").agg(
            F.bit_or("kept").alias("kept")
        ),
    }
    counts_by_mask = union_all(
        *(
            df.groupBy("kept").agg(F.count("*").alias(name))
            for name, df in metric_inputs.items()
        )
    )

    def build_report(bit_index: int, n_days: int, min_readers: int) -> Column:
        is_included = F.getbit("kept", F.lit(bit_index))
        totals = (
            F.coalesce(F.sum(F.col(name) * is_included), F.lit(0)).alias(name)
            for name in metric_inputs
        )
        return F.struct(
            F.lit(n_days).alias("n_days"),
            F.lit(min_readers).alias("min_readers"),
            *totals,
        )

    reports = F.array(
        *(
            build_report(bit_index, *setting)
            for bit_index, setting in enumerate(settings)
        )
    )
    return counts_by_mask.agg(reports.alias("reports")).select(F.inline("reports"))


def compute_attribute_coverage(catalog: DataFrame, memberships: DataFrame) -> DataFrame:
    """Return each catalog attribute's book count, non-empty count and share of memberships with a non-empty value."""
    reader_counts = materialize(
        memberships.groupBy("book").agg(F.count("*").alias("n_readers"))
    )
    total_memberships = reader_counts.agg(F.sum("n_readers")).scalar()
    return (
        catalog.select(
            "book",
            F.transform_values("attributes", lambda _, value: value != "").alias(
                "filled"
            ),
        )
        .join(reader_counts, "book", "left")
        .select(
            F.explode("filled").alias("attr_name", "is_filled"),
            F.coalesce("n_readers", F.lit(0)).alias("n"),
        )
        .groupBy("attr_name")
        .agg(
            F.count("*").alias("n_books"),
            F.count_if("is_filled").alias("n_filled"),
            F.sum(F.when(F.col("is_filled"), F.col("n")).otherwise(0)).alias(
                "n_covered"
            ),
        )
        .select(
            "attr_name",
            "n_books",
            "n_filled",
            (F.col("n_covered") / total_memberships).alias("read_share"),
        )
    )


def compute_neighbour_drift(old: Audiences, new: Audiences) -> DataFrame:
    """Return old, new and shared neighbour counts and the Jaccard ``stability`` for each book in either model."""
    entries = union_all(
        old.books.select("book"),
        new.books.select("book"),
        find_nearest_neighbours(old).select("book", F.col("neighbour").alias("old")),
        find_nearest_neighbours(new).select("book", F.col("neighbour").alias("new")),
    )
    neighbour_lists = entries.groupBy("book").agg(
        F.collect_list("old").alias("old"), F.collect_list("new").alias("new")
    )
    return neighbour_lists.select(
        "book",
        F.size("old").cast("long").alias("n_old"),
        F.size("new").cast("long").alias("n_new"),
        F.size(F.array_intersect("old", "new")).cast("long").alias("n_kept"),
        array_jaccard(F.col("old"), F.col("new")).alias("stability"),
    )
