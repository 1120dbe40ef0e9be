"""Features and labels for predicting whether a reader who has just started a book will return to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coread.functions.text import as_index
from coread.operators.reshaping import union_all
from coread.storage.scratch import materialize

RETURN_DAYS = 7
READ_FIELDS = ("chapter", "origin")
# App entry points from which a book can be opened.
ORIGINS = ("shelf", "search", "chart", "related")

FIRST_DAY_FEATURES = (
    "reads",
    "progress",
    "first_chapter",
    "via_device",
    *(f"from_{origin}" for origin in ORIGINS),
)
HISTORY_FEATURES = ("return_odds", "starts_so_far", "starts_that_day")
FEATURES = (
    *FIRST_DAY_FEATURES,
    *(f"{key}_{name}" for key in ("book", "reader") for name in HISTORY_FEATURES),
)


def build_continuation_examples(reads: DataFrame) -> DataFrame:
    """Build one example per ``reader`` and ``book`` with ``first_ds``, the ``FEATURES`` and the ``continued`` label.

    To avoid leakage, no feature uses reads after ``first_ds``. ``reads`` must include the ``READ_FIELDS``.
    """
    reads = reads.withColumn(
        "chapter", F.coalesce(as_index(F.col("chapter")), F.lit(1))
    )
    daily_features = reads.groupBy("reader", "book", F.col("ds").alias("first_ds")).agg(
        F.log(F.count("*")).alias("reads"),
        F.log1p(F.max("chapter") - F.min("chapter")).alias("progress"),
        F.log1p(F.min("chapter")).alias("first_chapter"),
        F.max("via_device").cast("double").alias("via_device"),
        *(
            F.max(F.col("origin") == origin).cast("double").alias(f"from_{origin}")
            for origin in ORIGINS
        ),
    )
    reader_book_window = Window.partitionBy("reader", "book").orderBy("first_ds")
    has_returned = (
        F.datediff(F.lead("first_ds").over(reader_book_window), "first_ds")
        <= RETURN_DAYS
    )
    ranked_days = daily_features.withColumns(
        {
            "continued": F.coalesce(has_returned, F.lit(False)),
            "nth": F.row_number().over(reader_book_window),
        }
    )
    first_reads = materialize(ranked_days.filter(F.col("nth") == 1).drop("nth"))
    with_book_features = first_reads.join(
        _build_history_features(first_reads, "book"), ["book", "first_ds"]
    )
    return with_book_features.join(
        _build_history_features(first_reads, "reader"), ["reader", "first_ds"]
    )


def _build_history_features(first_reads: DataFrame, key: str) -> DataFrame:
    """Build daily point-in-time features per book or reader. An outcome counts only once its return window has closed."""
    continued = F.col("continued").cast("long")
    outcome_date = F.date_add("first_ds", RETURN_DAYS)
    events = union_all(
        first_reads.select(key, "first_ds", F.lit(1).alias("started")),
        first_reads.select(
            key,
            outcome_date.alias("first_ds"),
            continued.alias("yes"),
            (1 - continued).alias("no"),
        ),
    ).fillna(0)
    daily_counts = events.groupBy(key, "first_ds").agg(
        *(F.sum(name).alias(name) for name in ("started", "yes", "no"))
    )
    cumulative_window = Window.partitionBy(key).orderBy("first_ds")
    history_features = daily_counts.select(
        key,
        "first_ds",
        (
            F.log1p(F.sum("yes").over(cumulative_window))
            - F.log1p(F.sum("no").over(cumulative_window))
        ).alias(f"{key}_return_odds"),
        F.log1p(F.sum("started").over(cumulative_window)).alias(f"{key}_starts_so_far"),
        F.log1p("started").alias(f"{key}_starts_that_day"),
    )
    return materialize(history_features)
