"""Weighted mixing of corpus sources with a per-source epoch cap.

Targets are computed by capped water-filling: a source that would exceed the allowed epochs is clamped,
and its excess is redistributed to the others by weight, until no source is above its cap. Each document
is then included once per full epoch of its source, and seeded sampling fills the final partial epoch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coread.llm.columns import WORD_PATTERN, row_key
from coread.llm.results import join_results
from coread.operators.lookup import lookup
from coread.operators.ranking import rank_rows
from coread.operators.reshaping import make_unique_column_name
from coread.storage.scratch import materialize, materialize_with_metrics

MAX_EPOCHS = 3
# Running totals are computed over 2 ** BUCKET_BITS hash buckets per source, so no task sorts a whole source.
BUCKET_BITS = 12


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Adds ``size`` (word count of ``text``), the ``source_size`` and ``target`` of its ``source``, the number of
    ``copies`` in the mix, and ``taken`` (their total word count). Documents are never split, and each source
    is within half a document of its target. The result is deterministic for the same rows and seed.

    Null text has size zero, and a null source is treated as its own source. A source with no weight or no words
    gets a target of zero. If the budget exceeds the combined caps, every weighted source is clamped to its cap.
    Duplicate rows all count and are sampled together; ties are broken by ``doc_id``. Empty input produces
    empty output.

    :param weights: DataFrame with ``source`` and ``weight`` columns; only the ratios matter.
    :param budget: the size of the mix as a multiple of the corpus size.
    """
    key = row_key("text", "source")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    document_sizes = documents.select(
        key.alias("key"), _source_join_key().alias("origin"), size.alias("size")
    )
    sampling_units = materialize(
        document_sizes.groupBy("key", "origin", "size").agg(
            F.sum("size").alias("words")
        )
    )

    targets = _compute_source_targets(sampling_units, weights, budget, max_epochs)
    sample_hash = F.xxhash64(F.lit(seed), "key")
    sampling_units = sampling_units.withColumns(
        {"draw": sample_hash, "stretch": F.shiftright(sample_hash, 64 - BUCKET_BITS)}
    )
    flagged_units = _sample_partial_epochs(sampling_units, targets)
    copies = F.col("epochs") + F.col("drawn").cast("long")
    results = flagged_units.select(
        "key",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
    )
    return join_results(documents, key, results)


def repeat_copies(documents: DataFrame) -> DataFrame:
    """Build the mix by replicating each row of the :func:`mix_sources` output ``copies`` times."""
    copy_col = make_unique_column_name(documents, "copy")
    return documents.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).drop(copy_col)


def round_robin_weights(
    documents: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sorted sources, nulls last."""
    ranked = rank_rows(
        documents.select("source").distinct(), [], [F.col("source").asc_nulls_last()]
    )
    weight = F.get(
        F.array(*(F.lit(float(weight)) for weight in cycle)),
        ((F.col("rank") - 1) % len(cycle)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").alias("source"))


def _compute_source_targets(
    sampling_units: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` word count, split into full ``epochs`` and remaining words (``partial``)."""
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_source_join_key().alias("origin"))
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = sampling_units.groupBy("origin").agg(
        F.sum("words").alias("source_size")
    )
    sources, metrics = materialize_with_metrics(
        source_sizes.join(source_weights, "origin", "left"), total=F.sum("source_size")
    )
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    size = F.col("source_size")
    cap = size * max_epochs
    words_per_weight = _solve_words_per_weight(
        sources, weight, cap, budget * (metrics["total"] or 0)
    )
    target = F.least(cap.cast("double"), weight * words_per_weight)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.select(
        "origin",
        size,
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * size).alias("partial"),
    )


def _solve_words_per_weight(
    sources: DataFrame, weight: Column, cap: Column, word_budget: float
) -> float:
    """Solve for the words per unit of weight of unclamped sources. The value rises as more sources are clamped."""
    words_per_weight, prev_n_clamped = 0.0, None
    while True:
        is_clamped = cap < weight * words_per_weight
        n_clamped, clamped_words, unclamped_weight = sources.agg(
            F.count_if(is_clamped),
            F.sum(F.when(is_clamped, cap)),
            F.sum(F.when(~is_clamped, weight)),
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (word_budget - (clamped_words or 0)) / unclamped_weight
        )
        prev_n_clamped = n_clamped


def _sample_partial_epochs(sampling_units: DataFrame, targets: DataFrame) -> DataFrame:
    """Flag as ``drawn`` the documents that fit the partial epoch in hash order, plus the best fit for the remainder."""
    buckets = sampling_units.groupBy("origin", "stretch").agg(
        F.sum("words").alias("words")
    )
    bucket_offset = F.sum("words").over(
        Window.partitionBy("origin").orderBy("stretch")
    ) - F.col("words")
    buckets = buckets.select("origin", "stretch", bucket_offset.alias("earlier")).join(
        targets, "origin"
    )
    bucket_window = (
        Window.partitionBy("origin", "stretch")
        .orderBy("draw", "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    within_budget = F.col("earlier") + F.sum("words").over(bucket_window) <= F.col(
        "partial"
    )
    sampling_units = sampling_units.join(buckets, ["origin", "stretch"]).withColumn(
        "drawn", within_budget & (F.col("partial") > 0)
    )
    sampling_units = materialize(sampling_units.drop("stretch", "earlier"))

    source_key = F.col("origin")
    n_words = F.col("words")
    shortfall = F.max("partial") - F.sum(F.when(F.col("drawn"), n_words).otherwise(0))
    shortfalls = sampling_units.groupBy(source_key.alias("key")).agg(
        shortfall.alias("gap")
    )
    abs_error = F.abs(F.col("gap") - n_words)
    candidates = lookup(
        sampling_units.filter(~F.col("drawn")), source_key, shortfalls
    ).filter(abs_error < F.col("gap"))
    best_fits = (
        candidates.groupBy("origin")
        .agg(F.min_by("key", F.struct(abs_error, "draw", "key")))
        .toDF("key", "filler")
    )
    return lookup(sampling_units, source_key, best_fits).withColumn(
        "drawn", F.col("drawn") | F.col("key").eqNullSafe(F.col("filler"))
    )
