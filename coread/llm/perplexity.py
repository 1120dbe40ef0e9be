"""Classify document quality by perplexity under a language model trained on trusted text.

A model assigns much higher likelihood to its own training data, so in-sample scores of trusted documents
would be useless as a baseline. The corpus is therefore split into two folds by text hash, and each fold
is scored by a model trained on the trusted text of the other (cross-fitting).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.llm.columns import row_key, sanitize_text
from coread.llm.kneser_ney import KneserNey
from coread.llm.results import join_results
from coread.llm.trigrams import FREQUENT_WORDS, Vocabulary
from coread.operators.lookup import LookupTable, lookup
from coread.operators.reshaping import union_all, make_unique_column_name
from coread.storage.scratch import (
    scratch_path,
    scratch_scope,
    write_and_reload,
    temporary_path,
)

N_FOLDS = 2
# Round log perplexities to this many decimals before computing quantiles, to bound aggregation state per language.
QUANTILE_DECIMALS = 2
# Count at least one word per this many bytes, so a text with a few very long words is not treated as short.
MAX_BYTES_PER_WORD = 32


@dataclass(frozen=True)
class Cutoff:
    """Settings for deriving each language's perplexity threshold from its trusted documents.

    :param quantile: the quantile of trusted perplexities used as the baseline.
    :param slack: the factor by which a document may exceed the baseline.
    :param min_trusted: languages with fewer trusted texts fall back to the quantile over all their texts.
    :param word_scatter: the standard deviation of per-word log probabilities. The mean over a short text is
        noisy, so each text also gets a margin of one standard error based on its length.
    """

    quantile: float = 0.95
    slack: float = 2.5
    min_trusted: int = 10
    word_scatter: float = 2.5


def classify_by_perplexity(
    documents: DataFrame,
    trusted_ids: DataFrame,
    cutoff: Cutoff = Cutoff(),
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Score each ``text`` with a Kneser-Ney trigram model trained on the documents with a trusted ``doc_id``.

    Adds ``n_words``, ``perplexity``, the ``max_perplexity`` threshold for the text's ``lang`` and length, and
    ``kept``, which is true if the threshold is not exceeded. Duplicate texts count once towards the quantiles.

    A null or empty text has null perplexity and is rejected. A null language forms its own group. Texts are never
    truncated, and identical texts get identical scores. With no trusted text, the model is uniform and every
    text containing words is kept. Empty input produces empty output.

    :param frequent_words: the number of words whose statistics are broadcast; the rest stay sharded. Does not
        affect the scores.
    """
    trusted_lookup = LookupTable(
        trusted_ids.select(
            F.col("doc_id").alias("key"), F.lit(True).alias("trusted")
        ).distinct()
    )
    scores = union_all(
        *(
            _score_fold(documents, trusted_lookup, fold, frequent_words)
            for fold in range(N_FOLDS)
        )
    )
    language_key = F.struct(F.col("lang").alias("lang"))
    keys = documents.select(
        row_key("text").alias("key"), language_key.alias("language")
    )
    scored = (
        trusted_lookup.attach(keys, F.col("key.doc_id")).distinct().join(scores, "key")
    )
    n_bytes_col = make_unique_column_name(documents, "n_bytes")
    with_sizes = documents.withColumn(n_bytes_col, F.octet_length("text"))
    with_thresholds = lookup(
        join_results(with_sizes, row_key("text"), scores),
        language_key,
        _compute_perplexity_thresholds(scored, cutoff),
    )
    n_words = F.coalesce("n_words", F.lit(0))
    effective_length = F.greatest(n_words, F.col(n_bytes_col) / MAX_BYTES_PER_WORD)
    threshold = F.col("max_perplexity") * F.exp(
        cutoff.word_scatter / F.sqrt(effective_length + 1)
    )
    is_within_threshold = F.coalesce(F.col("perplexity") <= threshold, F.lit(False))
    return with_thresholds.withColumns(
        {"n_words": n_words, "max_perplexity": threshold, "kept": is_within_threshold}
    ).drop(n_bytes_col)


def _score_fold(
    documents: DataFrame, trusted_lookup: LookupTable, fold: int, frequent_words: int
) -> DataFrame:
    """Score one fold and materialize the result. The model's scratch data is deleted before the next fold is fitted."""
    spark = documents.sparkSession
    in_fold = F.pmod(F.xxhash64("text"), F.lit(N_FOLDS)) == fold
    scores_path = scratch_path(spark, "perplexities")
    with scratch_scope(spark):
        with temporary_path(spark, "training") as training_path:
            trusted_documents = trusted_lookup.attach(
                documents.filter(~in_fold), F.col("doc_id")
            ).filter("trusted")
            training_texts = write_and_reload(
                trusted_documents.select(sanitize_text().alias("text")), training_path
            )
            model = KneserNey.fit(
                training_texts, Vocabulary.of(training_texts, frequent_words)
            )
        held_out_texts = documents.filter(in_fold).select(
            row_key("text").alias("key"), sanitize_text().alias("text")
        )
        return write_and_reload(model.score(held_out_texts), scores_path)


def _compute_perplexity_thresholds(scored: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Compute ``max_perplexity`` per language, before adjusting for text length."""
    distinct_texts = scored.groupBy("language", "key.content").agg(
        F.round(F.log(F.min("perplexity")), QUANTILE_DECIMALS).alias("level"),
        F.max("trusted").alias("trusted"),
    )
    log_perplexity = F.col("level")
    trusted_quantile, overall_quantile = (
        F.percentile(column, cutoff.quantile)
        for column in (F.when(F.col("trusted"), log_perplexity), log_perplexity)
    )
    log_baseline = F.when(
        F.count("trusted") >= max(cutoff.min_trusted, 1), trusted_quantile
    ).otherwise(overall_quantile)
    return distinct_texts.groupBy(F.col("language").alias("key")).agg(
        (F.exp(log_baseline) * cutoff.slack).alias("max_perplexity")
    )
