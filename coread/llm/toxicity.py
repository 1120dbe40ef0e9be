"""Document toxicity scoring using ordinal regression on words and word stems.

Features are lowercased words and their byte prefixes, which capture inflected and compound forms of
abusive terms. Counts are normalized by the square root of the document length, so neither a single
occurrence in a short document nor a few in a long one is enough to classify it as toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.llm.batches import (
    ALPHANUMERIC,
    SpanHasher,
    WordSpans,
    matrix_to_list_array,
    split_batches,
    slice_by_bytes,
)
from coread.llm.columns import sanitize_text
from coread.llm.ordinal import OrdinalModel, SparseMatrix
from coread.llm.sampling import bounded_sample
from coread.operators.lookup import lookup
from coread.operators.reshaping import with_struct_fields
from coread.storage.scratch import materialize_with_metrics, scratch_scope

MAX_EXAMPLES = 30_000
MAX_FEATURES = 8192
STEM_BYTES = (4, 5, 6, 7, 8)
# Smoothing constant added to each document's word count before length normalization.
LENGTH_PADDING = 50
TOXIC_GRADES = 3

# Punctuation and spaces from the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
_PREDICTION_SCHEMA = "expected_severity double, severity long, grade_probabilities array<double>, toxic_probability double"


@dataclass(frozen=True)
class ToxicityModel:
    """The hashes of the selected ``features`` and the ordinal regression fitted on them. Both are bounded in size."""

    features: pd.Index
    regression: OrdinalModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_features: int = MAX_FEATURES,
        toxic_grades: int = TOXIC_GRADES,
    ) -> ToxicityModel:
        """Train on a seeded sample of at most ``max_examples`` labelled documents, deduplicated by text.

        :param labels: ``doc_id`` and ``grade``, where 0 is non-toxic and higher is more severe. Null grades
            are ignored. If a document or text has several grades, the highest is used.
        :param toxic_grades: for binary labels, toxic examples are ranked by their score under an initial binary
            model and split into this many grades by quantile.
        """
        with scratch_scope(documents.sparkSession):
            examples, counts = materialize_with_metrics(
                _build_training_examples(documents, labels, max_examples),
                toxic=F.count_if(F.col("grade") > 0),
                all=F.count("*"),
            )
            features = _select_features(
                examples, counts["toxic"], counts["all"], max_features
            )
            matrix, grades = _collect_training_matrix(examples, features)
        regression = OrdinalModel.fit(matrix, grades)
        if regression.grades.tolist() == [0, 1] and toxic_grades > 1:
            scores = matrix.times(regression.weights)
            thresholds = np.quantile(
                scores[grades > 0], np.arange(1, toxic_grades) / toxic_grades
            )
            regression = OrdinalModel.fit(
                matrix, grades * (1 + np.searchsorted(thresholds, scores))
            )
        return cls(features, regression)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        scores = _build_feature_matrix(texts, self.features).times(
            self.regression.weights
        )
        grades = self.regression.grades.astype(np.int64)
        probs = self.regression.probabilities(scores)
        median = grades[np.sum(self.regression.exceeding(scores) >= 0.5, axis=1)]
        return pa.StructArray.from_arrays(
            [
                (probs * grades).sum(axis=1),
                median,
                matrix_to_list_array(probs),
                probs[:, grades > 0].sum(axis=1),
            ],
            [
                "expected_severity",
                "severity",
                "grade_probabilities",
                "toxic_probability",
            ],
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``expected_severity`` of each ``text`` in a single scan with no shuffle.

    Also adds ``severity`` (the median grade), ``grade_probabilities`` (in the model's grade order),
    ``toxic_probability`` (the probability of a grade above zero), and ``toxic`` (whether that is at least 0.5).

    Null and empty texts have no features and get the baseline score. Long texts are never truncated,
    duplicate rows get identical results, and empty input produces empty output. A model trained without
    toxic examples never flags a document as toxic.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    broadcast_model.value.judge(texts[chunk])
                    for chunk in slice_by_bytes(texts)
                ]
            )

    return with_struct_fields(documents, predict(sanitize_text())).withColumn(
        "toxic", F.col("severity") > 0
    )


class _TokenizedTexts:
    """A batch of texts split into words, with the hashed features of each distinct word."""

    def __init__(self, texts: pa.Array) -> None:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
        )
        self.words = words = WordSpans.of(normalized, ALPHANUMERIC)
        hasher = SpanHasher(words.data)
        self.term_of_word, hashes = pd.factorize(hasher(words.starts, words.ends))
        starts, lengths = np.zeros((2, len(hashes)), np.int64)
        starts[self.term_of_word], lengths[self.term_of_word] = (
            words.starts,
            words.ends - words.starts,
        )
        # One row per distinct word: the word hash, then its stem hashes (zero if the word is shorter than the stem).
        self.features = np.zeros((len(hashes), 1 + len(STEM_BYTES)), np.int64)
        self.features[:, 0] = hashes
        for column, size in enumerate(STEM_BYTES, start=1):
            stem_starts = starts[lengths >= size]
            self.features[lengths >= size, column] = ~hasher(
                stem_starts, stem_starts + size
            )


def _build_feature_matrix(texts: pa.Array, features: pd.Index) -> SparseMatrix:
    terms = _TokenizedTexts(texts)
    columns = features.get_indexer(terms.features.ravel()).reshape(terms.features.shape)
    has_feature = (columns >= 0).any(axis=1)[terms.term_of_word]
    columns = columns[terms.term_of_word[has_feature]]
    text_idx = terms.words.owners()[has_feature]
    flat_idx, counts = np.unique(
        (text_idx[:, None] * len(features) + columns)[columns >= 0], return_counts=True
    )
    rows, columns = np.divmod(flat_idx, max(len(features), 1))
    values = counts / np.sqrt(terms.words.per_text + LENGTH_PADDING)[rows]
    return SparseMatrix(rows, columns, values, (len(texts), len(features)))


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    labels_by_doc = labels.dropna(subset=["doc_id", "grade"]).groupBy(
        F.col("doc_id").alias("key")
    )
    sample = bounded_sample(
        labels_by_doc.agg(F.max(F.col("grade").cast("long")).alias("grade")),
        F.col("key"),
        max_examples,
    )
    labelled = lookup(
        documents.select("doc_id", "text"), F.col("doc_id"), sample
    ).dropna(subset="grade")
    return labelled.groupBy(sanitize_text().alias("text")).agg(
        F.max("grade").alias("grade")
    )


def _select_features(
    examples: DataFrame, n_toxic: int, n_total: int, max_features: int
) -> pd.Index:
    """Select the features most significantly overrepresented in toxic examples, by a G-test on document frequency."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_counts = pa.Table.from_batches(
                [_count_features(chunk) for chunk in split_batches([batch])]
            )
            sums = chunk_counts.group_by("feature", use_threads=False).aggregate(
                [("having", "sum"), ("toxic", "sum")]
            )
            yield from sums.rename_columns(
                {"having_sum": "having", "toxic_sum": "toxic"}
            ).to_batches()

    def x_log_x(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def log_likelihood(n_successes: Column, n_trials: Column) -> Column:
        return (
            x_log_x(n_successes) + x_log_x(n_trials - n_successes) - x_log_x(n_trials)
        )

    doc_freq = F.col("having")
    toxic_freq = F.col("toxic")
    counts_by_feature = examples.mapInArrow(
        count_partition, "feature long, having long, toxic long"
    ).groupBy("feature")
    candidates = counts_by_feature.agg(
        F.sum(doc_freq).alias("having"), F.sum(toxic_freq).alias("toxic")
    ).where(
        (toxic_freq >= 2)
        & (toxic_freq * (n_total - n_toxic) > 2 * (doc_freq - toxic_freq) * n_toxic)
    )
    score = log_likelihood(toxic_freq, doc_freq) + log_likelihood(
        n_toxic - toxic_freq, n_total - doc_freq
    )
    return pd.Index(
        candidates.orderBy(score.desc(), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        .to_numpy()
    )


def _count_features(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Compute each feature's document frequency across all examples and across toxic examples."""
    terms = _TokenizedTexts(examples["text"])
    codes, hashes = pd.factorize(terms.features.ravel())
    term_idx, text_idx = np.divmod(
        pd.unique(terms.term_of_word * len(examples) + terms.words.owners()),
        len(examples),
    )
    pairs = (
        codes.reshape(terms.features.shape)[term_idx] * len(examples)
        + text_idx[:, None]
    )
    feature_idx, text_idx = np.divmod(
        pd.unique(pairs[terms.features[term_idx] != 0]), len(examples)
    )
    is_toxic = examples["grade"].to_numpy()[text_idx] > 0
    doc_freq, toxic_freq = (
        np.bincount(idx, minlength=len(hashes))
        for idx in (feature_idx, feature_idx[is_toxic])
    )
    return pa.record_batch({"feature": hashes, "having": doc_freq, "toxic": toxic_freq})


def _collect_training_matrix(
    examples: DataFrame, features: pd.Index
) -> tuple[SparseMatrix, np.ndarray]:
    """Collect the feature matrix and grades to the driver, sorted by text hash for a deterministic order."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            matrix = _build_feature_matrix(batch["text"], features)
            offsets = np.searchsorted(matrix.rows, np.arange(len(batch) + 1))
            flat_arrays = matrix.columns.astype(np.int32), matrix.values
            list_arrays = [
                pa.ListArray.from_arrays(offsets, array) for array in flat_arrays
            ]
            yield pa.record_batch(
                [batch["order"], batch["grade"], *list_arrays],
                ["order", "grade", "columns", "values"],
            )

    schema = "order long, grade long, columns array<int>, values array<double>"
    table = (
        examples.withColumn("order", F.xxhash64("text"))
        .mapInArrow(encode, schema)
        .toArrow()
        .sort_by("order")
    )
    rows = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["columns"]).to_numpy()
    )
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    return (
        SparseMatrix(
            rows, columns.astype(np.intp), values, (len(table), len(features))
        ),
        table["grade"].to_numpy(),
    )
