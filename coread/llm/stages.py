"""Pipeline stages that turn raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the raw data directory.
All stages except packing return the ``documents`` columns, and extra input columns are ignored. Nulls,
empty and long texts, ties and duplicate rows are handled as documented by each stage's operator. Empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.llm.mixing import mix_sources, repeat_copies, round_robin_weights
from coread.llm.packing import pack_documents, compute_piece_checksums
from coread.llm.perplexity import classify_by_perplexity
from coread.llm.pii.redaction import detect_pii, fit_tagger
from coread.llm.simhash import drop_near_duplicates
from coread.llm.tables import DOCUMENT_COLUMNS, read_trusted_ids
from coread.session import apply_runtime_defaults


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the perplexity classifier, including those with no words."""
    classified = classify_by_perplexity(
        _select_document_columns(spark, docs), read_trusted_ids(spark, data_dir)
    )
    return classified.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the smallest id per near-duplicate group."""
    return drop_near_duplicates(_select_document_columns(spark, docs))


def mask_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with a placeholder naming its kind, and recompute ``n_chars`` for the redacted texts."""
    docs = _select_document_columns(spark, docs)
    n_chars = F.when(F.size("spans") > 0, F.length("redacted_text")).otherwise(
        F.col("n_chars")
    )
    annotated = detect_pii(docs, fit_tagger(docs))
    return annotated.withColumns(
        {"text": F.col("redacted_text"), "n_chars": n_chars}
    ).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample by source weight, emitting zero to three copies of each document with its original id."""
    docs = _select_document_columns(spark, docs)
    return repeat_copies(mix_sources(docs, round_robin_weights(docs))).select(
        *DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all rows into training sequences and return the position of each piece."""
    return compute_piece_checksums(
        pack_documents(_select_document_columns(spark, docs))
    )


def _select_document_columns(spark: SparkSession, docs: DataFrame) -> DataFrame:
    apply_runtime_defaults(spark)
    return docs.select(*DOCUMENT_COLUMNS)
