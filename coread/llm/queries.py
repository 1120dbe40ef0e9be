"""Report queries that run each corpus operator on its full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coread.llm.embedding_dedup import find_near_duplicate_vectors
from coread.llm.extraction import extract_main_text
from coread.llm.language import (
    LanguageModel,
    identify_languages,
    extract_language_evidence,
)
from coread.llm.line_rules import clean_lines
from coread.llm.mixing import mix_sources, round_robin_weights
from coread.llm.packing import pack_documents, compute_piece_checksums
from coread.llm.perplexity import classify_by_perplexity
from coread.llm.pii.patterns import PATTERN_KINDS
from coread.llm.pii.redaction import detect_pii, fit_tagger
from coread.llm.simhash import group_near_duplicates
from coread.llm.tables import read_table, read_trusted_ids
from coread.llm.toxicity import ToxicityModel, score_toxicity
from coread.operators.reshaping import union_all


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove low-quality lines and report each document's counts and whether enough content remains."""
    return clean_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
        "kept",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location of PII in each document without exposing the values.

    The counts and the digest cover pattern matches only; ``spans`` also includes the tagger's detections.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return detect_pii(documents, fit_tagger(documents)).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of the trusted documents, and whether it passes the filter."""
    classified = classify_by_perplexity(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )
    return classified.select(
        "doc_id", "lang", "n_words", "perplexity", "max_perplexity", "kept"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars", "path", "by_consensus")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's group and its number of links to near-duplicates with the same label."""
    groups = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is sampled when source weights 1, 2 and 3 are assigned round-robin."""
    documents = read_table(spark, data_dir, "documents")
    mixed = mix_sources(documents, round_robin_weights(documents))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a checksum of its token ids."""
    return compute_piece_checksums(
        pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file)
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labelled documents."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return score_toxicity(documents, ToxicityModel.fit(documents, labels)).drop("text")


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and document. Each row has either a ``page_id`` or a ``doc_id``.

    The model is trained on the documents' ``lang``. Documents have no declared language and use ``source`` as the host.
    """
    documents = read_table(spark, data_dir, "documents")
    pages = extract_language_evidence(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    texts = union_all(
        documents.select("doc_id", "text", F.col("source").alias("host")), pages
    )
    return identify_languages(texts, LanguageModel.fit(documents)).select(
        "doc_id",
        "page_id",
        "host",
        "declared",
        "text_language",
        "language",
        "confidence",
    )
