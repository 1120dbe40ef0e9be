"""Readers for the raw Parquet tables of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coread.session import apply_runtime_defaults

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the session's runtime defaults and read ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return apply_runtime_defaults(spark).read.parquet(f"{data_dir}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document labelled as high quality."""
    return read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
