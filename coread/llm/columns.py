"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII whitespace (space, and tab through carriage return).
WORD_PATTERN = r"\S+"

_HOST_PATTERN = r"\A\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#@]*+@)?+(\[[^\]]*+\]|[^/?#:\s]*+)"


def sanitize_text(col_name: str = "text") -> Column:
    """Make a text column safe for Python workers by converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def row_key(*content_cols: str) -> Column:
    """Build a key that identifies a document even if its ``doc_id`` is null or not unique. Duplicate rows share a key."""
    hash_inputs = [
        expr
        for col_name in content_cols
        for expr in (F.col(col_name).isNull(), F.col(col_name))
    ]
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64(*hash_inputs).alias("content")
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname without user info, port or trailing dot, or null if there is none."""
    return F.nullif(
        F.rtrim(F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)), F.lit(".")), F.lit("")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark inlines an expression wherever it is referenced, so inside a ``transform`` lambda
    it would otherwise be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]
