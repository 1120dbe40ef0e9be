"""Parse book exports, where each line holds a book key followed by alternating attribute names and values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.functions.text import strip_padding

TAB = r"\t"


def decode_attributes(lines: DataFrame, separator: str = TAB) -> DataFrame:
    """Replace ``line`` with ``book`` and an ``attributes`` map sorted by attribute name.

    ``separator`` is a regular expression. Names are trimmed, duplicate names keep their last value,
    and a trailing name without a value is dropped.
    """
    names = F.sort_array(F.array_distinct("_names"))
    attributes = F.map_from_arrays(names, F.transform(names, _get_attribute_value))
    passthrough_columns = lines.drop("line", "book").columns
    return _split_lines(lines, separator).select(
        *passthrough_columns, "book", attributes.alias("attributes")
    )


def project_attributes(
    lines: DataFrame, names: Sequence[str], separator: str = TAB
) -> DataFrame:
    """Replace ``line`` with ``book`` and one column per name, in the given order, using ``''`` if missing.

    If ``names`` is empty, the ``book`` column is also omitted.
    """
    projected_columns = (
        ["book", *(_get_attribute_value(F.lit(name)).alias(name) for name in names)]
        if names
        else []
    )
    return _split_lines(lines, separator).select(
        *lines.drop("line", "book").columns, *projected_columns
    )


def extract_keyed_exports(exports: DataFrame) -> DataFrame:
    """Return export lines with a non-empty key as ``book``, ``line``, ``first_ds`` and ``last_ds``."""
    book = F.substring_index("line", "\t", 1)
    ds = F.col("ds")
    return exports.filter(book != "").select(
        book.alias("book"), "line", ds.alias("first_ds"), ds.alias("last_ds")
    )


def latest_exports(keyed: DataFrame) -> DataFrame:
    """Deduplicate :func:`extract_keyed_exports` output to the latest line per book, breaking ties by greatest text."""
    aggregated = keyed.groupBy("book").agg(
        F.min("first_ds").alias("first_ds"),
        F.max(F.struct("last_ds", "line")).alias("latest"),
    )
    return aggregated.select("book", "latest.line", "first_ds", "latest.last_ds")


def _split_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Add ``book`` and the ``_names`` and ``_values`` arrays, reversed so lookups find the last occurrence."""
    fields = F.col("_fields")
    names = F.filter(fields, lambda _, i: (i % 2 == 1) & (i + 1 < F.size(fields)))
    values = F.filter(fields, lambda _, i: (i % 2 == 0) & (i > 0))
    return lines.withColumn("_fields", F.split("line", separator)).withColumns(
        {
            "book": fields[0],
            "_names": F.reverse(F.transform(names, strip_padding)),
            "_values": F.reverse(values),
        }
    )


def _get_attribute_value(name: Column) -> Column:
    return F.coalesce(
        F.get("_values", F.array_position("_names", name).cast("int") - 1), F.lit("")
    )
