"""Text formats for the intermediate files passed between stages of the daily pipeline.

==============  =============================================
dictionary      ``id <tab> index``
reader lists    ``book index <tab> index{]index{]...``
similarities    ``book <tab> book <tab> score``
book lists      ``(book,book|score{]book|score{]...)``
==============  =============================================

The ``parse_`` functions keep every line and return nulls for malformed fields, so jobs can report
malformed records. The ``format_`` functions return a single ``line`` column.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.functions.text import as_index, as_score, split_last, tab_fields
from coread.operators.gathering import collect_sorted_sets
from coread.operators.reshaping import with_columns_once

# Separators between list members, and between a book and its score.
LIST_SEPARATOR = "{]"
SCORE_SEPARATOR = "|"


def format_dictionary(dictionary: DataFrame) -> DataFrame:
    return dictionary.select(F.concat_ws("\t", "id", "idx").alias("line"))


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """Add ``id``, ``idx`` and ``bad_index``. Valid entries have a non-null ``idx``."""
    has_expected_fields = F.size("_fields") == 2
    index = as_index(_get_field(1))
    return _parse(
        lines,
        id=_get_field(0),
        idx=F.when(has_expected_fields, index),
        bad_index=has_expected_fields & index.isNull(),
    )


def get_dictionary_entries(lines: DataFrame) -> DataFrame:
    """Return the valid entries deduplicated by ``idx``, keeping the smallest ``id``."""
    return entries_of(parse_dictionary(lines))


def entries_of(parsed: DataFrame) -> DataFrame:
    """Like :func:`get_dictionary_entries`, but for lines that are already parsed."""
    return (
        parsed.filter(F.col("idx").isNotNull())
        .groupBy("idx")
        .agg(F.min("id").alias("id"))
    )


def parse_dictionary_lossless(lines: DataFrame) -> DataFrame:
    """Invert :func:`format_dictionary` exactly, preserving ids that contain tabs."""
    key, index = split_last(F.col("line"), "\t")
    return lines.select(key.alias("id"), as_index(index).alias("idx"))


def format_reader_lists(members: DataFrame) -> DataFrame:
    """Format one line per ``book_index``, listing its distinct ``reader_index`` values."""
    reader_lists = collect_sorted_sets(members, ["book_index"], "reader_index")
    readers = F.array_join(F.col("values").cast("array<string>"), LIST_SEPARATOR)
    return reader_lists.select(F.concat_ws("\t", "book_index", readers).alias("line"))


def parse_reader_lists(lines: DataFrame) -> DataFrame:
    """Add ``book_index``, the raw ``members`` string and ``bad_index``. Valid lists have a non-null ``book_index``."""
    has_expected_fields = F.size("_fields") >= 2
    index = as_index(_get_field(0))
    return _parse(
        lines,
        book_index=F.when(has_expected_fields, index),
        members=_get_field(1),
        bad_index=has_expected_fields & index.isNull(),
    )


def list_members(lines: DataFrame) -> DataFrame:
    """Explode reader lists into distinct ``book_index`` and ``member`` rows. Members remain strings."""
    return members_of(parse_reader_lists(lines))


def members_of(parsed: DataFrame) -> DataFrame:
    """Like :func:`list_members`, but for lines that are already parsed."""
    valid_lists = parsed.filter(F.col("book_index").isNotNull())
    members = valid_lists.select(
        "book_index",
        F.explode(F.split("members", re.escape(LIST_SEPARATOR))).alias("member"),
    )
    return members.filter(F.col("member") != "").distinct()


def format_similarities(pairs: DataFrame) -> DataFrame:
    """Format each ``book1``, ``book2`` and ``sim`` row as a line, which is empty if any value is null."""
    line = F.concat(
        "book1", F.lit("\t"), "book2", F.lit("\t"), F.col("sim").cast("string")
    )
    return pairs.select(F.coalesce(line, F.lit("")).alias("line"))


def parse_similarities(lines: DataFrame) -> DataFrame:
    """Add ``is_triple``, ``book1``, ``book2`` and the raw ``score`` string."""
    return _parse(
        lines,
        is_triple=F.size("_fields") == 3,
        book1=_get_field(0),
        book2=_get_field(1),
        score=_get_field(2),
    )


def similarity_triples(lines: DataFrame) -> DataFrame:
    """Return ``book1``, ``book2`` and the unvalidated ``score`` for lines with exactly three fields."""
    return (
        parse_similarities(lines).filter("is_triple").select("book1", "book2", "score")
    )


def similarity_links(lines: DataFrame) -> DataFrame:
    """Parse similarities into undirected edges ``book1`` < ``book2``, with the highest valid score as ``sim``."""
    links = similarity_triples(lines).select(
        F.least("book1", "book2").alias("book1"),
        F.greatest("book1", "book2").alias("book2"),
        as_score(F.col("score")).alias("sim"),
    )
    valid_links = links.filter(
        (F.col("book1") != "") & (F.col("book1") != F.col("book2"))
    )
    return (
        valid_links.groupBy("book1", "book2")
        .agg(F.max("sim").alias("sim"))
        .filter(F.col("sim").isNotNull())
    )


def element_text() -> Column:
    """Format a book list element from the ``element_book`` and ``score`` columns."""
    return F.concat_ws(SCORE_SEPARATOR, "element_book", "score")


def split_elements(book_lists: DataFrame) -> DataFrame:
    """Explode each list's ``elements`` into rows of ``book``, ``element_book`` and ``score``."""
    element_book, score = split_last(F.col("element"), SCORE_SEPARATOR)
    elements = book_lists.select("book", F.explode_outer("elements").alias("element"))
    return elements.select(
        "book", element_book.alias("element_book"), score.alias("score")
    )


def format_book_lists(book_lists: DataFrame) -> DataFrame:
    """Format each ``book`` and its ``elements`` array as a line."""
    line = F.concat(
        F.lit("("),
        "book",
        F.lit(","),
        F.array_join("elements", LIST_SEPARATOR),
        F.lit(")"),
    )
    return book_lists.select(line.alias("line"))


def _parse(lines: DataFrame, **columns: Column) -> DataFrame:
    return (
        with_columns_once(lines, _fields=tab_fields(F.col("line")))
        .withColumns(columns)
        .drop("_fields")
    )


def _get_field(position: int) -> Column:
    return F.get("_fields", position)
