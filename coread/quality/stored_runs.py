"""Integrity checks for a stored run's output files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.functions.text import as_index, as_score
from coread.operators.reshaping import symmetrize_pairs, union_all
from coread.sources import stage_files
from coread.storage.scratch import materialize


def audit_dictionary(lines: DataFrame) -> DataFrame:
    """Return the count ``n`` per dictionary ``problem``: malformed lines, duplicate indexes or keys, and index gaps."""
    parsed = stage_files.parse_dictionary(lines)
    entries = materialize(
        parsed.filter(F.col("idx").isNotNull()).select("id", "idx").distinct()
    )
    n_duplicates = F.count_if(F.col("count") > 1)
    n_gaps = F.coalesce(F.max("idx") + 1 - F.count("*"), F.lit(0))
    return union_all(
        _count_problems(parsed, bad_line=F.count_if(F.col("idx").isNull())),
        _count_problems(
            entries.groupBy("idx").count(), shared_index=n_duplicates, gap=n_gaps
        ),
        _count_problems(entries.groupBy("id").count(), shared_key=n_duplicates),
    )


def audit_reader_lists(
    lines: DataFrame, book_map_lines: DataFrame, reader_map_lines: DataFrame
) -> DataFrame:
    """Return the count ``n`` per ``problem``: malformed lines, lists split across lines, and unknown indexes."""
    parsed = stage_files.parse_reader_lists(lines)
    by_book = parsed.filter(F.col("book_index").isNotNull()).groupBy(
        F.col("book_index").alias("idx")
    )
    books = materialize(
        by_book.agg(F.count_distinct(F.sha2("line", 256)).alias("n_lines"))
    )
    members = stage_files.list_members(lines).select("member").distinct()
    readers = members.select(as_index(F.col("member")).alias("idx"))

    def find_unknown_indexes(
        indexes: DataFrame, dictionary_lines: DataFrame
    ) -> DataFrame:
        return indexes.join(
            stage_files.parse_dictionary(dictionary_lines).select("idx").distinct(),
            "idx",
            "left_anti",
        )

    return union_all(
        _count_problems(parsed, bad_line=F.count_if(F.col("book_index").isNull())),
        _count_problems(books, split_list=F.count_if(F.col("n_lines") > 1)),
        _count_problems(
            find_unknown_indexes(books, book_map_lines), unknown_book=F.count("*")
        ),
        _count_problems(
            find_unknown_indexes(readers, reader_map_lines), unknown_reader=F.count("*")
        ),
    )


def count_malformed_similarity_lines(lines: DataFrame) -> int:
    """Count the lines in a similarity file that do not have three fields."""
    return stage_files.parse_similarities(lines).filter(~F.col("is_triple")).count()


def audit_similarity_pairs(lines: DataFrame) -> DataFrame:
    """Return one row per ordered pair and ``problem`` found in a similarity file.

    Both directions of a pair are aggregated into one row, with column suffixes 1 and 2, so they can be
    compared without a self-join.
    """
    book1 = F.col("book1")
    book2 = F.col("book2")
    value = F.col("value")
    triples = stage_files.similarity_triples(lines).withColumn(
        "value", as_score(F.col("score"))
    )

    def aggregate_direction(suffix: str, in_direction: Column) -> list[Column]:
        return [
            F.bool_or(in_direction).alias(f"listed{suffix}"),
            F.bool_or(in_direction & value.isNull()).alias(f"bad{suffix}"),
            F.min(F.when(in_direction, value)).alias(f"least{suffix}"),
            F.max(F.when(in_direction, value)).alias(f"score{suffix}"),
        ]

    by_pair = triples.groupBy(
        F.least(book1, book2).alias("key1"), F.greatest(book1, book2).alias("key2")
    )
    pairs = materialize(
        by_pair.agg(
            *aggregate_direction("1", book1 <= book2),
            *aggregate_direction("2", book1 > book2),
        )
    )
    directed = symmetrize_pairs(
        pairs.withColumnsRenamed({"key1": "book1", "key2": "book2"})
    )

    checks = {
        "bad_score": F.col("bad1"),
        "many_scores": F.col("least1") != F.col("score1"),
        "no_mirror": (book1 != book2) & ~F.col("listed2"),
        "asymmetric": F.col("score1") != F.col("score2"),
        "self_not_one": (book1 == book2) & (F.col("score1") < 1),
    }
    pairs_with_flags = directed.filter("listed1").withColumns(checks)
    check_results = pairs_with_flags.unpivot(
        ["book1", "book2"], list(checks), "problem", "found"
    )
    books = directed.groupBy("book1").agg(F.bool_or(book1 == book2).alias("has_self"))
    missing_self_pairs = books.filter(~F.col("has_self")).select(
        "book1", "book1", F.lit("no_self")
    )
    return check_results.filter("found").drop("found").union(missing_self_pairs)


def _count_problems(df: DataFrame, **count_exprs: Column) -> DataFrame:
    return df.agg(*(expr.alias(name) for name, expr in count_exprs.items())).unpivot(
        [], list(count_exprs), "problem", "n"
    )
