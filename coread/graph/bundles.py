"""Frequent itemset mining for books that are read together (Eclat; Zaki 2000).

Itemsets that share a ``prefix`` form a branch of the search tree. A branch contains only the readers
of that prefix and the books that are frequent together with it. Joins extend the prefixes one book at
a time. A branch is mined in a single task with bitsets only once both its input size and its maximum
possible number of itemsets are small.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.defaults import MIN_READERS
from coread.operators.pairing import repartition_by_output_size
from coread.operators.reshaping import union_all
from coread.similarity.audiences import Audiences
from coread.similarity.hubs import HUB_BOOKS, HubEncodedAudiences
from coread.similarity.lookup import common_readers
from coread.similarity.pairs import PAIR_COLUMNS, aggregate_shared_readers
from coread.storage.scratch import materialize, materialize_with_metrics

# Maximum memberships and books for a branch to be mined in one task. It yields fewer than 2 ** books itemsets.
MAX_BRANCH_ROWS = 100_000
MAX_BRANCH_BOOKS = 15


def find_frequent_itemsets(
    memberships: DataFrame,
    min_readers: int = MIN_READERS,
    max_branch_rows: int = MAX_BRANCH_ROWS,
    max_branch_books: int = MAX_BRANCH_BOOKS,
    hub_books: int = HUB_BOOKS,
) -> DataFrame:
    """Return all itemsets of two or more ``books``, each sorted ascending, with ``n_readers`` >= ``min_readers``."""
    audiences = Audiences.of(
        memberships.withColumn("prefix", F.array().cast("array<string>")),
        min_readers,
        ["prefix"],
    )
    extension_cols = [
        F.array_append("prefix", F.col("book1")).alias("prefix"),
        F.col("book2").alias("book"),
    ]
    is_large = (F.col("n_rows") > max_branch_rows) | (
        F.col("n_books") > max_branch_books
    )
    metric_exprs = {
        "n_large": F.count_if(is_large),
        "most_sets": F.sum(F.when(~is_large, F.pow(2.0, "n_books"))),
    }
    itemset_dfs = []
    while True:
        pairs = materialize(_find_frequent_pairs(audiences, min_readers, hub_books))
        books = pairs.select(*extension_cols, F.col("n_shared").alias("n_readers"))
        itemset_dfs.append(
            books.select(
                F.array_append("prefix", F.col("book")).alias("books"), "n_readers"
            )
        )

        branch_sizes = books.groupBy("prefix").agg(
            F.count("*").alias("n_books"), F.sum("n_readers").alias("n_rows")
        )
        branches, metrics = materialize_with_metrics(
            branch_sizes.where(F.col("n_books") > 1), **metric_exprs
        )
        members = materialize(
            common_readers(audiences, pairs)
            .select(*extension_cols, "reader")
            .join(branches, "prefix")
        )
        if metrics["most_sets"]:
            small_branches = members.where(~is_large).select("prefix", "book", "reader")
            itemset_dfs.append(
                _mine_branches(
                    repartition_by_output_size(
                        small_branches, ["prefix"], metrics["most_sets"]
                    ),
                    min_readers,
                )
            )
        if not metrics["n_large"]:
            return union_all(*itemset_dfs)
        audiences = Audiences(
            members.where(is_large).select("prefix", "book", "reader"),
            books,
            audiences.scope,
        )


def _find_frequent_pairs(
    audiences: Audiences, min_readers: int, hub_books: int
) -> DataFrame:
    # With fewer than min_readers hubs encoded per book, every frequent pair still co-occurs via an unencoded reader.
    hub_encoded = HubEncodedAudiences.of(audiences, min_readers - 1, hub_books)
    pairs = (
        hub_encoded.counted_pairs()
        if hub_encoded
        else aggregate_shared_readers(audiences)
    )
    return pairs.where(F.col("n_shared") >= min_readers).select(
        "prefix", *PAIR_COLUMNS, "n_shared"
    )


def _mine_branches(members: DataFrame, min_readers: int) -> DataFrame:
    """Mine the frequent itemsets that extend each branch's prefix by two or more books."""

    def extend_prefix(
        prefix: list[str], extensions: list[tuple[str, int]]
    ) -> Iterator[tuple[list[str], int]]:
        for next_index, (book, reader_bits) in enumerate(extensions, start=1):
            candidates = [
                (other_book, reader_bits & other_bits)
                for other_book, other_bits in extensions[next_index:]
            ]
            frequent = [
                (other_book, shared)
                for other_book, shared in candidates
                if shared.bit_count() >= min_readers
            ]
            yield from (
                ([*prefix, book, other_book], shared.bit_count())
                for other_book, shared in frequent
            )
            yield from extend_prefix([*prefix, book], frequent)

    def mine_branch(branch: pd.DataFrame) -> pd.DataFrame:
        reader_bitsets: dict[str, int] = {}
        for book, reader_index in zip(
            branch["book"], pd.factorize(branch["reader"])[0].tolist()
        ):
            reader_bitsets[book] = reader_bitsets.get(book, 0) | 1 << reader_index
        itemsets = extend_prefix(
            list(branch["prefix"].iloc[0]), sorted(reader_bitsets.items())
        )
        return pd.DataFrame(itemsets, columns=["books", "n_readers"])

    return members.groupBy("prefix").applyInPandas(
        mine_branch, "books array<string>, n_readers long"
    )
