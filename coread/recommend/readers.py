"""Per-reader recommendations of unread books."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.defaults import LIST_LENGTH
from coread.functions.scores import score_sort_key
from coread.operators.grouping import estimate_num_partitions, transform_groups
from coread.operators.lookup import LookupTable
from coread.operators.ranking import rank_rows, top_k
from coread.operators.reshaping import union_all
from coread.similarity.audiences import Audiences
from coread.similarity.lookup import find_similar_books
from coread.storage.scratch import materialize

AUDIENCE_SIZE = 1000
RANKS_PER_STRETCH = 1000


def score_desc() -> Column:
    return score_sort_key(F.col("score")).desc()


def generate_neighbour_candidates(
    history: DataFrame, neighbours: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the neighbours of the books in each reader's ``history``, excluding books already in it.

    ``score`` is the sum of the similarities between the candidate ``book`` and its ``n_sources`` source
    books, and ``because_of`` is the most similar source. Both inputs should be materialized.
    """
    candidates = _expand_candidates(history, neighbours, scope)
    return transform_groups(
        candidates,
        history.select(*scope, "reader"),
        lambda df: _aggregate_candidates(df, scope),
    )


def recommend_from_neighbours(
    history: DataFrame,
    neighbours: DataFrame,
    k: int = LIST_LENGTH,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return each reader's top ``k`` candidates with their ``pos``. See :func:`generate_neighbour_candidates`."""

    def select_top_candidates(candidates: DataFrame) -> DataFrame:
        return top_k(
            _aggregate_candidates(candidates, scope),
            [*scope, "reader"],
            [score_desc(), "book"],
            k,
        )

    return transform_groups(
        _expand_candidates(history, neighbours, scope),
        history.select(*scope, "reader"),
        select_top_candidates,
    )


def build_ranking_lookup(
    ranked: DataFrame, ranking_key: Sequence[str] = ()
) -> LookupTable:
    """Build a ``book`` lookup table keyed by ``ranking_key`` and ``rank``, for use in :func:`get_top_unread`."""
    return LookupTable(
        ranked.withColumn("key", F.struct(*ranking_key, "rank")).drop(
            *ranking_key, "rank"
        )
    )


def get_top_unread(
    readers: DataFrame,
    rankings: LookupTable,
    read: DataFrame,
    k: int,
    ranking_key: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` books in each reader's ranking that are not in ``read``, with their ``pos``.

    For a reader who has read ``n_books`` books, only the first ``n_books + k`` ranks need to be looked up,
    regardless of the ranking's length. Ranks are generated in chunks to spread high-volume readers,
    such as crawlers, across tasks.
    """
    max_rank = F.col("n_books") + k
    chunk_start = F.col("_start")
    chunks = readers.withColumn(
        "_start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(RANKS_PER_STRETCH)))
    )
    ranks = F.sequence(
        chunk_start, F.least(chunk_start + RANKS_PER_STRETCH - 1, max_rank)
    )
    repartitioned = chunks.repartition(
        estimate_num_partitions(read), "reader", "_start"
    )
    reader_ranks = repartitioned.withColumn("rank", F.explode(ranks)).drop("_start")
    candidates = rankings.attach(reader_ranks, F.struct(*ranking_key, "rank")).dropna(
        subset="book"
    )
    unread = candidates.join(read, ["reader", "book"], "left_anti")
    return top_k(unread, ["reader"], ["rank"], k)


def recommend_popular_books(
    read: DataFrame, books: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return the top ``k`` unread ``books`` by ``n_readers`` for each reader in ``read``."""
    popularity_lookup = build_ranking_lookup(
        rank_rows(books, [], [F.desc("n_readers"), "book"])
    )
    readers = read.groupBy("reader").agg(F.count("*").alias("n_books"))
    return get_top_unread(readers, popularity_lookup, read, k).select(
        "reader", "pos", "book", "n_readers"
    )


def build_promotion_audiences(
    audiences: Audiences, chosen: DataFrame, k: int = AUDIENCE_SIZE
) -> DataFrame:
    """Return the top ``k`` non-readers of each ``book`` in ``chosen``, by the total similarity of their books to it."""
    neighbours = materialize(
        find_similar_books(audiences, chosen).toDF("neighbour", "book", "sim")
    )
    candidates = generate_neighbour_candidates(audiences.memberships, neighbours)
    return top_k(candidates, ["book"], [score_desc(), "reader"], k).select(
        "book", "pos", "reader", "score"
    )


def _expand_candidates(
    history: DataFrame, neighbours: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Emit a row per neighbour of each ``source`` book in ``history``, plus the history rows with a null ``sim``."""
    history = history.select(*scope, "reader", "book")
    # Repartition first: with a broadcast join, one task would generate and hold the candidates for a whole input split.
    candidates = history.repartition(
        estimate_num_partitions(history), *history.columns
    ).join(neighbours, [*scope, "book"])
    source = F.col("book").alias("source")
    book = F.col("neighbour").alias("book")
    return union_all(candidates.select(*scope, "reader", book, source, "sim"), history)


def _aggregate_candidates(candidates: DataFrame, scope: Sequence[str]) -> DataFrame:
    scored = candidates.groupBy(*scope, "reader", "book").agg(
        F.sum("sim").alias("score"),
        F.count("*").alias("n_sources"),
        F.min_by("source", F.struct(-F.col("sim"), "source")).alias("because_of"),
        F.bool_or(F.col("sim").isNull()).alias("is_owned"),
    )
    return scored.filter(~F.col("is_owned")).drop("is_owned")
