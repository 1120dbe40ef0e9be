"""Exact k-nearest neighbours for each book, without generating all pairs of a hub's books."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.defaults import N_NEIGHBOURS
from coread.operators.ranking import top_k
from coread.operators.reshaping import symmetrize_pairs, union_all
from coread.similarity.audiences import Audiences
from coread.similarity.hubs import HUB_BOOKS, SLICE_HUBS, HubEncodedAudiences
from coread.similarity.pairs import PAIR_COLUMNS, aggregate_shared_readers, with_jaccard


def find_nearest_neighbours(
    audiences: Audiences, k: int = N_NEIGHBOURS, hub_books: int = HUB_BOOKS
) -> DataFrame:
    """Return up to ``k`` neighbours per ``book``, with ``pos``, ``neighbour``, ``n_shared`` and a positive ``sim``."""
    hub_encoded = HubEncodedAudiences.of(audiences, SLICE_HUBS, hub_books)
    candidates = (
        select_top_k_candidates(hub_encoded, k)
        if hub_encoded
        else symmetrize_pairs(aggregate_shared_readers(audiences))
    )
    return rank_neighbours(candidates, k, audiences.scope)


def select_top_k_candidates(hub_encoded: HubEncodedAudiences, k: int) -> DataFrame:
    """Return up to ``2 * k`` directed pairs per ``book1``, including its top ``k`` with exact counts."""
    scope = hub_encoded.scope
    sources = symmetrize_pairs(hub_encoded.counted_pairs()), hub_encoded.hub_offers(k)
    top_pairs = union_all(
        *(select_top_k_pairs(pairs, k, scope) for pairs in sources)
    ).repartition(*scope, "book1")
    # If a pair appears in both sources, the higher count is the exact one, as it includes unencoded readers.
    return top_pairs.groupBy(*scope, *PAIR_COLUMNS, "n_folded").agg(
        F.max("n_shared").alias("n_shared")
    )


def rank_neighbours(
    candidates: DataFrame, k: int, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Rank directed pairs with counts and return them in the schema of :func:`find_nearest_neighbours`."""
    return select_top_k_pairs(candidates, k, scope).select(
        *scope,
        F.col("book1").alias("book"),
        "pos",
        F.col("book2").alias("neighbour"),
        "n_shared",
        "sim",
    )


def select_top_k_pairs(
    candidates: DataFrame, k: int, scope: tuple[str, ...] = ()
) -> DataFrame:
    """Return the top ``k`` directed pairs per ``book1`` by ``sim``, breaking ties by ascending ``book2``."""
    return top_k(
        with_jaccard(candidates), [*scope, "book1"], [F.desc("sim"), "book2"], k
    )
