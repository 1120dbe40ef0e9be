"""Exact top-k retrieval of each reader's unread books from stored factors.

A score is bounded by the product of the two vector norms. Books are therefore sorted into blocks by descending
norm and scanned in passes that double the number of blocks covered. A reader is pruned from later passes
once their ``k``-th best score exceeds the upper bound for all remaining books (see Teflioudi, Gemulla
and Mykytiuk 2015). Scoring runs in tiles of bounded size, and factors are never collected to the driver.
A tile covers a whole span of blocks, so a reader's factors are shuffled once per span instead of once per block.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from coread.defaults import LIST_LENGTH
from coread.functions.vectors import dot
from coread.operators.ranking import rank_rows, top_k
from coread.similarity.audiences import Audiences
from coread.storage.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_count,
)

BLOCK_SIZE = 2048
BLOCKS_PER_SPAN = 32
READERS_PER_TILE = 32_768
SCORES_PER_BATCH = 2**21
# Prevents rounding error from pushing the upper bound below an actual score.
BOUND_MARGIN = 1 + 1e-9

_SCORES_SCHEMA = pa.schema(
    {"reader": pa.string(), "book": pa.string(), "score": pa.float64()}
)


def recommend_from_factors(
    factors: DataFrame,
    audiences: Audiences,
    k: int = LIST_LENGTH,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` unread books with the highest ``score`` per reader, breaking ties by the smaller book key."""
    with_norms = factors.withColumn(
        "length", F.sqrt(dot(F.col("factors"), F.col("factors")))
    )
    readers, books = (
        with_norms.where(F.col("kind") == kind).select(
            F.col("id").alias(kind), "factors", "length"
        )
        for kind in ("reader", "book")
    )
    ranked = rank_rows(books, [], [F.desc("length"), "book"])
    blocks = ranked.withColumn("block", F.floor((F.col("rank") - 1) / block_size))
    books, n_books = materialize_with_count(
        blocks.withColumn("span", _span_start(F.col("block")))
    )
    read = audiences.memberships.join(books.select("book", "span"), "book")
    read = materialize(
        read.groupBy("reader", "span").agg(F.collect_list("book").alias("read"))
    )

    def score_tile(tile_readers: pa.Table, tile_books: pa.Table) -> pa.Table:
        if not len(tile_readers) or not len(tile_books):
            return _SCORES_SCHEMA.empty_table()
        return _top_k_unread(tile_readers, tile_books.sort_by("book"), k)

    top_books = factors.sparkSession.createDataFrame(
        [], "reader string, book string, score double, pos int"
    )
    top_books_checkpoint = IterationCheckpoint()
    readers_checkpoint = IterationCheckpoint()
    n_blocks = math.ceil(n_books / block_size)
    first_block = 0
    while first_block < n_blocks:
        last_block = min(2 * first_block, n_blocks - 1)
        candidates = books.where(F.col("block").between(first_block, last_block))
        upper_bound = (
            F.col("length") * candidates.agg(F.max("length")).first()[0] * BOUND_MARGIN
        )
        kth_scores = top_books.where(F.col("pos") == k).select("reader", "score")
        pending_readers = readers.join(kth_scores, "reader", "left").where(
            F.col("score").isNull() | (F.col("score") <= upper_bound)
        )
        pending_readers, metrics = readers_checkpoint.advance(
            pending_readers.select("reader", "factors"), n=F.count("*")
        )
        if not metrics["n"]:
            break
        spans = list(range(first_block, last_block + 1, BLOCKS_PER_SPAN))
        tiles = _tiles(pending_readers, metrics["n"], read, candidates, spans)
        scored = tiles.applyInArrow(
            score_tile, top_books.drop("pos").schema
        ).unionByName(top_books.drop("pos"))
        top_books, _ = top_books_checkpoint.advance(
            top_k(scored, ["reader"], [F.desc("score"), "book"], k)
        )
        first_block = last_block + 1
    return top_books.select("reader", "pos", "book", "score")


def _span_start(block: Column) -> Column:
    """Return the first block of the enclosing span. Passes start at blocks ``2 ** n - 1``; spans never cross passes."""
    pass_start = F.pow(2, F.length(F.bin(block + 1)) - 1).cast("long") - 1
    return (block - (block - pass_start) % BLOCKS_PER_SPAN).cast("int")


def _tiles(
    readers: DataFrame,
    n_readers: int,
    read: DataFrame,
    books: DataFrame,
    spans: list[int],
) -> PandasCogroupedOps:
    """Cogroup each reader group with each span of books, attaching the books each reader has ``read`` in that span."""
    n_groups = max(
        math.ceil(n_readers / READERS_PER_TILE),
        readers.sparkSession.sparkContext.defaultParallelism,
    )
    tiled_readers = readers.withColumn("span", F.explode(F.lit(spans)))
    tiled_readers = tiled_readers.join(
        read.where(F.col("span").isin(spans)), ["reader", "span"], "left"
    )
    tiled_readers = tiled_readers.withColumn(
        "group", F.pmod(F.hash("reader"), F.lit(n_groups))
    )
    group_id = F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group")
    tiled_books = books.select("book", "factors", "span", group_id)
    tile_keys = ["span", "group"]
    left, right = (
        df.repartition(n_groups * len(spans), *tile_keys).groupBy(*tile_keys)
        for df in (tiled_readers, tiled_books)
    )
    return left.cogroup(right)


def _top_k_unread(readers: pa.Table, books: pa.Table, k: int) -> pa.Table:
    reader_factors, book_factors = (
        pc.list_flatten(table["factors"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
        for table in (readers, books)
    )
    book_indices = pc.index_in(
        pc.list_flatten(readers["read"]), books["book"]
    ).to_numpy()
    reader_indices = pc.list_parent_indices(readers["read"]).to_numpy()
    top_indices = np.empty((len(readers), k), int)
    top_scores = np.empty((len(readers), k))
    batch_size = max(SCORES_PER_BATCH // len(books), 1)
    for start in range(0, len(readers), batch_size):
        batch_slice = slice(start, start + batch_size)
        history_slice = slice(
            *np.searchsorted(reader_indices, [start, start + batch_size])
        )
        scores = reader_factors[batch_slice] @ book_factors.T
        scores[reader_indices[history_slice] - start, book_indices[history_slice]] = (
            -np.inf
        )
        row_indices = np.arange(len(scores))
        for pos in range(k):
            best_indices = scores.argmax(axis=1)
            top_indices[batch_slice, pos], top_scores[batch_slice, pos] = (
                best_indices,
                scores[row_indices, best_indices],
            )
            scores[row_indices, best_indices] = -np.inf
    is_valid = np.isfinite(top_scores)
    columns = [
        readers["reader"].take(is_valid.nonzero()[0]),
        books["book"].take(top_indices[is_valid]),
        top_scores[is_valid],
    ]
    return pa.table(columns, schema=_SCORES_SCHEMA)
