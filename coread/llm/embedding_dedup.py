"""Near-duplicate detection for embeddings using an inverted multi-index.

Each distinct vector is assigned to one index cell and probes its nearest cells. It is compared exactly
with the postings of those cells, in tiles of bounded size. A tile emits a link count and one connecting
edge per vector, never the full set of pairs.

A large cluster of near duplicates would still take quadratic time. If it fits in a ball where every pair
is linked, its internal links are counted directly and its members are compared only with vectors outside the ball.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coread.graph.components import connected_components, local_connected_components
from coread.llm.balls import NO_BALL, BallIndex
from coread.llm.batches import matrix_to_list_array
from coread.llm.multi_index import MultiIndex, normalize_rows
from coread.llm.results import join_results
from coread.llm.sampling import bounded_sample
from coread.operators.lookup import lookup
from coread.operators.pairing import TILE_SIZE, tiled_groups
from coread.operators.reshaping import with_struct_fields
from coread.storage.scratch import materialize

logger = logging.getLogger(__name__)

MIN_COSINE = 0.98
TARGET_RECALL = 0.995
MAX_SAMPLE_VALUES = 8_000_000
SAMPLES_PER_CENTROID = 256
# A typical cell of this size fits in one tile together with the vectors that probe it.
VECTORS_PER_CELL = 64

_LINKS_SCHEMA = pa.schema(
    {"node": pa.int64(), "n_links": pa.int64(), "connected": pa.int64()}
)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    target_recall: float = TARGET_RECALL,
    max_sample_values: int = MAX_SAMPLE_VALUES,
    vectors_per_cell: int = VECTORS_PER_CELL,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Link rows that share a ``label`` and whose ``embedding`` cosine similarity is at least ``min_cosine``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the smallest ``vec_id`` in the
    connected component; and ``kept``, true if that is the row's own id. Similarities are computed in double
    precision, and no pair below the threshold is ever linked.

    A row has no links and is kept if its id or label is null, or if its vector is null, empty, zero, or
    contains a null or non-finite value. Vectors of different dimensions are never linked. Identical vectors,
    including duplicate rows, always are. Empty input produces empty output.

    :param target_recall: the target recall for pairs at exactly ``min_cosine``. Recall is higher for more
        similar pairs, and a value of 1 probes every cell.
    :param max_sample_values: the maximum number of vector components sampled to fit the codebooks.
    """
    vectors = _deduplicate_vectors(embeddings)
    indexed = materialize(
        _assign_cells(
            vectors, min_cosine, target_recall, max_sample_values, vectors_per_cell
        )
    )

    def verify_candidates(probes: pa.Table, postings: pa.Table) -> pa.Table:
        return _find_links_in_tile(probes, postings, min_cosine)

    tiles = tiled_groups(
        *_build_probes_and_postings(indexed), ["space", "cell", "ball"], tile_side
    )
    tile_links = tiles.applyInArrow(
        verify_candidates, "node long, n_links long, connected long"
    )
    links = materialize(tile_links.unionByName(_find_links_in_balls(indexed)))
    components = connected_components(
        vectors, links.select("node", "connected").toDF("node1", "node2")
    )
    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    clustered = materialize(
        vectors.drop("space", "embedding")
        .join(components, "node")
        .join(link_counts, "node", "left")
    )
    component_ids = clustered.groupBy(F.col("label").alias("key")).agg(
        F.min("first_id").alias("component_id")
    )
    n_links = F.coalesce("n_links", F.lit(0))
    results = lookup(clustered, F.col("label"), component_ids).select(
        "key", (n_links + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component_id = F.coalesce("component_id", "vec_id")
    return join_results(embeddings, _vector_key(), results).withColumns(
        {
            "n_links": n_links,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("vec_id")),
        }
    )


def measure_recall(
    linked: DataFrame, is_query: Column, min_cosine: float = MIN_COSINE
) -> float:
    """Return the link recall of :func:`find_near_duplicate_vectors` for the rows selected by ``is_query``.

    The ground truth comes from a tiled brute-force comparison with all other rows that have the same label.
    """
    linked = materialize(
        linked.filter(_is_valid_vector()).select(
            "label", "embedding", "n_links", is_query.alias("asks")
        )
    )
    all_vectors = linked.select(_blocking_key().alias("space"), "embedding", "asks")

    def count_matches(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.table(
            {
                "n": [
                    (
                        int(
                            np.count_nonzero(
                                _cosine_similarities(queries, candidates) >= min_cosine
                            )
                        )
                        if len(queries)
                        else 0
                    )
                ]
            }
        )

    match_counts = tiled_groups(
        all_vectors.filter("asks"), all_vectors, ["space"], TILE_SIZE
    ).applyInArrow(count_matches, "n long")
    n_queries, n_found = (
        linked.filter("asks").agg(F.count("*"), F.sum("n_links")).first()
    )
    n_true = (match_counts.agg(F.sum("n")).first()[0] or 0) - n_queries
    return n_found / n_true if n_true > 0 else 1.0


def _is_valid_vector() -> Column:
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


def _blocking_key() -> Column:
    """Return the blocking key: vectors are compared only if their label and dimension match."""
    return F.struct(F.col("label").alias("label"), F.size("embedding").alias("width"))


def _vector_key() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the vector is invalid."""
    hashes = F.struct(
        F.xxhash64("label", "embedding").alias("low"),
        F.xxhash64("embedding", "label").alias("high"),
    )
    return F.when(_is_valid_vector(), hashes)


def _deduplicate_vectors(embeddings: DataFrame) -> DataFrame:
    """Return each distinct valid vector with a ``node`` id, row count (``copies``) and smallest id (``first_id``)."""
    valid = embeddings.filter(_is_valid_vector())
    keyed = valid.select(
        _vector_key().alias("key"),
        _blocking_key().alias("space"),
        "embedding",
        "vec_id",
    )
    distinct = keyed.groupBy("key", "space", "embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    return materialize(distinct.withColumn("node", F.monotonically_increasing_id()))


def _assign_cells(
    vectors: DataFrame,
    min_cosine: float,
    recall: float,
    max_sample_values: int,
    vectors_per_cell: int,
) -> DataFrame:
    """Fit an index sized for the largest label, then add each vector's ``cells`` to probe and its ``ball``."""
    largest_block = (
        vectors.groupBy("space")
        .count()
        .orderBy(F.desc("count"), "space")
        .select("space.width", "count")
        .first()
    )
    dim, n_vectors = largest_block or (0, 0)
    if dim < 2:
        return vectors.withColumns(
            {
                "cells": F.array(F.lit(0).cast("long")),
                "ball": F.lit(NO_BALL).cast("long"),
            }
        )
    rng = np.random.default_rng(0)
    n_centroids = math.ceil(math.sqrt(n_vectors / vectors_per_cell))
    sample_size = max(
        min(n_centroids * SAMPLES_PER_CENTROID, max_sample_values // dim), 1
    )
    sample = bounded_sample(
        vectors.filter(F.col("space.width") == dim), F.col("key"), sample_size
    )
    sample = normalize_rows(
        _to_scaled_matrix(sample.select("embedding").toArrow()["embedding"], dim)
    )
    index = MultiIndex.fit(sample, n_centroids, rng)
    n_probes = index.probes_for(sample, min_cosine, recall, rng)
    logger.info("each vector visits %d of %d cells", n_probes, index.n_cells)
    balls = BallIndex.fit(sample, index.nearest_cells(sample, 1)[:, 0], min_cosine)
    broadcast_index, broadcast_balls = map(
        vectors.sparkSession.sparkContext.broadcast, (index, balls)
    )

    @F.arrow_udf("cells array<long>, ball long")
    def find_cells_and_ball(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            unit_vectors = normalize_rows(_to_scaled_matrix(batch, dim))
            has_index_dim = pc.list_value_length(batch).to_numpy() == dim
            cells = matrix_to_list_array(
                broadcast_index.value.nearest_cells(unit_vectors, n_probes)
            )
            ball_ids = np.where(
                has_index_dim, broadcast_balls.value.holding(unit_vectors), NO_BALL
            )
            yield pa.StructArray.from_arrays([cells, ball_ids], ["cells", "ball"])

    return with_struct_fields(vectors, find_cells_and_ball("embedding"))


def _build_probes_and_postings(indexed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the probes and postings per ``cell``. Postings are grouped by ``ball``; no vector probes its own ball."""
    common_cols = ("space", "node", "copies", "embedding")
    assigned_cell = F.col("cells")[0]
    cell_key = F.struct("space", "cell")
    postings = indexed.select(
        *common_cols, "ball", "cells", assigned_cell.alias("cell")
    )
    probes = indexed.select(
        *common_cols,
        "ball",
        assigned_cell.alias("home"),
        F.explode("cells").alias("cell"),
    )
    by_cell = postings.filter(F.col("ball") != NO_BALL).groupBy(cell_key.alias("key"))
    probes = lookup(probes, cell_key, by_cell.agg(F.collect_set("ball").alias("balls")))
    other_balls = F.array_remove(F.coalesce("balls", F.array()), F.col("ball"))
    return (
        probes.select(
            *common_cols,
            "home",
            "cell",
            F.explode(F.array_append(other_balls, NO_BALL)).alias("ball"),
        ),
        postings,
    )


def _find_links_in_balls(indexed: DataFrame) -> DataFrame:
    """Count the links among same-label members of each ball, in the output format of :func:`_find_links_in_tile`."""
    members = indexed.filter(F.col("ball") != NO_BALL).select(
        F.struct("space", "ball").alias("key"), "node", "copies"
    )
    totals = members.groupBy("key").agg(
        F.sum("copies").alias("n_members"), F.min("node").alias("connected")
    )
    n_links = F.col("n_members") - F.col("copies")
    return lookup(members, F.col("key"), totals).select(
        "node", n_links.alias("n_links"), "connected"
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two so that squaring cannot overflow.

    Vectors of another dimension are wrapped or zero-padded to ``dim`` so they can still be assigned to cells.
    """
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    lengths = pc.list_value_length(vectors).to_numpy()
    if not (lengths == dim).all():
        row_indices = np.repeat(np.arange(len(lengths)), lengths)
        col_indices = (
            np.arange(len(values)) - (np.cumsum(lengths) - lengths)[row_indices]
        )
        values = np.bincount(
            row_indices * dim + col_indices % dim, values, len(lengths) * dim
        )
    matrix = values.reshape(-1, dim)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _cosine_similarities(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    left, right = (
        _to_scaled_matrix(table["embedding"], len(queries["embedding"][0]))
        for table in (queries, candidates)
    )
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _find_links_in_tile(
    probes: pa.Table, postings: pa.Table, min_cosine: float
) -> pa.Table:
    """Return each linked ``node`` with the ``n_links`` contributed by this tile and a node it is ``connected`` to."""
    if not len(probes) or not len(postings):
        return _LINKS_SCHEMA.empty_table()
    nodes, copies = (
        np.concatenate([probes[col_name], postings[col_name]])
        for col_name in ("node", "copies")
    )
    # Vectors that probe each other's cells are compared twice. Count the pair only when the probe has the lower node id.
    assigned_cells, cell_indices = np.unique(
        probes["home"].to_numpy(), return_inverse=True
    )
    probed_cells = (
        pc.list_flatten(postings["cells"]).to_numpy().reshape(len(postings), -1)
    )
    is_mutual = (probed_cells == assigned_cells[:, None, None]).any(axis=2)[
        cell_indices
    ]
    should_count = ~is_mutual | (nodes[: len(probes), None] < nodes[len(probes) :])
    src, dst = np.nonzero(
        (_cosine_similarities(probes, postings) >= min_cosine) & should_count
    )
    dst = dst + len(probes)
    n_links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    connected = nodes[local_connected_components(len(nodes), src, dst)]
    return pa.table(
        [nodes, n_links.astype(np.int64), connected], schema=_LINKS_SCHEMA
    ).filter(n_links > 0)
