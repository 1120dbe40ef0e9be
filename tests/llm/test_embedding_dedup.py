import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from coread.llm import embedding_dedup
from coread.llm.balls import NO_BALL, BallIndex
from coread.llm.embedding_dedup import measure_recall, find_near_duplicate_vectors
from coread.llm.multi_index import MultiIndex, normalize_rows
from coread.llm.queries import embedding_groups
from coread.operators.pairing import tiled_groups
from tests.comparison import as_rows
from tests.llm.made_up import (
    collect_records,
    read_sample_table,
    reference_connected_components,
    with_clashing_columns,
)
from tests.made_up import frame

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_vectors_with_duplicates():
    """Generate random vectors, neighbors on both sides of the threshold, exact duplicates and one large cluster."""
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(1500, 32)))
    base_ids = np.concatenate(
        [np.arange(1500), np.arange(700), np.arange(40), np.zeros(150, int)]
    )
    noise = np.repeat([0, 0.033, 0, 0.022], [1500, 700, 40, 150])[:, None]
    vectors = (
        base_vectors[base_ids] + noise * rng.normal(size=(len(base_ids), 32))
    ).astype(np.float32)
    return list(
        zip(
            rng.permutation(len(base_ids)).tolist(),
            vectors.tolist(),
            (base_ids % 2).tolist(),
        )
    )


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.98) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return sorted(
        (vec_id, n - 1, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, n in zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    )


def test_nearest_cells_are_ordered_by_distance():
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(200, 9)))
    index = MultiIndex.fit(vectors, 5, rng)
    centroids = np.array(
        [
            [*first, *second]
            for first in index.codebooks[0]
            for second in index.codebooks[1]
        ]
    )
    sorted_cells = np.argsort(
        np.linalg.norm(vectors[:, None] - centroids, axis=2), axis=1
    )
    for n_probes in (1, 3, 25, 40):
        assert np.array_equal(
            index.nearest_cells(vectors, n_probes), sorted_cells[:, :n_probes]
        )


def test_probing_all_cells_with_small_tiles_matches_brute_force(spark):
    rows = make_vectors_with_duplicates()
    result = find_near_duplicate_vectors(
        frame(spark, rows, EMBEDDINGS_SCHEMA), target_recall=1, tile_side=150
    )
    assert sorted(as_rows(result.select(*RESULT_COLUMNS))) == brute_force_dedup(rows)


@pytest.mark.parametrize(
    ("target", "least", "most"), [(0.995, 0.99, 1), (0.5, 0.5, 0.95)]
)
def test_recall_tracks_target_without_false_positives(spark, target, least, most):
    rows = make_vectors_with_duplicates()
    result = find_near_duplicate_vectors(
        frame(spark, rows, EMBEDDINGS_SCHEMA), target_recall=target, vectors_per_cell=8
    )
    actual = np.array(sorted(as_rows(result.select(*RESULT_COLUMNS))))
    expected = np.array(brute_force_dedup(rows))
    assert (actual[:, 1] <= expected[:, 1]).all() and (
        expected[actual[:, 2], 2] == expected[:, 2]
    ).all()
    assert least <= actual[expected[:, 1] == 1, 1].mean() <= most
    assert measure_recall(result, F.col("vec_id") % 5 == 0) == pytest.approx(
        actual[::5, 1].sum() / expected[::5, 1].sum()
    )


def test_all_pairs_within_ball_meet_similarity_threshold():
    angles = np.linspace(0, 1, 2000)
    arc = np.column_stack([np.cos(angles), np.sin(angles)])
    ball_ids = BallIndex.fit(arc, (angles * 4).astype(int), 0.98).holding(arc)
    assert len(set(ball_ids)) > 4 and NO_BALL in ball_ids
    assert (arc @ arc.T)[
        (ball_ids[:, None] == ball_ids) & (ball_ids != NO_BALL)
    ].min() >= 0.98


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(2)
    comparison_counts = []
    # A dense cluster with two labels, border points that match only part of it, random vectors and exact duplicates.
    noise = np.repeat([0.005, 0.035, 10], [1200, 40, 200])[:, None]
    vectors = (
        (normalize_rows(np.ones((1, 32))) + noise * rng.normal(size=(len(noise), 32)))
        .astype(np.float32)
        .tolist()
    )
    rows = [
        (vec_id, vector, int(vec_id % 10 == 0))
        for vec_id, vector in enumerate(vectors + vectors[:30])
    ]

    def spy_tiled_groups(probe_df, index_df, keys, tile_side):
        comparison_counts.append(
            probe_df.select(*keys).join(index_df.select(*keys), keys).count()
        )
        return tiled_groups(probe_df, index_df, keys, tile_side)

    monkeypatch.setattr(embedding_dedup, "tiled_groups", spy_tiled_groups)
    result = find_near_duplicate_vectors(
        frame(spark, rows, EMBEDDINGS_SCHEMA), target_recall=1
    )
    assert sorted(as_rows(result.select(*RESULT_COLUMNS))) == brute_force_dedup(rows)
    assert comparison_counts == [(1296**2 - 1080**2) + (144**2 - 120**2)]


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (None, [1.0, 0.0], 1),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [
        (30, [1e-40, 0.0], 1),
        (30, [1e-40, 0.0], 1),
        (31, [3e38, 1e37], 1),
        (32, [1.0, 0.0, 0.0], 1),
        (33, [2.0, 0.0, 0.1], 1),
    ]
    expected += [
        (30, 2, 30, True),
        (30, 2, 30, True),
        (31, 2, 30, False),
        (32, 1, 32, True),
        (33, 1, 32, False),
    ]
    actual = collect_records(
        find_near_duplicate_vectors(
            with_clashing_columns(
                frame(spark, rows, EMBEDDINGS_SCHEMA), "n_links", "kept", "space"
            )
        )
    )
    assert sorted(
        (tuple(row[name] for name in RESULT_COLUMNS) for row in actual), key=repr
    ) == sorted(expected, key=repr)
    assert find_near_duplicate_vectors(frame(spark, [], EMBEDDINGS_SCHEMA)).isEmpty()


def test_sample_data_matches_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_sample_table(sample_dir, "embeddings")]
    assert sorted(as_rows(embedding_groups(spark, sample_dir))) == brute_force_dedup(
        rows
    )
