import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from coread.llm.queries import simhash_groups
from coread.llm.simhash import drop_near_duplicates, group_near_duplicates
from coread.llm.vantage import find_close_pairs, build_vp_trees, find_spanning_edges
from tests.comparison import as_rows
from tests.llm.made_up import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    collect_records,
    read_sample_table,
    reference_connected_components,
    split_words,
    with_clashing_columns,
)
from tests.made_up import frame


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def make_clustered_fingerprints():
    """Return random fingerprints with near neighbours, a dense cluster, and a cluster with half of its bits fixed."""
    rng = np.random.default_rng(1)

    def make_flip_masks(n, n_bits, bit_positions):
        return np.bitwise_or.reduce(
            np.int64(1) << rng.choice(bit_positions, (n, n_bits)), axis=1
        )

    base = rng.integers(-(2**63), 2**63, 1500)
    neighbours = [base[:400] ^ make_flip_masks(400, n_bits, 64) for n_bits in (1, 3, 4)]
    clusters = base[0] ^ make_flip_masks(900, 4, 20), base[1] ^ make_flip_masks(
        900, 6, np.arange(0, 64, 2)
    )
    return np.unique(np.concatenate([base, *neighbours, *clusters]))


@pytest.mark.parametrize("max_distance", [1, 3, 6])
def test_vp_trees_find_exactly_the_pairs_within_max_distance(spark, max_distance):
    fingerprints = make_clustered_fingerprints()
    is_close = np.triu(
        np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
        <= max_distance,
        1,
    )
    expected = sorted(map(tuple, fingerprints[np.argwhere(is_close)].tolist()))
    fingerprints_df = frame(spark, zip(fingerprints.tolist()), "fingerprint long")
    assert sorted(as_rows(find_close_pairs(fingerprints_df, max_distance))) == expected
    edges = as_rows(find_spanning_edges(fingerprints_df, max_distance, max_sample=50))
    assert reference_connected_components(
        fingerprints.tolist(), edges
    ) == reference_connected_components(fingerprints.tolist(), expected)


def test_vp_trees_prune_most_comparisons():
    fingerprints = np.random.default_rng(2).integers(-(2**63), 2**63, 50_000)
    leaf_sizes = np.array(
        [
            len(leaf)
            for _, leaf in build_vp_trees(fingerprints, 3, leaf_size=256).route(
                fingerprints
            )
        ]
    )
    assert (
        leaf_sizes.max() <= 256
        and np.sum(leaf_sizes**2) < 0.03 * len(fingerprints) ** 2
    )


def test_groups_match_brute_force_on_sample_data(spark, sample_root):
    sample_dir = f"{sample_root}/sf0.1"
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_sample_table(sample_dir, "documents")
    }
    ids = np.array(list(fingerprints))
    values = np.array(list(fingerprints.values()), np.uint64)
    edges = [
        (src, dst)
        for src, value in zip(fingerprints, values)
        for dst in ids[np.bitwise_count(values ^ value) <= 3]
    ]
    assert any(fingerprints[src] != fingerprints[dst] for src, dst in edges)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id, doc_id == component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, edges
        ).items()
    ]
    assert sorted(as_rows(simhash_groups(spark, sample_dir))) == sorted(expected)


def test_normalizes_only_ascii_case_and_ascii_whitespace(spark):
    texts = ["One two", "one\x0b\tTWO\r\n", "one\xa0two", "É a b", "é a b", "a b c d"]
    rows_by_id = collect_by_id(group_near_duplicates(documents(spark, texts)))
    assert [rows_by_id[doc_id]["component_id"] for doc_id in range(6)] == [
        0,
        0,
        2,
        3,
        4,
        5,
    ]
    assert all(
        row["fingerprint"] % 2**64 == reference_fingerprint(row["text"])
        for row in rows_by_id.values()
    )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    clashing_df = with_clashing_columns(odd_documents, "fingerprint", "kept")
    rows = collect_records(group_near_duplicates(clashing_df))
    assert len(rows) == len(make_edge_case_documents())
    assert all(
        row["fingerprint"] % 2**64 == reference_fingerprint(row["text"]) for row in rows
    )
    assert {
        (row["doc_id"], row["component_id"]) for row in rows if not row["kept"]
    } == {(30, 2), (32, 31), (33, 31), (None, 31)}
    deduplicated_rows = collect_records(drop_near_duplicates(clashing_df))
    assert sorted(
        reference_fingerprint(row["text"]) for row in deduplicated_rows
    ) == sorted({row["fingerprint"] % 2**64 for row in rows})
    assert (
        list(deduplicated_rows[0]) == clashing_df.columns
        and deduplicated_rows[0]["KEPT"] == "mine"
    )
    assert group_near_duplicates(no_documents).isEmpty()


def test_deduplication_shuffles_texts_once(spark_at_scale, sample_dir, capsys):
    drop_near_duplicates(
        spark_at_scale.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    assert (
        capsys.readouterr().out.count("Exchange") == 2
    ), "one for the texts and one for the keys that survive"
