import os
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from coread.llm.packing import Piece, pack_best_fit, pack_documents, explode_pieces
from coread.llm.queries import packed_pieces
from coread.llm.tokens import TextEncoder, read_tokenizer_json
from tests.llm.made_up import (
    documents,
    make_edge_case_documents,
    prose,
    collect_records,
    read_sample_table,
    with_clashing_columns,
)


def reference_token_ids(texts, tokenizer_json=None):
    tokenizer = Tokenizer.from_str(tokenizer_json or read_tokenizer_json())
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_contiguous(pieces, capacity):
    """Assert that each sequence's pieces are contiguous and fit within ``capacity``; return the sequence lengths."""
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece["sequence_id"]].append(
            (piece["offset"], piece["length"])
        )
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1]
            and min(lengths) > 0
            and sum(lengths) <= capacity
        )
    return [sum(length for _, length in spans) for spans in spans_by_sequence.values()]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name):
    tokenizer_json = read_tokenizer_json(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )
    rng = Random(1)
    fragments = [
        *" \n\t\r\x0b\x1c\x85\xa0　\0.'s1٣é́中📖",
        "  ",
        "the",
        "'ll",
        "ing",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [
        "".join(chr(rng.randrange(0xD800)) for _ in range(50)) for _ in range(300)
    ]
    texts += ["".join(texts) * 3, " " * 1_100_000 + "a"]
    encoder = TextEncoder(tokenizer_json)
    assert [encoder.encode(text).tolist() for text in texts] == reference_token_ids(
        texts, tokenizer_json
    )


def test_best_fit_picks_tightest_window_and_evicts_fullest():
    pieces = [
        Piece(0, 0, length, np.zeros(length)) for length in (6, 7, 2, 10, 5, 4, 8)
    ]
    windows = [
        ([len(piece.ids) for piece in window.pieces], window.is_leftover)
        for window in pack_best_fit(pieces, 10, 2)
    ]
    assert windows == [
        ([10], False),
        ([7, 2], False),
        ([6, 4], False),
        ([8], True),
        ([5], True),
    ]


def test_merges_leftover_windows_across_partitions(spark):
    sequences = collect_records(
        pack_documents(documents(spark, ["one two three"] * 8).repartition(4), pad_id=7)
    )
    assert [
        (row["n_tokens"], len(row["ids"]) // 4, len(row["pieces"])) for row in sequences
    ] == [(32, 32, 8)]
    (padded,) = collect_records(
        pack_documents(
            documents(spark, [prose(1, 0), None, ""]),
            sequence_length=6,
            end_id=9,
            pad_id=7,
        )
    )
    assert np.frombuffer(padded["ids"], "<u4").tolist() == [9, 9, 9, 7, 7, 7]


def test_round_trips_edge_case_rows_and_handles_empty_input(
    odd_documents, no_documents
):
    clashing_df = with_clashing_columns(odd_documents, "ids", "pieces", "sequence_id")
    pieces = collect_records(
        explode_pieces(pack_documents(clashing_df, sequence_length=100, open_windows=3))
    )
    assert_contiguous(pieces, 100)
    expected = Counter(
        (
            row[0],
            start,
            len(ids) + 1,
            np.array([*ids[start : start + 100], 0][:100], "<u4").tobytes(),
        )
        for row, ids in zip(
            make_edge_case_documents(),
            reference_token_ids(row[1] for row in make_edge_case_documents()),
        )
        for start in range(0, len(ids) + 1, 100)
    )
    assert (
        Counter(
            (piece["doc_id"], piece["start"], piece["doc_tokens"], piece["ids"])
            for piece in pieces
        )
        == expected
    )
    assert pack_documents(no_documents).isEmpty()


def test_packs_sample_data_losslessly_with_little_padding(spark, sample_dir):
    pieces = collect_records(packed_pieces(spark, sample_dir))
    rows = read_sample_table(sample_dir, "documents")
    ids_by_doc = {
        row["doc_id"]: np.array([*ids, 0], "<u4")
        for row, ids in zip(rows, reference_token_ids(row["text"] for row in rows))
    }
    packed_token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids = ids_by_doc[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (
            packed_token_counts[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == crc32(ids[piece["start"] :][: piece["length"]])
        packed_token_counts[piece["doc_id"]] += piece["length"]
    assert packed_token_counts == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert np.mean(assert_contiguous(pieces, 1024)) >= 0.98 * 1024
