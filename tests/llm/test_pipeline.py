from collections import Counter

import pytest

import corpus_pipeline
from coread.llm.__main__ import main
from coread.llm.tables import DOCUMENT_COLUMNS
from coread.llm.tokens import encoder_for, read_tokenizer_json
from coread.storage.scratch import materialize
from tests.llm.made_up import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    prose,
    collect_records,
    with_clashing_columns,
)
from tests.made_up import frame

JUNK, ORIGINAL, NEAR_COPY, PRIVATE = range(200, 204)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    # Include synthetic junk, a near-duplicate and a fake email address.
    texts_by_id = {doc_id: prose(doc_id) for doc_id in range(100, 200)} | {
        JUNK: prose("junk").upper().replace(" ", "!! "),
        ORIGINAL: prose("copied", 3000),
        NEAR_COPY: prose("copied", 3000) + " Appended.",
        PRIVATE: prose("private") + " jo.doe@example.org " + prose("more"),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = make_edge_case_documents() + [
        (doc_id, text, "en", "s2", len(text)) for doc_id, text in texts_by_id.items()
    ]
    frame(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, 1, 0) for doc_id in range(100, 200)] + [
        (None, 1, 0),
        (0, None, None),
    ]
    frame(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_applies_its_transformation(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert tuple(docs_df.columns) == DOCUMENT_COLUMNS
        docs_df = materialize(
            stage(
                spark,
                with_clashing_columns(docs_df, "kept", "spans", "copies"),
                corpus_dir,
            )
        )
        outputs.append(collect_records(docs_df))
    filtered, deduplicated, masked, mixed, _ = (
        Counter(row["doc_id"] for row in rows) for rows in outputs
    )

    assert {row[0] for row in make_edge_case_documents()} - filtered.keys() == {
        31,
        32,
        33,
        37,
        38,
    } and JUNK not in filtered
    assert (
        filtered - deduplicated == {0: 2, 30: 1, NEAR_COPY: 1}
        and masked == deduplicated
    )
    changed_rows = [row for row in outputs[2] if row not in outputs[1]]
    assert [
        (row["doc_id"], "[EMAIL]" in row["text"], row["n_chars"] - len(row["text"]))
        for row in changed_rows
    ] == [(PRIVATE, True, 0)]
    assert (
        all(row in outputs[2] for row in outputs[3])
        and max(mixed[doc_id] for doc_id in mixed if doc_id != 1) == 3
    )
    encoder = encoder_for(read_tokenizer_json())
    assert sum(piece["length"] for piece in outputs[4]) == sum(
        len(encoder.encode(row["text"])) + 1 for row in outputs[3]
    )
    assert (
        Counter(piece["doc_id"] for piece in outputs[4] if not piece["start"]) == mixed
    )

    def count_by_content(pieces):
        return Counter(
            (piece["doc_id"], piece["start"], piece["ids_crc32"]) for piece in pieces
        )

    assert count_by_content(
        collect_records(corpus_pipeline.run(spark, corpus_dir))
    ) == count_by_content(outputs[4])


def test_each_stage_handles_empty_input(spark, corpus_dir, no_documents):
    assert all(
        stage(spark, no_documents, corpus_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_cli_runs_single_operator(spark, corpus_dir, tmp_path):
    main(["line_quality", corpus_dir, f"{tmp_path}/judged"])
    assert (
        spark.read.parquet(f"{tmp_path}/judged").count()
        == len(make_edge_case_documents()) + 104
    )
