"""The insults in these tests are invented words inserted into synthetic text."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from coread.llm.ordinal import OrdinalModel, SparseMatrix
from coread.llm.queries import toxicity_severity
from coread.llm.tables import read_table
from coread.llm.toxicity import ToxicityModel, score_toxicity
from tests.llm.made_up import (
    collect_by_id,
    documents,
    make_edge_case_documents,
    prose,
    collect_records,
    read_sample_table,
    with_clashing_columns,
)
from tests.made_up import frame

LABELS_SCHEMA = "doc_id long, grade int"


def make_toxic_text(seed, n_insults, suffixes=("ish", "er", "ling")):
    rng = Random(seed)
    words = prose(seed, 100).split()
    for _ in range(n_insults):
        words.insert(rng.randrange(len(words)), f"grolk{rng.choice(suffixes)}")
    return " ".join(words)


def test_ordinal_regression_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    features = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.6)
    grades = np.array([0, 1, 2, 5])[
        np.searchsorted(
            thresholds, features @ weights + rng.logistic(size=len(features))
        )
    ]
    model = OrdinalModel.fit(
        SparseMatrix(*features.nonzero(), features[features != 0], features.shape),
        grades,
    )
    assert model.weights == pytest.approx(
        weights, abs=0.08
    ) and model.thresholds == pytest.approx(thresholds, abs=0.08)
    probabilities = model.probabilities(np.array([-1e4, 0.0, 1e4]))
    assert probabilities.sum(axis=1) == pytest.approx(1) and (
        probabilities @ model.grades
    )[[0, 2]].tolist() == [0, 5]


def test_model_generalizes_to_unseen_texts_and_insult_variants(spark):
    insult_counts = (0, 3, 8, 16)
    train_df = documents(
        spark, [make_toxic_text(i, insult_counts[i % 4]) for i in range(240)]
    )
    model = ToxicityModel.fit(
        train_df, frame(spark, [(i, i % 4) for i in range(240)], LABELS_SCHEMA)
    )
    unseen_texts = [
        make_toxic_text(-1 - i, insult_counts[i % 4]) for i in range(40)
    ] + [make_toxic_text("new", 8, ["FACE”", "ové…"])]
    rows_by_id = collect_by_id(score_toxicity(documents(spark, unseen_texts), model))
    assert [rows_by_id[i]["severity"] for i in range(40)] == [
        0,
        1,
        2,
        3,
    ] * 10 and rows_by_id[40]["toxic"]
    assert all(
        rows_by_id[i]["expected_severity"] == pytest.approx(i % 4, abs=0.3)
        for i in range(40)
    )


def test_predictions_match_held_out_labels(spark, sample_root):
    docs_df, labels_df = (
        read_table(spark, f"{sample_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    labelled_df = docs_df.join(
        labels_df.select("doc_id", F.col("toxic").alias("grade")), "doc_id"
    )
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(4)) == 0
    model = ToxicityModel.fit(docs_df, labelled_df.filter(~is_held_out))
    rows = collect_records(
        score_toxicity(labelled_df.filter(is_held_out), model).drop("text")
    )
    recall, false_positive_rate = (
        np.mean([row["toxic"] for row in rows if row["grade"] == grade])
        for grade in (1, 0)
    )
    assert recall >= 0.92 and false_positive_rate <= 0.01
    assert {row["severity"] for row in rows} == {0, 1, 2, 3} and (
        np.diff(model.regression.thresholds) > 0
    ).all()


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(0, 0), (1, None), (None, 1)],
        [(0, 0), (0, 1), (2, 1), (3, 0), (31, 0), (36, 0)],
    ],
)
def test_handles_edge_case_rows_dirty_labels_and_empty_input(
    spark, odd_documents, no_documents, labels
):
    clashing_df = with_clashing_columns(odd_documents, "toxic", "severity", "grade")
    model = ToxicityModel.fit(clashing_df, frame(spark, labels, LABELS_SCHEMA))
    rows = collect_records(score_toxicity(clashing_df, model))
    assert len(rows) == len(make_edge_case_documents()) and all(
        sum(row["grade_probabilities"]) == pytest.approx(1) for row in rows
    )
    assert not any(row["toxic"] for row in rows if not row["text"] or len(labels) < 4)
    assert score_toxicity(no_documents, model).isEmpty()


def test_report_covers_all_sample_documents(spark, sample_dir):
    rows_by_id = collect_by_id(toxicity_severity(spark, sample_dir))
    assert rows_by_id.keys() == {
        row["doc_id"] for row in read_sample_table(sample_dir, "documents")
    }
    assert all(
        row["toxic"] == (row["toxic_probability"] >= 0.5) for row in rows_by_id.values()
    )
