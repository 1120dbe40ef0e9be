"""All hosts and languages in these tests are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coread.llm.language import (
    LanguageModel,
    identify_languages,
    extract_language_evidence,
)
from coread.llm.queries import text_languages
from coread.llm.tables import read_table
from tests.comparison import assert_rows
from tests.llm.made_up import (
    SYLLABLES,
    collect_by_id,
    make_edge_case_documents,
    prose,
    collect_records,
    read_sample_table,
    with_clashing_columns,
)
from tests.made_up import frame

EVIDENCE_SCHEMA = "name string, text string, declared string, host string"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(seed, 200, lang), lang.upper())
        for seed in range(10)
        for lang in SYLLABLES
    ]
    return LanguageModel.fit(
        frame(
            spark,
            [*rows, ("unlabelled", None), (None, "en")],
            "text string, lang string",
        )
    )


def test_falls_back_to_weaker_evidence_when_stronger_is_missing(spark, model):
    background = [("", prose(i, 40, "en"), "en", f"site{i}.com") for i in range(30)]
    background += [
        ("", prose(i, 40, "fr"), "fr", f"blog{i % 6}.forum.co.uk") for i in range(12)
    ]
    background += [
        ("", prose(i, 40, "de"), "de", "deutsch.forum.co.uk") for i in range(9)
    ]
    cases = {
        "text": (prose(1, 40, "de"), "fr", "site1.com", "de"),
        "declaration": ("2019", "FR-ca", None, "fr"),
        "host": ("", None, "deutsch.forum.co.uk", "de"),
        "domain": ("", None, "new.forum.co.uk", "fr"),
        "suffix": (None, "unknown", "new.de", "de"),
        "corpus": (None, None, None, "en"),
    }
    evidence = frame(
        spark,
        background + [(name, *case[:3]) for name, case in cases.items()],
        EVIDENCE_SCHEMA,
    )
    rows = collect_by_id(identify_languages(evidence, model), "name")
    assert {name: rows[name]["language"] for name in cases} == {
        name: case[3] for name, case in cases.items()
    }
    assert [name for name in cases if rows[name]["text_language"]] == ["text"]


def test_posterior_matches_manual_calculation(spark, model):
    rows = [
        ("short", "er", "en", "a.site.de"),
        ("same host", "schung", "en", "a.site.de"),
        ("sibling", "eau", None, "b.site.de"),
    ]
    rows.append(("other domain", "thing", "fr", "other.de"))
    text_probs = np.exp(model.log_likelihoods(pa.array([row[1] for row in rows])))
    target, same_host, same_domain, other_domain = text_probs = (
        text_probs / text_probs.sum(axis=1, keepdims=True)
    )
    prior = 0.3 * (1 + text_probs.sum(axis=0)) / 7 + [0.7, 0, 0]
    for peer_probs in (other_domain, same_domain, same_host):
        prior = (peer_probs + 3 * prior) / 4
    declared_en_likelihood = (target + same_host + 3 * np.array([0.1, 0.8, 0.1])) / (
        target + same_host + other_domain + 3
    )
    posterior = target * declared_en_likelihood * prior
    actual = collect_by_id(
        identify_languages(frame(spark, rows, EVIDENCE_SCHEMA), model), "name"
    )["short"]
    assert dict(actual["probabilities"]) == pytest.approx(
        dict(zip(("de", "en", "fr"), posterior / posterior.sum()))
    )


def test_extracts_text_declared_language_and_host_from_pages(spark):
    pages = [
        ("https://Www.Site.de/x", "<html LANG='de-AT'><nav>Menu</nav><p>Text"),
        (
            None,
            '<meta http-equiv="Content-Language" content="fr"><meta name="x" lang="en" content="y">',
        ),
        ("", None),
    ]
    evidence = extract_language_evidence(
        frame(spark, pages, "url string, html string")
    ).drop("url")
    assert_rows(
        evidence, [("Text", "de-AT", "www.site.de"), ("", "fr", None), ("", None, None)]
    )


def test_handles_edge_cases_empty_model_and_empty_input(
    model, odd_documents, no_documents
):
    def add_evidence_columns(df):
        return df.withColumns({"declared": F.col("lang"), "host": F.col("source")})

    clashing_df = with_clashing_columns(
        add_evidence_columns(odd_documents),
        "language",
        "probabilities",
        "counts",
        "prior",
    )
    rows = collect_records(identify_languages(clashing_df, model))
    assert len(rows) == len(make_edge_case_documents()) and all(
        0 < row["confidence"] <= 1 for row in rows
    )
    assert {row["language"] for row in rows if row["doc_id"] not in (37, 38)} == {"en"}
    assert {
        row["language"]
        for row in collect_records(
            identify_languages(clashing_df, LanguageModel.fit(no_documents))
        )
    } == {None}
    assert identify_languages(add_evidence_columns(no_documents), model).isEmpty()
    with pytest.raises(ValueError, match="languages"):
        LanguageModel.fit(odd_documents, max_languages=0)


def test_identifies_language_of_held_out_samples(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(2)) == 0
    held_out_df = docs.filter(is_held_out).withColumns(
        {"declared": F.lit(None).cast("string"), "host": F.col("source")}
    )
    rows = collect_records(
        identify_languages(held_out_df, LanguageModel.fit(docs.filter(~is_held_out)))
    )
    assert np.mean([row["language"] == row["lang"] for row in rows]) >= 0.99


def test_report_covers_all_pages_and_documents(spark, sample_dir):
    rows = collect_records(text_languages(spark, sample_dir))
    pages = [row for row in rows if row["doc_id"] is None]
    assert [len(pages), len(rows) - len(pages)] == [
        len(read_sample_table(sample_dir, name)) for name in ("pages", "documents")
    ]
    assert np.mean([row["language"] == row["declared"] for row in pages]) >= 0.99
