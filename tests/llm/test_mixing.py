from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from coread.llm.mixing import mix_sources, repeat_copies, round_robin_weights
from coread.llm.queries import source_mix
from tests.comparison import as_rows
from tests.llm.made_up import (
    make_edge_case_documents,
    collect_records,
    read_sample_table,
    split_words,
    with_clashing_columns,
)
from tests.made_up import frame


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        scale = Fraction(
            sum(sizes.values()) - sum(targets.values()), sum(uncapped_weights.values())
        )
        if not (
            over_cap := [
                source
                for source in uncapped_weights
                if uncapped_weights[source] * scale > 3 * sizes[source]
            ]
        ):
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        targets |= {
            source: 3 * sizes[source]
            for source in over_cap
            if uncapped_weights.pop(source)
        }


def assert_mixed(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows, epochs = by_source[source], target // (sizes[source] or 1)
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert all(epochs <= row["copies"] <= min(epochs + 1, 3) for row in source_rows)
        assert all(row["taken"] == row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] * source_rows.count(row) for row in source_rows) / 2
        )


@pytest.fixture
def three_sources(spark):
    sources = ["small"] * 5 + ["medium"] * 20 + ["large"] * 175
    return frame(
        spark,
        [(doc_id, "word", source) for doc_id, source in enumerate(sources)],
        "doc_id long, text string, source string",
    )


def count_sampled_by_source(mixed_df):
    return dict(as_rows(mixed_df.groupBy("source").agg(F.sum("taken"))))


def test_redistributed_excess_can_cap_another_source(spark, three_sources):
    weights = frame(
        spark,
        [("small", 2.0), ("medium", 1.0), ("large", 1.0)],
        "source string, weight double",
    )
    mixed_df = mix_sources(three_sources, weights)
    assert count_sampled_by_source(mixed_df) == {
        "small": 15,
        "medium": 60,
        "large": 125,
    }
    assert Counter(
        source for (source,) in as_rows(repeat_copies(mixed_df).select("source"))
    ) == count_sampled_by_source(mixed_df)
    baseline_rows = sorted(as_rows(mixed_df))
    assert (
        sorted(as_rows(mix_sources(three_sources.repartition(5), weights)))
        == baseline_rows
    )
    assert sorted(as_rows(mix_sources(three_sources, weights, seed=1))) != baseline_rows


def test_respects_max_epochs_and_skips_unweighted_source(spark, three_sources):
    weights = frame(
        spark,
        [("small", 1.0), ("medium", 1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    assert count_sampled_by_source(
        mix_sources(three_sources, weights, max_epochs=2)
    ) == {"small": 10, "medium": 40, "large": 0}


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    clashing_df = with_clashing_columns(
        odd_documents, "size", "copies", "origin", "weight"
    )
    rows = collect_records(mix_sources(clashing_df, round_robin_weights(clashing_df)))
    assert len(rows) == len(make_edge_case_documents()) and all(
        row["size"] == len(split_words(row["text"])) for row in rows
    )
    assert_mixed(rows)
    blank_docs = odd_documents.filter(F.col("doc_id").isin(31, 32, 33))
    assert (
        as_rows(
            mix_sources(blank_docs, round_robin_weights(blank_docs)).select(
                "target", "taken"
            )
        )
        == [(0.0, 0)] * 3
    )
    assert mix_sources(no_documents, round_robin_weights(no_documents)).isEmpty()


def test_sample_data_mix_is_close_to_targets(spark, sample_dir):
    rows = collect_records(source_mix(spark, sample_dir))
    sizes = {
        row["doc_id"]: len(split_words(row["text"]))
        for row in read_sample_table(sample_dir, "documents")
    }
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    assert_mixed(rows)
    assert sum(row["taken"] for row in rows) == pytest.approx(
        sum(sizes.values()), rel=0.01
    )
