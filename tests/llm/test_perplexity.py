import math
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coread.llm import kneser_ney
from coread.llm.kneser_ney import DEFAULT_DISCOUNTS, KneserNey
from coread.llm.perplexity import Cutoff, classify_by_perplexity
from coread.llm.queries import perplexity_quality
from coread.llm.trigrams import UNSEEN_WORDS, Vocabulary, pack, unpack_block
from tests.comparison import as_rows, assert_rows
from tests.llm.made_up import (
    collect_by_id,
    make_edge_case_documents,
    prose,
    collect_records,
    read_sample_table,
    split_words,
    with_clashing_columns,
)
from tests.made_up import frame


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the standard word-level Kneser-Ney recursion."""

    def __init__(self, texts, vocabulary_size):
        trigrams = Counter(ngram for text in texts for ngram in self.trigrams(text))
        bigrams = Counter(ngram[1:] for ngram in trigrams)
        self.uniform = 1 / vocabulary_size
        self.followers = defaultdict(dict)
        self.discounts = []
        for counts in (Counter(ngram[1:] for ngram in bigrams), bigrams, trigrams):
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(counts.values())
            self.discounts.append(
                [
                    0,
                    *(
                        k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                        for k in (1, 2, 3)
                    ),
                ]
            )

    @staticmethod
    def trigrams(text):
        indexed_words = (
            word for _, run in groupby(split_words(text)) for word in enumerate(run)
        )
        words = [None, None, *indexed_words, None]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, context, word):
        lower_order_prob = (
            self.probability(context[1:], word) if context else self.uniform
        )
        if not (counts := self.followers.get(context)):
            return lower_order_prob
        discounts = self.discounts[len(context)]
        count = counts.get(word, 0)
        discounted_mass = sum(discounts[min(n, 3)] for n in counts.values())
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        return math.exp(
            -np.mean(
                [
                    math.log(self.probability(ngram[:2], ngram[2]))
                    for ngram in self.trigrams(text)
                ]
            )
        )


@pytest.mark.parametrize("words_per_task", [10**6, 500])
def test_sharded_scores_match_reference_model(spark, words_per_task):
    train_texts = [prose(i, 1 + i % 70) for i in range(500)]
    eval_texts = [
        *train_texts[:20],
        *(prose(-i, 30, lang) for i in range(60) for lang in ("en", "de")),
        "one",
    ]
    train_df = frame(spark, zip([*train_texts, "", " "]), "text string").repartition(3)
    vocabulary = Vocabulary.of(train_df)
    reference = ReferenceKneserNey(train_texts, vocabulary.size)
    assert all(
        min(discounts[1:]) > 0 and tuple(discounts) != DEFAULT_DISCOUNTS
        for discounts in reference.discounts
    )
    seen_words = reference.followers[()]
    context = reference.trigrams(train_texts[9])[4][:2]
    unseen_mass = (vocabulary.size - len(seen_words)) * reference.probability(
        context, "unseen"
    )
    assert unseen_mass + sum(
        reference.probability(context, word) for word in seen_words
    ) == pytest.approx(1)

    eval_df = frame(
        spark,
        [*enumerate(eval_texts), (0, eval_texts[0]), (-1, "")],
        "key long, text string",
    ).repartition(3)
    expected = [
        (key, len(split_words(text)), reference.perplexity(text))
        for key, text in enumerate(eval_texts)
    ]
    assert_rows(
        KneserNey.fit(train_df, vocabulary, words_per_task).score(
            eval_df, words_per_task
        ),
        expected,
        tolerance=1e-6,
    )


def test_scores_match_reference_model_when_vocabulary_exceeds_uint16(spark):
    # Train on 70,000 synthetic words, some in multiple contexts. The junk words are not in the training data.
    rng = np.random.default_rng(0)
    words = [f"w{i}" for i in range(70_000)]
    train_texts = [
        " ".join(words[start : start + 20]) for start in range(0, len(words), 20)
    ]
    train_texts += [prose(i, 1 + i % 70) for i in range(500)]
    train_texts += [
        " ".join(words[i] for i in rng.integers(len(words), size=20))
        for _ in range(2000)
    ]
    eval_texts = [
        *train_texts[::800],
        " ".join(words[::3500]),
        " ".join(f"junk{i}" for i in range(20)),
    ]
    train_df = frame(spark, zip(train_texts), "text string").repartition(3)
    n_distinct = len(
        {
            ngram[2]
            for text in train_texts
            for ngram in ReferenceKneserNey.trigrams(text)
        }
        - {None}
    )
    reference = ReferenceKneserNey(train_texts, 1 + n_distinct + UNSEEN_WORDS)
    expected = [
        (key, len(split_words(text)), reference.perplexity(text))
        for key, text in enumerate(eval_texts)
    ]
    eval_df = frame(spark, enumerate(eval_texts), "key long, text string")
    for vocabulary in (
        Vocabulary.of(train_df),
        Vocabulary.of(train_df, frequent_words=1),
    ):
        actual = sorted(as_rows(KneserNey.fit(train_df, vocabulary).score(eval_df)))
        assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-6)


def test_rare_and_unseen_words_get_distinct_ids(spark):
    vocabulary = Vocabulary.of(
        frame(spark, zip(["a b a b a c"]), "text string"), frequent_words=2
    )
    c, z, y, _ = vocabulary.trigrams(pa.array(["c z y"]))[2]
    assert len({0, 1, 2, c, z, y}) == 6
    assert vocabulary.trigrams(pa.array(["b a", "", "c z"])).T.tolist() == [
        *([0, 0, 2, 0], [0, 2, 1, 0], [2, 1, 0, 0]),
        *([0, 0, c, 2], [0, c, z, 2], [c, z, 0, 2]),
    ]


def test_consecutive_repeats_get_distinct_ids_within_each_text(spark):
    vocabulary = Vocabulary.of(frame(spark, zip(["a a a", "a a", "a"]), "text string"))
    assert vocabulary.trigrams(pa.array(["a a a", "", "a a"]))[2].tolist() == [
        1,
        2,
        3,
        0,
        1,
        2,
        0,
    ]


@pytest.mark.parametrize("limit", [2, 2**9, 2**21, 2**32, 2**40])
def test_block_packing_round_trips(limit):
    rows = np.random.default_rng(1).integers(limit, size=(3, 1000))
    assert np.array_equal(unpack_block(pack(rows)), rows)


def test_quantile_cutoff_is_computed_per_language(spark):
    small_vocabulary_texts = [
        " ".join(
            ["ja", "nein", "doch"][(i * position) % 3] for position in range(40 + i)
        )
        for i in range(60)
    ]
    rows = [(prose(i), "en") for i in range(120)] + [
        (text, "xx") for text in small_vocabulary_texts
    ]
    # Add synthetic junk and a text that passes in one language but is also labelled as the other.
    rows += [
        (prose("junk").replace(" ", "### "), "en"),
        (prose("fine"), "en"),
        (prose("fine"), "xx"),
    ]
    docs_df = frame(
        spark,
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
        "doc_id long, text string, lang string",
    )
    rows_by_id = collect_by_id(
        classify_by_perplexity(docs_df, docs_df.filter(F.col("doc_id") < 180))
    )
    assert [
        doc_id for doc_id in range(len(rows)) if not rows_by_id[doc_id]["kept"]
    ] == [180, 182]
    assert rows_by_id[181]["perplexity"] == rows_by_id[182]["perplexity"]


def test_rejects_repeated_word_spam_and_relaxes_cutoff_for_short_texts(spark):
    (common_word, _), *_ = Counter(split_words(prose("common", 2000))).most_common()
    # Include synthetic spam and valid two-word texts.
    texts = [
        *map(prose, range(200)),
        " ".join([common_word] * 300),
        *(prose(-i, 2) for i in range(1, 100)),
    ]
    docs_df = frame(
        spark,
        [(*row, "en") for row in enumerate(texts)],
        "doc_id long, text string, lang string",
    )
    rows_by_id = collect_by_id(
        classify_by_perplexity(docs_df, docs_df.filter(F.col("doc_id") < 200))
    )
    assert [doc_id for doc_id in range(201) if not rows_by_id[doc_id]["kept"]] == [200]
    cutoff_ratio = math.exp(
        Cutoff.word_scatter * (1 / math.sqrt(3) - 1 / math.sqrt(81))
    )
    assert rows_by_id[201]["max_perplexity"] == pytest.approx(
        rows_by_id[0]["max_perplexity"] * cutoff_ratio
    )
    assert any(
        row["kept"] and row["perplexity"] > rows_by_id[0]["max_perplexity"]
        for row in rows_by_id.values()
    )


def test_handles_edge_case_rows_empty_trusted_set_and_empty_input(
    odd_documents, no_documents
):
    clashing_df = with_clashing_columns(odd_documents, "perplexity", "kept", "trusted")
    for trusted_df in (odd_documents, no_documents):
        rows = collect_records(classify_by_perplexity(clashing_df, trusted_df))
        assert (
            len(rows) == len(make_edge_case_documents())
            and len({(row["text"], row["perplexity"]) for row in rows}) == len(rows) - 4
        )
        for row in rows:
            assert row["n_words"] == len(split_words(row["text"]))
            assert (row["perplexity"] is None) == (not row["n_words"])
            assert row["kept"] == bool(row["n_words"]) or (
                trusted_df is odd_documents and row["n_words"] < 5
            )
    assert classify_by_perplexity(no_documents, odd_documents).isEmpty()


def test_predictions_match_sample_labels(spark, sample_dir):
    rows_by_id = collect_by_id(perplexity_quality(spark, sample_dir))
    labels = read_sample_table(sample_dir, "labels")
    recall, false_positive_rate = (
        np.mean(
            [
                rows_by_id[row["doc_id"]]["kept"]
                for row in labels
                if row["quality"] == label
            ]
        )
        for label in (1, 0)
    )
    assert (
        len(rows_by_id) == len(read_sample_table(sample_dir, "documents"))
        and recall >= 0.995
        and false_positive_rate <= 0.2
    )


def test_scores_are_consistent_across_slices_and_batches(spark):
    texts = [prose(i, 40_000) for i in range(3)]
    eval_df = frame(
        spark, [(key, texts[key % 3]) for key in range(60)], "key long, text string"
    ).coalesce(1)
    train_df = frame(spark, zip([prose("training", 5000)]), "text string")
    model = KneserNey.fit(train_df, Vocabulary.of(train_df))
    baseline_scores = dict(
        as_rows(model.score(eval_df.filter("key < 3")).drop("n_words"))
    )
    assert_rows(
        model.score(eval_df),
        [(key, 40_000, baseline_scores[key % 3]) for key in range(60)],
        tolerance=0,
    )


def test_multi_pass_scoring_reads_input_once(spark):
    train_df = frame(spark, zip([prose("training", 2000)]), "text string")
    model = KneserNey.fit(train_df, Vocabulary.of(train_df), 500)
    n_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_rows_read.add(len(batch))
            yield batch

    eval_df = frame(spark, enumerate(map(prose, range(30))), "key long, text string")
    assert (
        model.score(eval_df.mapInArrow(count_rows, eval_df.schema), 500).count() == 30
    )
    assert n_rows_read.value == 30


@pytest.mark.parametrize("max_sort_key", [0, 2**63 - 1])
def test_sums_trigram_counts_with_and_without_packed_sort_key(
    monkeypatch, max_sort_key
):
    monkeypatch.setattr(kneser_ney, "_MAX_SORT_KEY", max_sort_key)
    trigrams = np.random.default_rng(2).choice(
        [0, 1, 300, -1, -(2**63), -(2**40)], size=(3, 1000)
    )
    ids, counts = kneser_ney._sum_trigrams(trigrams, np.ones(1000, np.int64))
    actual = unpack_block(pack([*ids, counts])).T.tolist()
    assert sorted(actual) == sorted(
        [*ngram, n] for ngram, n in Counter(map(tuple, trigrams.T.tolist())).items()
    )
