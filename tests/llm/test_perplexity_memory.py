"""Python worker memory is outside the executor heap, so the model's working arrays must stay small."""

import tracemalloc

import numpy as np
import pytest

from coread.llm import kneser_ney
from coread.llm.kneser_ney import WORDS_PER_BATCH, KneserNey
from coread.llm.trigrams import (
    Vocabulary,
    get_context_shards,
    get_bigram_shards,
    trigrams_at,
    unpack_blocks,
)
from tests.made_up import frame

N_TEXTS = 1000


@pytest.fixture(scope="module")
def bundle(spark):
    # One batch of synthetic words in random order, so that nearly all trigrams are distinct.
    word_ids = np.random.default_rng(0).integers(
        300, size=(N_TEXTS, WORDS_PER_BATCH // N_TEXTS)
    )
    texts = [" ".join(f"word{word_id}" for word_id in row) for row in word_ids.tolist()]
    return frame(spark, zip(texts), "text string").coalesce(1)


@pytest.fixture(scope="module")
def model(bundle):
    return KneserNey.fit(bundle, Vocabulary.of(bundle, frequent_words=250))


def test_fit_counts_full_batch_within_memory_budget(spark, bundle, monkeypatch):
    vocabulary = Vocabulary.of(bundle)
    peak_bytes = spark.sparkContext.accumulator(0)
    original_map_in_arrow = type(bundle).mapInArrow

    def map_with_memory_tracing(df, func, schema):
        def trace_peak_memory(batches):
            tracemalloc.start()
            yield from func(batches)
            peak_bytes.add(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

        return original_map_in_arrow(df, trace_peak_memory, schema)

    monkeypatch.setattr(type(bundle), "mapInArrow", map_with_memory_tracing)
    fitted_model = KneserNey.fit(bundle, vocabulary)
    blocks = fitted_model.counts.toArrow()["trigrams"].drop_null()
    assert (
        unpack_blocks(blocks, kneser_ney._TRIGRAM_ROWS)[3].sum()
        == WORDS_PER_BATCH + N_TEXTS
    )
    assert len(blocks) <= fitted_model.n_shards**2
    assert 0 < peak_bytes.value < 100 * WORDS_PER_BATCH


def test_shard_indexes_counts_within_memory_budget(model):
    blocks = model.counts.toArrow()
    tracemalloc.start()
    try:
        kneser_ney._Shard(blocks, model.weights.value)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 120 * WORDS_PER_BATCH


def test_factors_are_independent_of_indexing_chunk_size(bundle, model, monkeypatch):
    blocks = model.counts.toArrow()
    weights = model.weights.value
    trigrams = model.vocabulary.value.trigrams(
        bundle.limit(20).toArrow()["text"].combine_chunks()
    )[:3]
    seen_and_unseen = np.hstack([trigrams, trigrams[::-1]])
    chunked_factors = kneser_ney._Shard(blocks, weights)._factors(seen_and_unseen)
    monkeypatch.setattr(kneser_ney, "TRIGRAMS_AT_ONCE", 2 * WORDS_PER_BATCH)
    assert np.allclose(
        chunked_factors,
        kneser_ney._Shard(blocks, weights)._factors(seen_and_unseen),
        rtol=1e-12,
        atol=0,
    )


def test_trigrams_are_sharded_by_context_bigram():
    ids = np.array([5, 0, 3, -7, 0, -9, 4, 4, -7, 2, 0])
    assert np.array_equal(
        get_context_shards(ids, 1000),
        get_bigram_shards(trigrams_at(ids, np.arange(len(ids)))[:2], 1000),
    )
