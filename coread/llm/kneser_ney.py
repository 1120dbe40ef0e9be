"""An interpolated, modified Kneser-Ney trigram model (Chen and Goodman 1998) with sharded counts.

Let ``c`` be the count of the trigram ``u v w``, ``D(c)`` its discount, and ``M`` and ``T`` the sums of the
discounts and of the counts of all trigrams that start with ``u v``:

    P(w | u v) = M / T * ((c - D(c)) / M + P(w | v))

The lower orders have the same form but use continuation counts: the number of distinct words preceding an
n-gram. Trigrams are sharded by their last two words and stored with the statistics needed to compute ``M``.
The same shard can therefore derive the bigram's count, and it holds the backoff weight ``M / T`` that those two
words contribute to the next position. Each word is thus scored by a single shard, and per-shard sums are additive.

Only statistics for frequent words are broadcast. Bigrams ending in the same rare word share a shard, which
sees every trigram with that word in the middle during counting, and every trigram ending in it during scoring.
The shard can therefore derive the word's count and the backoff weight ``M / T`` it contributes to the next position.

Texts are scored in batches, identified by the ``bundle`` column. Each batch sends one block of trigrams to each
shard and receives one block of partial sums, so shuffles cost a few bytes per word regardless of the shard count.
Shards are queried in a few passes to limit how much shuffle data is on disk at once. Texts are tokenized only
once: every pass reads the stored token ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from coread.llm.batches import group_indices, split_batches
from coread.llm.trigrams import (
    BOUNDARY_ID,
    Vocabulary,
    hash_ngrams,
    is_rare,
    pack,
    get_shards_by_position,
    get_context_shards,
    get_bigram_shards,
    trigrams_at,
    unpack_block,
    unpack_blocks,
    unpack_in_batches,
)
from coread.operators.reshaping import union_all
from coread.storage.scratch import materialize, write_and_reload, temporary_path

WORDS_PER_SHARD = 500_000
WORDS_PER_TASK = 5_000_000
WORDS_PER_BATCH = 1_000_000
# Approximate chunk size. Limits temporary arrays, which use about 200 bytes per trigram outside the executor heap.
TRIGRAMS_AT_ONCE = 65_536
SHARDS_PER_CORE = 2
MAX_PASSES = 8
LOAD_SAMPLE_RATE = 0.02
# Fallback discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Logarithms are summed as fixed-point integers in this unit, so scores do not depend on summation order.
LOG_UNIT = 2.0**-24

# Count statistics: the number of counts, their sum, and how many equal 1, 2, 3 and 4.
_COUNT_STATS = ("n", "total", "n1", "n2", "n3", "n4")
_ORDERS = ("unigram", "bigram", "trigram")
_WORD_STATS = (
    "n_preceding",
    *(f"{order}_{name}" for order in _ORDERS for name in _COUNT_STATS),
)
# A context summary holds the total of its counts and how many are 1, 2 and 3+. Trigram blocks have the rows
# u, v, w, count and the summary of u v without its total. Context blocks have u, v and the full summary of u v.
# Both end with the summary of v, or with zeros if v is frequent.
_TRIGRAM_ROWS, _CONTEXT_ROWS = 11, 10
_MAX_SORT_KEY = 2**63 - 1


@dataclass(frozen=True)
class WordWeights:
    """The fixed-size model parameters: discounts and per-word statistics for frequent words."""

    n_preceding: np.ndarray
    summaries: np.ndarray
    unigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    n_bigrams: int
    unseen: float
    start_backoff: float

    @classmethod
    def of(cls, word_stats: np.ndarray, vocabulary_size: int) -> WordWeights:
        """Build weights from ``_WORD_STATS``, with one column per frequent word and a final one summed over rare words."""
        n_preceding, (unigram_stats, bigram_stats, trigram_stats) = word_stats[
            0, :-1
        ], np.split(word_stats[1:], len(_ORDERS))
        nonzero_counts = n_preceding[n_preceding > 0]
        unigram_stats = unigram_stats[:, -1:] + _compute_count_stats(
            np.zeros_like(nonzero_counts), nonzero_counts, 1
        )
        discounts = [
            _estimate_discounts(stats.sum(axis=1))
            for stats in (unigram_stats, bigram_stats, trigram_stats)
        ]
        unseen_probability = (
            _backoffs(discounts[0], _summarize_count_stats(unigram_stats))[0]
            / vocabulary_size
        )
        start_backoff = _backoffs(discounts[2], _summarize_count_stats(trigram_stats))[
            BOUNDARY_ID
        ]
        return cls(
            n_preceding,
            _summarize_count_stats(bigram_stats[:, :-1]),
            *discounts,
            bigram_stats[0].sum(),
            unseen_probability,
            start_backoff,
        )

    def unigrams(self, n_preceding: np.ndarray) -> np.ndarray:
        return (
            _apply_discounts(n_preceding, self.unigram_discounts)
            / max(self.n_bigrams, 1)
            + self.unseen
        )


@dataclass(frozen=True)
class KneserNey:
    """A fitted model: the materialized ``counts`` by shard, and the broadcast vocabulary and weights."""

    counts: DataFrame
    n_shards: int
    vocabulary: Broadcast[Vocabulary]
    weights: Broadcast[WordWeights]

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        vocabulary: Vocabulary,
        words_per_task: int = WORDS_PER_TASK,
    ) -> KneserNey:
        """Count every trigram in ``text`` without pruning. The number of shards scales with the word count."""
        spark_context = texts.sparkSession.sparkContext
        min_shards = math.ceil(vocabulary.n_words_seen / WORDS_PER_SHARD)
        n_passes = _n_passes(vocabulary.n_words_seen, words_per_task)
        n_shards = max(
            min_shards, SHARDS_PER_CORE * spark_context.defaultParallelism * n_passes
        )
        broadcast_vocabulary = spark_context.broadcast(vocabulary)
        counts = materialize(
            _count_trigrams(
                texts.select("text"), broadcast_vocabulary, n_shards, words_per_task
            )
        )
        schema = ", ".join(f"{name} long" for name in ("word", *_WORD_STATS))
        rare_bucket = 1 + len(vocabulary.frequent)
        trigrams = counts.select("shard", "trigrams").dropna()
        shard_stats = trigrams.groupBy("shard").applyInArrow(
            lambda blocks: _compute_word_stats(blocks, rare_bucket), schema
        )
        totals = shard_stats.groupBy("word").sum(*_WORD_STATS).toArrow()
        word_stats = np.zeros((len(_WORD_STATS), rare_bucket + 1), np.int64)
        word_stats[:, totals["word"].to_numpy()] = [
            column.to_numpy() for column in totals.columns[1:]
        ]
        return cls(
            counts,
            n_shards,
            broadcast_vocabulary,
            spark_context.broadcast(WordWeights.of(word_stats, vocabulary.size)),
        )

    def score(
        self, texts: DataFrame, words_per_task: int = WORDS_PER_TASK
    ) -> DataFrame:
        """Return ``n_words`` and ``perplexity`` for each distinct ``key`` whose ``text`` contains words.

        Trigrams are joined with the counts by shard. A shard whose load exceeds ``words_per_task`` is
        salted and replicated across several tasks. Rows with the same key must have the same text.
        """
        with temporary_path(texts.sparkSession, "bundles") as path:
            encoded_batches = write_and_reload(self._encode(texts), path)
            loads = _sum_shard_loads(
                encoded_batches.select(F.posexplode("loads").alias("shard", "n")),
                self.n_shards,
            )
            n_passes = _n_passes(
                self.vocabulary.value.n_words_seen + loads.sum(), words_per_task
            )
            n_salts = _lookup_by_shard(_n_tasks(loads, words_per_task))
            pass_bounds = pairwise(
                self.n_shards * pass_index // n_passes
                for pass_index in range(n_passes + 1)
            )
            partial_scores = union_all(
                *(
                    materialize(
                        self._log_sums(encoded_batches, range(*bounds), n_salts)
                    )
                    for bounds in pass_bounds
                )
            )
        n_trigrams = F.sum("n_trigrams")
        perplexity = F.exp(-F.sum("log_sum") / n_trigrams * LOG_UNIT)
        return partial_scores.groupBy("key").agg(
            (n_trigrams - 1).alias("n_words"), perplexity.alias("perplexity")
        )

    def _encode(self, texts: DataFrame) -> DataFrame:
        """Encode one row per batch: ``bundle`` id, text ``keys``, distinct ``ids``, their ``codes`` and shard ``loads``."""
        vocabulary = self.vocabulary
        n_shards = self.n_shards

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            token_batches = enumerate(
                _iter_token_batches(batches, vocabulary.value),
                start=TaskContext.get().partitionId() << 32,
            )
            for batch_id, (ids, rows) in token_batches:
                codes, distinct_ids = (
                    [pack([row])]
                    for row in pd.factorize(ids, size_hint=TRIGRAMS_AT_ONCE)
                )
                loads = [np.bincount(get_shards_by_position(ids, n_shards))]
                keys = pa.ListArray.from_arrays(
                    [0, len(rows)], rows["key"].combine_chunks()
                )
                yield pa.record_batch(
                    dict(
                        bundle=[batch_id],
                        ids=distinct_ids,
                        codes=codes,
                        loads=loads,
                        keys=keys,
                    )
                )

        schema = StructType.fromDDL(
            "bundle long, ids binary, codes binary, loads array<long>"
        )
        schema.add("keys", ArrayType(texts.schema["key"].dataType))
        return texts.select("key", "text").mapInArrow(encode, schema)

    def _log_sums(
        self, encoded_batches: DataFrame, shards: range, n_salts: Column
    ) -> DataFrame:
        """Return each distinct ``key`` with its ``n_trigrams`` in the given shards and the ``log_sum`` of their factors."""
        weights, n_shards = self.weights, self.n_shards

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch_id, distinct_ids, codes, keys in (
                row for batch in batches for row in zip(*batch.columns)
            ):
                ids = unpack_block(distinct_ids.as_py())[0][
                    unpack_block(codes.as_py())[0]
                ]
                target_shards = get_shards_by_position(ids, n_shards)
                if len(
                    positions := np.flatnonzero(
                        (target_shards >= shards.start) & (target_shards < shards.stop)
                    )
                ):
                    yield _build_score_requests(
                        batch_id.as_py(),
                        target_shards[positions],
                        trigrams_at(ids, positions),
                        keys.values,
                    )

        key_type = encoded_batches.schema["keys"].dataType.elementType
        message_schema = StructType.fromDDL("shard int, bundle long, block binary").add(
            "keys", ArrayType(key_type)
        )
        score_schema = (
            StructType()
            .add("key", key_type)
            .add("n_trigrams", "long")
            .add("log_sum", "long")
        )
        requests = encoded_batches.select("bundle", "ids", "codes", "keys").mapInArrow(
            build_requests, message_schema
        )
        requests = requests.withColumn("salt", F.pmod(F.hash("bundle"), n_salts))
        counts = self.counts.where(
            F.col("shard").between(shards.start, shards.stop - 1)
        )
        counts = counts.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        cogrouped = counts.groupBy("shard", "salt").cogroup(
            requests.groupBy("shard", "salt")
        )
        responses = cogrouped.applyInArrow(
            lambda shard_counts, shard_requests: _Shard(
                shard_counts, weights.value
            ).answer(shard_requests),
            message_schema,
        )
        return (
            responses.groupBy("bundle")
            .applyInArrow(_sum_partial_scores, score_schema)
            .distinct()
        )


class _Shard:
    """An in-memory index of one shard's counts, used by a scoring task."""

    def __init__(self, blocks: pa.Table, weights: WordWeights) -> None:
        self._start_backoff = weights.start_backoff
        self._index_trigrams(blocks["trigrams"], weights)
        self._index_contexts(blocks["contexts"], weights)

    def _index_trigrams(self, blocks: pa.ChunkedArray, weights: WordWeights) -> None:
        def compute_trigram_stats(rows: np.ndarray) -> tuple[np.ndarray, ...]:
            (ids, (counts,), counts_of_counts, middle_summaries), discounts = (
                np.split(rows, [3, 4, 7]),
                weights.trigram_discounts,
            )
            middle_summaries += weights.summaries.take(
                np.maximum(ids[1], 0), axis=1
            ) * ~is_rare(ids[1])
            # The middle word's backoff is applied at the previous position, so divide trigram and bigram ratios by it.
            backoffs = _backoffs(weights.bigram_discounts, middle_summaries)
            ratios = (
                _apply_discounts(counts, discounts)
                / (discounts[1:] @ counts_of_counts)
                / backoffs
            )
            return (
                hash_ngrams(ids),
                ratios,
                hash_ngrams(ids[1:]),
                ids[2],
                middle_summaries[0],
                backoffs,
            )

        trigram_hashes, ratios, bigram_hashes, last_ids, totals, backoffs = _map_blocks(
            blocks, _TRIGRAM_ROWS, compute_trigram_stats
        )
        self._ratios = _VectorizedMap(trigram_hashes, ratios, 0.0)
        indices, n_preceding = _count_by_key(bigram_hashes)
        ratios = (
            _apply_discounts(n_preceding, weights.bigram_discounts)
            / totals[indices]
            / backoffs[indices]
        )
        # The last entry of each per-bigram value array is the default for unseen bigrams.
        self._bigrams, self._bigram_ratios = pd.Index(
            bigram_hashes[indices]
        ), np.append(ratios, 0.0)

        rare_ids, rare_n_preceding = _count_rare_words(last_ids[indices])
        unigram_probabilities = weights.unigrams(
            np.append(weights.n_preceding, rare_n_preceding)
        )
        self._unigrams = _WordMap(rare_ids, unigram_probabilities, weights.unseen)

    def _index_contexts(self, blocks: pa.ChunkedArray, weights: WordWeights) -> None:
        def compute_context_backoffs(rows: np.ndarray) -> tuple[np.ndarray, ...]:
            bigrams, bigram_summaries, word_summaries = np.split(rows, [2, 6])
            backoffs = _backoffs(
                weights.trigram_discounts, bigram_summaries
            ), _backoffs(weights.bigram_discounts, word_summaries)
            return (
                self._bigrams.get_indexer(hash_ngrams(bigrams)),
                bigrams[1],
                *backoffs,
            )

        context_indices, last_ids, bigram_backoffs, word_backoffs = _map_blocks(
            blocks, _CONTEXT_ROWS, compute_context_backoffs
        )
        self._backoffs = np.ones_like(self._bigram_ratios)
        self._backoffs[context_indices] = np.where(
            context_indices >= 0, bigram_backoffs, 1.0
        )
        rare_indices = np.flatnonzero(is_rare(last_ids))
        rare_indices = rare_indices[_count_by_key(last_ids[rare_indices])[0]]
        backoffs = np.append(
            _backoffs(weights.bigram_discounts, weights.summaries),
            word_backoffs[rare_indices],
        )
        self._word_backoffs = _WordMap(last_ids[rare_indices], backoffs, 1.0)

    def answer(self, requests: pa.Table) -> pa.Table:
        """Score the requests, replacing each block of trigrams with a block of partial sums."""
        blocks = pa.array(
            [
                pack(self._sums(unpack_block(block.as_py())))
                for block in requests["block"]
            ],
            pa.binary(),
        )
        return requests.select(["shard", "bundle", "keys"]).add_column(
            2, "block", blocks
        )

    def _sums(self, request: np.ndarray) -> np.ndarray:
        """Return one column per text: its index, its trigram count in this shard, and its log sum's magnitude and sign."""
        log_factors = np.rint(np.log(self._factors(request[:3])) / LOG_UNIT)
        n_trigrams = np.bincount(request[3])
        log_sums = np.bincount(request[3], log_factors).astype(np.int64)
        return np.stack(
            [np.arange(len(log_sums)), n_trigrams, np.abs(log_sums), log_sums < 0]
        )[:, n_trigrams > 0]

    def _factors(self, trigrams: np.ndarray) -> np.ndarray:
        """Return per-trigram factors whose product over a text is that text's probability."""
        (_, previous_ids, word_ids), bigram_indices = (
            trigrams,
            self._bigrams.get_indexer(hash_ngrams(trigrams[1:])),
        )
        ratios = self._bigram_ratios[bigram_indices]
        matched_indices = np.flatnonzero(bigram_indices >= 0)
        ratios[matched_indices] += self._ratios[
            hash_ngrams(trigrams.take(matched_indices, axis=1))
        ]
        ratios += self._unigrams[word_ids]
        # The end-of-text boundary supplies the word backoff for the start-of-text boundary.
        backoffs = self._backoffs[bigram_indices] * self._word_backoffs[word_ids]
        return (
            ratios
            * backoffs
            * np.where(previous_ids == BOUNDARY_ID, self._start_backoff, 1.0)
        )


class _VectorizedMap:
    """A hash table with vectorized key lookup."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float) -> None:
        self._keys = pd.Index(keys)
        self._values = np.append(values, default)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self._values[self._keys.get_indexer(keys)]


class _WordMap:
    """A lookup by word id. ``values`` covers all frequent words first, which need no hashing, and then ``rare_ids``."""

    def __init__(
        self, rare_ids: np.ndarray, values: np.ndarray, default: float
    ) -> None:
        self._frequent, rare_values = np.split(values, [len(values) - len(rare_ids)])
        self._rare = _VectorizedMap(rare_ids, rare_values, default)

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        values = self._frequent[np.maximum(ids, 0)]
        rare_indices = np.flatnonzero(is_rare(ids))
        values[rare_indices] = self._rare[ids[rare_indices]]
        return values


def _count_trigrams(
    texts: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    n_shards: int,
    words_per_task: int,
) -> DataFrame:
    """Aggregate trigrams in the shard of their first two words, then assign them to the shard of their last two."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for token_ids, _ in _iter_token_batches(batches, vocabulary.value):
            for positions in _batch_indices_by_shard(
                get_context_shards(token_ids, n_shards), n_shards
            ):
                ids, counts = _sum_trigrams(
                    trigrams_at(token_ids, positions)[:3], np.ones_like(positions)
                )
                yield pa.record_batch(
                    _blocks(get_bigram_shards(ids[:2], n_shards), *ids, counts),
                    ["shard", "block"],
                )

    def merge_partial_counts(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "shard": pa.array([key[0]]),
                "block": [pack(np.vstack(_sum_blocks(batches)))],
            }
        )

    def finalize_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        ids, counts = _sum_blocks(batches)
        is_context_start = _is_run_start(ids[:2])
        context_indices = np.cumsum(is_context_start) - 1
        context_starts = np.flatnonzero(is_context_start)
        summaries = [
            *_summarize_count_stats(
                _compute_count_stats(context_indices, counts, len(context_starts))
            ),
            *_summarize_rare_middle_words(ids).take(context_starts, axis=1),
        ]
        for indices in _batch_indices_by_shard(
            get_bigram_shards(ids[1:], n_shards), n_shards
        ):
            rows = [
                *ids.take(indices, axis=1),
                counts[indices],
                *(row[context_indices[indices]] for row in summaries[1:]),
            ]
            shards, blocks = _blocks(get_bigram_shards(rows[1:3], n_shards), *rows)
            yield pa.record_batch(
                {
                    "shard": shards,
                    "trigrams": blocks,
                    "contexts": pa.nulls(len(shards), pa.binary()),
                }
            )
        context_block = pack([*ids[:2].take(context_starts, axis=1), *summaries])
        null_block = pa.nulls(1, pa.binary())
        yield pa.record_batch(
            {
                "shard": pa.array([key[0]]),
                "trigrams": null_block,
                "contexts": [context_block],
            }
        )

    blocks = texts.mapInArrow(count_partition, "shard int, block binary")
    n_salts = _n_tasks(
        _estimate_shard_loads(texts, vocabulary, n_shards), words_per_task
    )
    if n_salts.max() > 1:
        salted = blocks.withColumn(
            "salt", F.spark_partition_id() % _lookup_by_shard(n_salts)
        )
        blocks = salted.groupBy("shard", "salt").applyInArrow(
            merge_partial_counts, blocks.schema
        )
    return blocks.groupBy("shard").applyInArrow(
        finalize_shard, "shard int, trigrams binary, contexts binary"
    )


def _estimate_shard_loads(
    texts: DataFrame, vocabulary: Broadcast[Vocabulary], n_shards: int
) -> np.ndarray:
    """Estimate the number of words per shard from a sample. Sampling does not affect the model's results."""

    def count_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shards = get_bigram_shards(
                vocabulary.value.trigrams(batch["text"])[1:3], n_shards
            )
            yield pa.record_batch(
                list(np.unique(shards, return_counts=True)), ["shard", "n"]
            )

    sampled_loads = (
        texts.select("text")
        .sample(LOAD_SAMPLE_RATE, seed=0)
        .mapInArrow(count_by_shard, "shard int, n long")
    )
    return _sum_shard_loads(sampled_loads, n_shards) / LOAD_SAMPLE_RATE


def _sum_shard_loads(loads: DataFrame, n_shards: int) -> np.ndarray:
    shards, n_words = (
        column.to_numpy()
        for column in loads.groupBy("shard").sum("n").toArrow().columns
    )
    return np.bincount(shards, n_words, n_shards)


def _n_tasks(loads: np.ndarray, words_per_task: int) -> np.ndarray:
    return np.maximum(np.ceil(loads / words_per_task), 1).astype(np.int32)


def _n_passes(n_words: float, words_per_task: int) -> int:
    return min(1 + int(n_words // words_per_task), MAX_PASSES)


def _lookup_by_shard(values: np.ndarray) -> Column:
    return F.lit(values)[F.col("shard")]


def _batch_indices_by_shard(shards: np.ndarray, n_shards: int) -> list[np.ndarray]:
    """Split indices into chunks of about ``TRIGRAMS_AT_ONCE``, keeping each shard together so it yields one block."""
    shards_per_chunk = math.ceil(n_shards / math.ceil(len(shards) / TRIGRAMS_AT_ONCE))
    return [indices for _, indices in group_indices(shards // shards_per_chunk)]


def _blocks(shards: np.ndarray, *rows: np.ndarray) -> list[pa.Array]:
    """Group the columns of ``rows`` by shard, and return the distinct shard ids and a packed block for each."""
    blocks = {
        shard: pack([row[indices] for row in rows])
        for shard, indices in group_indices(shards)
    }
    return [pa.array(blocks.keys(), pa.int32()), pa.array(blocks.values(), pa.binary())]


def _map_blocks(
    blocks: pa.ChunkedArray,
    n_rows: int,
    transform: Callable[[np.ndarray], Sequence[np.ndarray]],
) -> list[np.ndarray]:
    """Apply a column-wise ``transform`` to the blocks, unpacking a few at a time, and concatenate the results."""
    # Copy each row, since a view would keep its entire chunk in memory.
    chunks = (
        [row.copy() for row in transform(rows)]
        for rows in unpack_in_batches(blocks, n_rows, TRIGRAMS_AT_ONCE)
    )
    chunks_by_row = list(zip(*chunks))
    return [np.concatenate(chunks_by_row.pop(0)) for _ in range(len(chunks_by_row))]


def _iter_token_batches(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Yield about ``WORDS_PER_BATCH`` token ids at a time with their texts' other columns, skipping texts without words."""
    batch_iterator = split_batches(batches)
    while True:
        id_chunks, rows = [], []
        for batch in batch_iterator:
            ids, nonempty_indices = vocabulary.ids(batch["text"])
            if len(ids):
                id_chunks.append(ids)
                rows.append(batch.take(nonempty_indices).drop_columns("text"))
            if sum(map(len, id_chunks)) >= WORDS_PER_BATCH:
                break
        if not id_chunks:
            return
        ids = np.concatenate(id_chunks)
        id_chunks.clear()
        yield ids, pa.Table.from_batches(rows)


def _build_score_requests(
    bundle: int,
    target_shards: np.ndarray,
    trigrams: Sequence[np.ndarray],
    keys: pa.Array,
) -> pa.RecordBatch:
    """Build one request with a block of trigrams per target shard. Only one request includes the batch's text keys."""
    shards, blocks = _blocks(target_shards, *trigrams)
    keys_row_index = hash(divmod(bundle, 1 << 32)) % len(shards)
    key_lists = pa.ListArray.from_arrays(
        (np.arange(len(shards) + 1) > keys_row_index) * len(keys), keys
    )
    return pa.record_batch(
        {
            "shard": shards,
            "bundle": [bundle] * len(shards),
            "block": blocks,
            "keys": key_lists,
        }
    )


def _sum_partial_scores(answers: pa.Table) -> pa.Table:
    # Release memory at the end of each pass. Workers are reused and would otherwise retain it through all later jobs.
    pa.system_memory_pool().release_unused()
    keys = answers["keys"].combine_chunks().flatten()
    text_indices, counts, magnitudes, is_negative = unpack_blocks(answers["block"], 4)
    sums = np.array(
        [
            np.bincount(text_indices, values, len(keys))
            for values in (counts, np.where(is_negative, -magnitudes, magnitudes))
        ]
    )
    n_trigrams, log_sums = sums[:, sums[0] > 0].astype(np.int64)
    return pa.table(
        {"key": keys.filter(sums[0] > 0), "n_trigrams": n_trigrams, "log_sum": log_sums}
    )


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and summed counts of the distinct trigrams in the blocks, grouped by prefix.

    Counts are aggregated batch by batch, so memory scales with distinct trigrams rather than total occurrences.
    """
    ids = np.empty((3, 0), np.int64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        rows = unpack_blocks(batch["block"], 4)
        ids, counts = _sum_trigrams(
            np.hstack([ids, rows[:3]]), np.append(counts, rows[3])
        )
    return ids, counts


def _sum_trigrams(
    ids: Sequence[np.ndarray], counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and summed counts of distinct trigrams. Shared prefixes are adjacent, which helps compression."""
    order = _argsort_trigrams(ids)
    run_starts = np.flatnonzero(_is_run_start(row[order] for row in ids))
    sums = np.diff(np.cumsum(counts[order])[np.roll(run_starts, -1) - 1], prepend=0)
    distinct_indices = order[run_starts]
    return np.stack([row[distinct_indices] for row in ids]), sums


def _argsort_trigrams(ids: Sequence[np.ndarray]) -> np.ndarray:
    """Argsort trigrams by dense id, using a single composite key if it fits in an int64 to avoid one sort per row."""
    dense_ids = [_to_dense_ids(row) for row in ids]
    sizes = [1 + int(row.max()) for row in dense_ids]
    fits_int64 = math.prod(sizes) <= _MAX_SORT_KEY
    return (
        np.argsort(np.ravel_multi_index(dense_ids, sizes))
        if fits_int64
        else np.lexsort(dense_ids[::-1])
    )


def _to_dense_ids(ids: np.ndarray) -> np.ndarray:
    """Return the ids with each distinct rare-word hash replaced by a small unique integer."""
    dense_ids = ids.copy()
    rare_indices = np.flatnonzero(is_rare(ids))
    dense_ids[rare_indices] = (
        1 + ids.max(initial=0) + pd.factorize(ids[rare_indices])[0]
    )
    return dense_ids


def _is_run_start(rows: Iterable[np.ndarray]) -> np.ndarray:
    """Return a mask marking the first column and each column that differs from the previous one."""
    return np.append(True, np.any([row[1:] != row[:-1] for row in rows], axis=0))


def _count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the count for each distinct key, without sorting."""
    codes, distinct_keys = pd.factorize(keys)
    indices = np.empty(len(distinct_keys), np.int64)
    indices[codes] = np.arange(len(keys))
    return indices, np.bincount(codes)


def _summarize_rare_middle_words(ids: np.ndarray) -> np.ndarray:
    """Return the summary of each distinct trigram's middle word, if rare. Requires all trigrams with that middle word."""
    rare_indices = np.flatnonzero(is_rare(ids[1]))
    summaries = np.zeros((4, ids.shape[1]), np.int64)
    bigrams = ids[1:].take(rare_indices, axis=1)
    middle_codes, distinct_ids = pd.factorize(bigrams[0])
    indices, n_preceding = _count_by_key(hash_ngrams(bigrams))
    summaries[:, rare_indices] = _summarize_count_stats(
        _compute_count_stats(middle_codes[indices], n_preceding, len(distinct_ids))
    ).take(middle_codes, axis=1)
    return summaries


def _count_rare_words(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(ids[is_rare(ids)], return_counts=True)


def _compute_word_stats(blocks: pa.Table, rare_bucket: int) -> pa.Table:
    """Compute a shard's partial ``_WORD_STATS`` for each word: as last or first in a bigram, and as middle in a trigram.

    Discount estimation needs only totals for rare words, so they are aggregated under the id ``rare_bucket``.
    Only rare words get unigram statistics here, because their full count is available within a single shard.
    """
    *bigrams, counts = _map_blocks(
        blocks["trigrams"], _TRIGRAM_ROWS, lambda rows: rows[1:4]
    )
    indices, n_preceding = _count_by_key(hash_ngrams(bigrams))
    (middle_ids, last_ids), n_groups = (
        np.where(is_rare(row), rare_bucket, row) for row in bigrams
    ), rare_bucket + 1
    _, rare_n_preceding = _count_rare_words(bigrams[1][indices])
    unigram_stats = _compute_count_stats(
        np.full(len(rare_n_preceding), rare_bucket), rare_n_preceding, n_groups
    )
    bigram_stats = _compute_count_stats(middle_ids[indices], n_preceding, n_groups)
    trigram_stats = _compute_count_stats(middle_ids, counts, n_groups)
    word_stats = np.vstack(
        [
            np.bincount(last_ids[indices], minlength=n_groups),
            unigram_stats,
            bigram_stats,
            trigram_stats,
        ]
    )
    word_ids = np.flatnonzero(word_stats.any(axis=0))
    return pa.table(
        [word_ids, *word_stats.take(word_ids, axis=1)], ["word", *_WORD_STATS]
    )


def _compute_count_stats(
    group_ids: np.ndarray, counts: np.ndarray, n_groups: int
) -> np.ndarray:
    """Compute the ``_COUNT_STATS`` of the counts, with one column per group."""
    counts_of_counts = np.bincount(
        (np.minimum(counts, 5) - 1) * n_groups + group_ids, None, 5 * n_groups
    ).reshape(5, n_groups)
    return np.vstack(
        [
            counts_of_counts.sum(axis=0),
            np.bincount(group_ids, counts, n_groups).astype(np.int64),
            counts_of_counts[:4],
        ]
    )


def _summarize_count_stats(count_stats: np.ndarray) -> np.ndarray:
    """Return the total of the counts and how many are 1, 2 and 3+."""
    n, total, n1, n2 = count_stats[:4]
    return np.stack([total, n1, n2, n - n1 - n2])


def _estimate_discounts(count_stats: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams of one order occur one to four times."""
    counts_of_counts = count_stats[2:].astype(float)
    counts = np.arange(1, 4)
    if counts_of_counts.all():
        discounts = (
            counts
            - (counts + 1)
            * counts_of_counts[0]
            / (counts_of_counts[0] + 2 * counts_of_counts[1])
            * counts_of_counts[1:]
            / counts_of_counts[:-1]
        )
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(DEFAULT_DISCOUNTS)


def _backoffs(discounts: np.ndarray, summaries: np.ndarray) -> np.ndarray:
    """Return each context's backoff weight: the probability mass reserved for the next lower order, or 1 if unseen."""
    totals = summaries[0]
    return np.divide(
        discounts[1:] @ summaries[1:],
        totals,
        out=np.ones(len(totals)),
        where=totals > 0,
    )


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, 3)]
