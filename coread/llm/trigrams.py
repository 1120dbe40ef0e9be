"""Word trigrams as integer arrays, and the compressed block format used to shuffle them.

Shuffling one Spark row per trigram would take several times the size of the source text. Packing a batch's
trigrams into one block per shard keeps the shuffle about the same size as the text.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coread.llm.batches import WordSpans, split_batches
from coread.storage.scratch import materialize_with_metrics

BOUNDARY_ID = 0
FREQUENT_WORDS = 32_767
# Number of unseen words reserved for smoothing. With only one, a small model would give junk a high probability.
UNSEEN_WORDS = 32_768

# A block starts with its (row count, column count), followed by one (bytes per value, hash count) header per row.
_HEADER = struct.Struct("<BI")
_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class Vocabulary:
    """Maps each word to a unique id: its rank if frequent, or a negative 63-bit hash if rare or unseen.

    Each consecutive repeat of a word is treated as a distinct token. Trigrams alone cannot capture the length
    of such a run, and would score "the" repeated a thousand times as more likely than any prose.

    Only frequent words are stored, so the vocabulary can be broadcast. Their number does not affect any score.
    """

    frequent: pd.Index
    n_distinct: int
    n_words_seen: int

    @classmethod
    def of(cls, texts: DataFrame, frequent_words: int = FREQUENT_WORDS) -> Vocabulary:
        """Build a vocabulary from the word counts of the ``text`` column."""

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hashes = np.concatenate(
                    [
                        _hash_tokens(WordSpans.of(chunk["text"]))
                        for chunk in split_batches([batch])
                    ]
                )
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["word", "n"]
                )

        counts = (
            texts.select("text")
            .mapInArrow(count_words, "word long, n long")
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        counts, metrics = materialize_with_metrics(
            counts, n_distinct=F.count("*"), n_words=F.sum("n")
        )
        frequent = (
            counts.orderBy(F.desc("n"), "word")
            .limit(frequent_words)
            .toArrow()["word"]
            .to_numpy()
        )
        return cls(pd.Index(frequent), metrics["n_distinct"], metrics["n_words"] or 0)

    @property
    def size(self) -> int:
        """The number of model outcomes: all observed words, the boundary token, and the reserved unseen words."""
        return 1 + self.n_distinct + UNSEEN_WORDS

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all word ids, with a boundary id after each text that has words, and the indexes of those texts."""
        words = WordSpans.of(texts)
        hashes = _hash_tokens(words)
        nonempty_indexes = np.flatnonzero(words.per_text)
        ranks = self.frequent.get_indexer(hashes)
        ids = 1 + ranks + (ranks < 0) * (hashes | np.iinfo(np.int64).min)
        return (
            np.insert(ids, np.cumsum(words.per_text[nonempty_indexes]), BOUNDARY_ID),
            nonempty_indexes,
        )

    def trigrams(self, texts: pa.Array) -> np.ndarray:
        """Return four rows (three token ids and the text index), with one column per word and per end of text.

        Each text is padded with the boundary id on both sides. A text without words produces no trigrams.
        """
        ids, nonempty_indexes = self.ids(texts)
        *trigrams, text_indexes = trigrams_at(ids, np.arange(len(ids)))
        return np.stack([*trigrams, nonempty_indexes[text_indexes]])


def trigrams_at(ids: np.ndarray, positions: np.ndarray) -> list[np.ndarray]:
    """Return the trigrams ending at ``positions`` in :meth:`Vocabulary.ids`.

    The result is three arrays of token ids, followed by the number of non-empty texts preceding each trigram.
    """
    previous = ids[positions - 1]
    ends = np.flatnonzero(ids == BOUNDARY_ID)
    return [
        ids[positions - 2] * (previous != BOUNDARY_ID),
        previous,
        ids[positions],
        np.searchsorted(ends, positions),
    ]


def is_rare(ids: np.ndarray) -> np.ndarray:
    return ids < 0


def hash_ngrams(ids: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash of each n-gram, where each column of ``ids`` is one n-gram."""
    hashes = np.zeros(len(ids[0]), np.uint64)
    shifted = np.empty(len(ids[0]), np.uint64)
    for row in ids:
        hashes += row.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
        hashes ^= np.right_shift(hashes, 32, out=shifted)
        hashes *= _HASH_MULTIPLIER
    return hashes.view(np.int64)


def get_bigram_shards(bigrams: Sequence[np.ndarray], n_shards: int) -> np.ndarray:
    """Hash-partition bigrams, co-locating those ending in the same rare word and spreading the rest by both words."""
    first, last = bigrams
    hashes = (first * ~is_rare(last)).view(np.uint64)
    hashes *= _HASH_MULTIPLIER
    hashes += last.view(np.uint64)
    hashes *= _HASH_MULTIPLIER
    # The upper 32 bits are the well-mixed ones. Multiply-shift maps them to a shard without a division.
    hashes >>= 32
    hashes *= n_shards
    hashes >>= 32
    return hashes.astype(np.int32)


def get_shards_by_position(ids: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of the bigram ending at each position in :meth:`Vocabulary.ids`."""
    return get_bigram_shards([np.roll(ids, 1), ids], n_shards)


def get_context_shards(ids: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of the two-word context of the trigram ending at each position in :meth:`Vocabulary.ids`."""
    first, previous = np.roll(ids, 2), np.roll(ids, 1)
    first *= previous != BOUNDARY_ID
    return get_bigram_shards([first, previous], n_shards)


def pack(rows: Sequence[np.ndarray]) -> bytes:
    """Compress a few long integer rows into a block, encoding each byte plane that a row needs separately.

    Negative values are hashes, which would widen the whole row. They are replaced with zero and appended at the end.
    """
    headers, planes, hashes = [_HEADER.pack(len(rows), len(rows[0]))], [], []
    for row in rows:
        hashes.append(row[np.flatnonzero(row < 0)].astype(np.int64, copy=False))
        codes = np.maximum(row, -1) + 1 if len(hashes[-1]) else row
        max_code = int(codes.max(initial=1))
        codes, shifts = codes.astype(np.min_scalar_type(max_code), copy=False), range(
            0, max_code.bit_length(), 8
        )
        headers.append(_HEADER.pack(len(shifts), len(hashes[-1])))
        planes += [(codes >> shift).astype(np.uint8, copy=False) for shift in shifts]
    planes.append(np.concatenate(hashes).view(np.uint8))
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        size=sum(map(len, planes))
    )
    chunks = [
        compressor.compress(plane) + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*headers, *chunks, compressor.flush()])


def unpack_block(block: bytes) -> np.ndarray:
    return _unpack_into(np.empty(_HEADER.unpack_from(block), np.int64), block)


def unpack_blocks(blocks: Iterable[pa.BinaryScalar], n_rows: int) -> np.ndarray:
    """Decompress all non-null blocks and concatenate them column-wise."""
    blocks = [block.as_py() for block in blocks if block.is_valid]
    offsets = np.cumsum([0, *(_HEADER.unpack_from(block)[1] for block in blocks)])
    rows = np.empty((n_rows, offsets[-1]), np.int64)
    for block, start, stop in zip(blocks, offsets, offsets[1:]):
        _unpack_into(rows[:, start:stop], block)
    return rows


def unpack_in_batches(
    blocks: Iterable[pa.BinaryScalar], n_rows: int, n_columns: int
) -> Iterator[np.ndarray]:
    """Apply :func:`unpack_blocks` to batches of whole blocks, about ``n_columns`` wide. The last may be empty."""
    batch, batch_width = [], 0
    for block in (block for block in blocks if block.is_valid):
        batch.append(block)
        batch_width += _HEADER.unpack_from(block.as_buffer())[1]
        if batch_width >= n_columns:
            yield unpack_blocks(batch, n_rows)
            batch, batch_width = [], 0
    yield unpack_blocks(batch, n_rows)


def _unpack_into(rows: np.ndarray, block: bytes) -> np.ndarray:
    offset = _HEADER.size * (1 + len(rows))
    headers = list(_HEADER.iter_unpack(block[_HEADER.size : offset]))
    data = np.frombuffer(zstandard.decompress(block[offset:]), np.uint8)
    n_planes = sum(width for width, _ in headers)
    planes = data[: n_planes * rows.shape[1]].reshape(n_planes, rows.shape[1])
    hashes = data[planes.size :].view(np.int64)
    for row, (width, n_hashes) in zip(rows, headers):
        codes = planes[0].astype(np.min_scalar_type(256**width - 1), copy=False)
        for position in range(1, width):
            codes |= planes[position].astype(codes.dtype) << (8 * position)
        row[:] = codes
        if n_hashes:
            row -= 1
            row[np.flatnonzero(codes == 0)] = hashes[:n_hashes].copy()
        planes, hashes = planes[width:], hashes[n_hashes:]
    return rows


def _hash_tokens(words: WordSpans) -> np.ndarray:
    """Return each word's hash plus its 0-based position in a run of consecutive repeats within its text."""
    hashes = words.hashes()
    lengths = words.per_text[words.per_text > 0]
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[np.cumsum(lengths) - lengths] = False
    repeats = np.flatnonzero(is_repeat)
    hashes[repeats] += repeats - np.maximum.accumulate(
        (repeats - 1) * ~is_repeat[repeats - 1]
    )
    return hashes
