"""Pack documents into fixed-length token sequences using bounded-space best-fit bin packing.

Each partition tokenizes its documents as a stream and keeps a bounded number of windows (bins) open. Each piece
goes to the window with the tightest fit. If none fits and the limit is reached, the fullest window is emitted.
Only windows still open at the end of a partition are shuffled; their pieces are then repacked
in descending order of length.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from coread.llm.columns import sanitize_text
from coread.llm.tokens import ID_TYPE, encoder_for, read_tokenizer_json
from coread.storage.scratch import materialize_with_metrics

SEQUENCE_LENGTH = 1024
OPEN_WINDOWS = 256
LEFTOVERS_PER_MERGE = 1024
SEQUENCES_PER_BATCH = 512

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(_PIECE_TYPE),
        "is_leftover": pa.bool_(),
    }
)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass(slots=True)
class Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_leftover: bool = False


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    sequence_length: int = SEQUENCE_LENGTH,
    open_windows: int = OPEN_WINDOWS,
    end_id: int = 0,
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the tokens into training sequences, one per row.

    Each row has a unique ``sequence_id``, ``n_tokens``, the token ``ids`` as little-endian unsigned 32-bit
    integers, and the source ``pieces`` (see :func:`explode_pieces`). The ids are padded to ``sequence_length``
    unless the token count is a power of two, which trains well unpadded. A document is split only if it
    exceeds the sequence length, giving full sequences plus one remainder.

    A null or empty text produces only ``end_id``. Rows are not deduplicated, and a null ``doc_id`` is preserved.
    Ties between windows go to the oldest. Other columns are ignored, and empty input produces no sequences.
    The first pass is materialized so that sequence ids stay stable if an executor is lost.

    :param tokenizer_file: see :func:`~coread.llm.tokens.read_tokenizer_json`. Only the driver needs access to it.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer_json(tokenizer_file)
    )

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = encoder_for(tokenizer_broadcast.value)
        end_token = np.array([end_id], ID_TYPE)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.concatenate([encoder.encode(text.as_py()), end_token])
                for start in range(0, len(ids), sequence_length):
                    yield Piece(
                        doc_id,
                        start,
                        len(ids),
                        ids[start : start + sequence_length].copy(),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _windows_to_batches(
            pack_best_fit(tokenize_and_split(batches), sequence_length, open_windows),
            2 * TaskContext.get().partitionId(),
        )

    def merge_leftovers(key: tuple[pa.Scalar], windows: pa.Table) -> pa.Table:
        pieces = sorted(
            _iter_pieces(windows.sort_by("sequence_id")),
            key=lambda piece: -len(piece.ids),
        )
        merged = pack_best_fit(pieces, sequence_length, open_windows=len(pieces))
        return pa.Table.from_batches(
            _windows_to_batches(merged, 2 * key[0].as_py() + 1), _SEQUENCE_SCHEMA
        )

    schema = from_arrow_schema(_SEQUENCE_SCHEMA)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    packed, metrics = materialize_with_metrics(
        texts.mapInArrow(pack_partition, schema), n_left=F.count_if("is_leftover")
    )
    merge_key = F.pmod(
        F.xxhash64("sequence_id"),
        F.lit(max(math.ceil(metrics["n_left"] / LEFTOVERS_PER_MERGE), 1)),
    )
    leftover_groups = (
        packed.where("is_leftover").withColumn("merge", merge_key).groupBy("merge")
    )
    sequences = packed.where(~F.col("is_leftover")).unionByName(
        leftover_groups.applyInArrow(merge_leftovers, schema)
    )

    n_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    padded = F.rpad(
        "ids",
        F.lit(sequence_length * ID_TYPE.itemsize),
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    ids = F.when(F.bit_count(n_tokens) == 1, F.col("ids")).otherwise(padded)
    return sequences.select(
        "sequence_id", n_tokens.alias("n_tokens"), ids.alias("ids"), "pieces"
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its token ``ids`` and ``length``.

    ``offset`` is the piece's position in ``sequence_id``; ``start`` is its position in the ``doc_tokens`` of ``doc_id``.
    """

    def with_ids(piece: Column) -> Column:
        byte_offset, n_bytes = (
            ID_TYPE.itemsize * piece[name].cast("int") for name in ("offset", "length")
        )
        return piece.withField("ids", F.substr("ids", byte_offset + 1, n_bytes))

    return sequences.select("sequence_id", F.inline(F.transform("pieces", with_ids)))


def compute_piece_checksums(sequences: DataFrame) -> DataFrame:
    """Return an index with one row per piece, replacing the token ids with their CRC-32 checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    pieces = explode_pieces(sequences)
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int
) -> Iterator[Window]:
    """Pack pieces by best fit, yielding windows as they close and then any still open, marked as leftovers."""
    remaining_capacity = attrgetter("room")
    windows: list[Window] = []
    for piece in pieces:
        best_fit_index = bisect_left(windows, len(piece.ids), key=remaining_capacity)
        if best_fit_index < len(windows):
            window = windows.pop(best_fit_index)
        else:
            if len(windows) >= open_windows and len(piece.ids) < capacity:
                yield windows.pop(0)
            window = Window(capacity)
        window.pieces.append(piece)
        window.room -= len(piece.ids)
        if window.room:
            insort(windows, window, key=remaining_capacity)
        else:
            yield window
    for window in windows:
        window.is_leftover = True
        yield window


def _windows_to_batches(
    windows: Iterable[Window], id_prefix: int
) -> Iterator[pa.RecordBatch]:
    """Convert windows to Arrow batches, with ``id_prefix`` in the upper 32 bits to keep sequence ids unique."""
    rows = (
        _window_to_row(window, sequence_id)
        for sequence_id, window in enumerate(windows, start=id_prefix << 32)
    )
    while batch_rows := list(islice(rows, SEQUENCES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)


def _window_to_row(window: Window, sequence_id: int) -> dict:
    offsets = accumulate((len(piece.ids) for piece in window.pieces), initial=0)
    return {
        "sequence_id": sequence_id,
        "ids": b"".join(piece.ids for piece in window.pieces),
        "pieces": [
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
            for piece, offset in zip(window.pieces, offsets)
        ],
        "is_leftover": window.is_leftover,
    }


def _iter_pieces(sequences: pa.Table) -> Iterator[Piece]:
    for sequence in sequences.to_pylist():
        ids = np.frombuffer(sequence["ids"], ID_TYPE)
        for piece in sequence["pieces"]:
            yield Piece(
                piece["doc_id"],
                piece["start"],
                piece["doc_tokens"],
                ids[piece["offset"] :][: piece["length"]],
            )
