"""Detect and redact PII across a corpus in a single scan with no shuffle."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from coread.llm.batches import slice_by_bytes
from coread.llm.columns import row_key, sanitize_text, words
from coread.llm.pii.examples import generate_synthetic_examples
from coread.llm.pii.patterns import Span, sort_spans, find_pattern_spans
from coread.llm.pii.segments import ANCHOR_REGEX, find_candidate_passages
from coread.llm.pii.semi_markov import SemiMarkovTagger
from coread.llm.sampling import bounded_sample
from coread.operators.reshaping import with_struct_fields

SAMPLE_DOCUMENTS = 200
SAMPLE_WORDS = 100

_SPAN_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "by_pattern": pa.bool_(),
    }
)
_PII_RESULT_TYPE = pa.struct(
    {"spans": pa.list_(_SPAN_TYPE), "redacted_text": pa.string()}
)


def fit_tagger(
    documents: DataFrame, sample_size: int = SAMPLE_DOCUMENTS, seed: int = 0
) -> SemiMarkovTagger:
    """Train a tagger on synthetic entities mixed with the first ``SAMPLE_WORDS`` words of up to ``sample_size`` texts.

    If labeled examples are available, use :meth:`SemiMarkovTagger.fit` instead.
    """
    sample = bounded_sample(documents, row_key("text"), sample_size, seed)
    excerpts = sample.select(
        F.slice(words(sanitize_text()), 1, SAMPLE_WORDS)
    ).toArrow()[0]
    return SemiMarkovTagger.fit(
        generate_synthetic_examples(pc.list_flatten(excerpts).to_pylist(), seed=seed)
    )


def detect_pii(documents: DataFrame, tagger: SemiMarkovTagger) -> DataFrame:
    """Add the PII ``spans`` found in each ``text``, and ``redacted_text`` with each span replaced by ``[KIND]``.

    Each span has ``start`` and ``end`` code point offsets, a ``kind``, and ``by_pattern`` (false for tagger spans).
    All pattern matches are kept, and a tagger span is added unless a single match already covers it. Spans
    are sorted by start, then kind; overlapping spans are redacted with a single placeholder.

    A null or empty text has no spans and is left unchanged. Texts are never truncated, duplicate rows
    get identical results, and empty input produces empty output.
    """
    tagger_broadcast = documents.sparkSession.sparkContext.broadcast(tagger)

    @F.arrow_udf(from_arrow_type(_PII_RESULT_TYPE))
    def detect_pii_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _detect_pii_batch(texts[batch_slice], tagger_broadcast.value)
                    for batch_slice in slice_by_bytes(texts)
                ]
            )

    with_spans = with_struct_fields(documents, detect_pii_udf(sanitize_text()))
    return with_spans.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def redact(text: str, spans: Sequence[Span]) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += text[position : span.start], f"[{span.kind.upper()}]"
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _detect_pii_batch(texts: pa.Array, tagger: SemiMarkovTagger) -> pa.Array:
    """Return the PII spans and redacted text for each row. The redacted text is null if no PII is found."""
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, ANCHOR_REGEX)
    ).to_pylist()
    candidate_texts = {row: texts[row].as_py() for row in candidate_rows}
    passages = [
        (row, start, end)
        for row, text in candidate_texts.items()
        for start, end in find_candidate_passages(text)
    ]
    tagger_spans: dict[int, list[Span]] = {row: [] for row in candidate_texts}
    for passage_index, span in (
        tagger.tag([candidate_texts[row][start:end] for row, start, end in passages])
        if passages
        else ()
    ):
        row, offset, _ = passages[passage_index]
        tagger_spans[row].append(
            Span(span.start + offset, span.end + offset, span.kind)
        )

    results: list[tuple] = [((), None)] * len(texts)
    for row, text in candidate_texts.items():
        pattern_spans = find_pattern_spans(text)
        uncovered_spans = _filter_uncovered_spans(tagger_spans[row], pattern_spans)
        if spans := sort_spans([*pattern_spans, *uncovered_spans]):
            results[row] = [
                (*span, span not in uncovered_spans) for span in spans
            ], redact(text, spans)
    return pa.array(results, _PII_RESULT_TYPE)


def _filter_uncovered_spans(
    spans: Sequence[Span], pattern_spans: Sequence[Span]
) -> set[Span]:
    starts = [match.start for match in pattern_spans]
    running_max_ends = [0, *accumulate((match.end for match in pattern_spans), max)]
    return {
        span
        for span in spans
        if running_max_ends[bisect_right(starts, span.start)] < span.end
    }
