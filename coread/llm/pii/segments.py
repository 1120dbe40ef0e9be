"""Generate candidate PII segments and extract their span-level features.

A candidate has a bounded token count, lies on a single line, and either contains a digit, an at sign or an
access key prefix, or closely follows a cue word such as a title. Text far from these anchors has no candidates,
so only the passages around anchors are tokenized.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np

from coread.llm.batches import SpanHasher, mix64
from coread.llm.pii.patterns import LUHN_DOUBLED

MAX_TOKENS = 16
MAX_GAPS = 7
MAX_CUE_DISTANCE = 4
PASSAGE_MARGIN = 120
# Non-numeric tokens at least this long use only their prefix as the word feature.
LONG_TOKEN, PREFIX_LENGTH = 16, 4
FEATURE_BITS = 18

TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Sr", "Sra")
# Cues are case-insensitive and also match as the suffix of an identifier such as api_key.
CUES = (*TITLES, "name", "password", "passwd", "token", "key", "secret", "bearer")
# Prefixes of cloud access key ids, which do not always contain a digit.
KEY_PREFIXES = ("AKIA", "ASIA")
# Must behave the same in Python's and Arrow's regex engines.
ANCHOR_REGEX = rf"[0-9@]|[\[(]at[\])]|(?:\b|_)(?P<cue>(?i:{'|'.join(CUES)}))\b|\b(?:{'|'.join(KEY_PREFIXES)})[A-Z]{{16}}\b"

_ANCHOR_PATTERN = re.compile(ANCHOR_REGEX, re.ASCII)
_TOKEN_PATTERN = re.compile(r"[^\W_]+|\S")
_REST_OF_WORD_PATTERN = re.compile(r"\S*")
_NO_GAP, _SPACE, _LINE_BREAK = range(3)


class _TokenFeatures(NamedTuple):
    """Token-level attributes used to build segment features. The first three fields are hashes."""

    word: int
    shape: int
    outline: int
    is_word: bool
    is_plain: bool
    has_letter: bool
    has_capital: bool
    exceeds_byte: bool
    may_start: bool
    may_end: bool


def find_candidate_passages(text: str) -> Iterator[tuple[int, int]]:
    """Yield disjoint text ranges that cover all anchors, with a margin for their candidates and context."""
    start, end, position = 0, 0, 0
    while anchor := _ANCHOR_PATTERN.search(text, position):
        word_start = max(
            position,
            *(text.rfind(separator, position, anchor.start()) for separator in " \n"),
        )
        position = _REST_OF_WORD_PATTERN.match(text, anchor.end()).end()
        if word_start - PASSAGE_MARGIN > end:
            if end:
                yield start, end
            start = word_start - PASSAGE_MARGIN
        end = position + PASSAGE_MARGIN
    if end:
        yield start, end


class Segments:
    """Passages concatenated into one token sequence, each enclosed by two sentinel tokens.

    Segments are represented as arrays of start (inclusive) and stop (exclusive) token indices.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        self.text = "".join(f"\n\0\n{text}\n\0\n" for text in texts)
        self.offsets = np.cumsum([3, *(len(text) + 6 for text in texts)])
        matches = list(_TOKEN_PATTERN.finditer(self.text))
        self.starts, self.ends = np.array([match.span() for match in matches]).T
        self.borders = np.searchsorted(self.starts, self.offsets - 2)
        vocabulary: dict[str, int] = {}
        token_ids = [
            vocabulary.setdefault(match[0], len(vocabulary)) for match in matches
        ]
        self._tokens = tokens = _TokenFeatures(
            *np.array(
                [_extract_token_features(token) for token in vocabulary], np.int64
            ).T[:, token_ids]
        )

        code_points = np.frombuffer(self.text.encode("utf-32-le"), np.uint32)
        follows_newline = (
            np.diff(_prefix_sums(code_points == ord("\n"))[self.starts], prepend=0) > 0
        )
        self._gaps = np.where(
            follows_newline,
            _LINE_BREAK,
            np.where(self.starts > np.roll(self.ends, 1), _SPACE, _NO_GAP),
        )
        self._shapes, self._outlines = (
            SpanHasher(mix64(3 * feature_hashes + self._gaps))
            for feature_hashes in tokens[1:3]
        )
        self._counts = _TokenFeatures(*map(_prefix_sums, tokens))
        self._n_gaps = _prefix_sums(np.where(follows_newline, MAX_GAPS + 1, self._gaps))

        is_digit = (code_points >= ord("0")) & (code_points <= ord("9"))
        digits = code_points[is_digit].astype(int) - ord("0")
        parity = np.arange(len(digits)) % 2
        doubled = np.take(LUHN_DOUBLED, digits)
        self._n_digits = _prefix_sums(is_digit)
        self._luhn_sums = np.array(
            [
                _prefix_sums(np.where(parity == doubled_parity, doubled, digits))
                for doubled_parity in (0, 1)
            ]
        )

        matches = _ANCHOR_PATTERN.finditer(self.text)
        anchors = [
            (max(match.start(), match.start("cue")), bool(match["cue"]))
            for match in matches
        ]
        positions, is_cue = np.array(anchors, int).reshape(-1, 2).T
        anchor_indices = np.searchsorted(self.ends, positions, "right")
        self._n_marks = _prefix_sums(
            np.bincount(anchor_indices[is_cue == 0], minlength=len(self))
        )
        self._n_cues = _prefix_sums(
            np.bincount(anchor_indices[is_cue == 1], minlength=len(self))
        )

    def __len__(self) -> int:
        return len(self.starts)

    def candidates(
        self, start_range: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose first token is in ``start_range``, ordered by start index."""
        valid_starts = np.arange(*start_range.indices(len(self)))[
            self._tokens.may_start[start_range] > 0
        ]
        stop = (valid_starts[:, None] + np.arange(1, MAX_TOKENS + 1)).ravel()
        start = np.repeat(valid_starts, MAX_TOKENS)[stop < len(self)]
        stop = stop[stop < len(self)]
        contains_anchor = self._n_marks[stop] > self._n_marks[start]
        follows_cue = (
            self._n_cues[start] > self._n_cues[np.maximum(start - MAX_CUE_DISTANCE, 0)]
        )
        within_gap_limit = self._n_gaps[stop] - self._n_gaps[start + 1] <= MAX_GAPS
        is_candidate = (
            (contains_anchor | follows_cue)
            & within_gap_limit
            & (self._tokens.may_end[stop - 1] > 0)
        )
        return start[is_candidate], stop[is_candidate]

    def features(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return one row of hashed feature indices per segment."""
        templates = [
            *self._span_features(start, stop),
            *self._context_features(start, stop),
        ]
        hashes = np.empty((len(templates), len(start)), np.uint64)
        for index, components in enumerate(templates):
            hashes[index] = index
            for component in components:
                hashes[index] = mix64(
                    hashes[index] * np.uint64(1_000_003) + component.astype(np.uint64)
                )
        return (hashes.T >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)

    def _span_features(
        self, start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        tokens, last = self._tokens, stop - 1
        span_counts = _TokenFeatures(
            *(prefix_sums[stop] - prefix_sums[start] for prefix_sums in self._counts)
        )
        digit_start = self._n_digits[self.starts[start]]
        digit_stop = self._n_digits[self.ends[last]]
        n_digits = np.minimum(digit_stop - digit_start, 24)
        has_letter = span_counts.has_letter > 0
        parity = digit_stop % 2
        luhn_sum = (
            self._luhn_sums[parity, digit_stop] - self._luhn_sums[parity, digit_start]
        )
        is_card_sized = (n_digits >= 13) & (n_digits <= 19) & ~has_letter
        n_gaps = self._n_gaps[stop] - self._n_gaps[start + 1]
        length_bucket = np.minimum(
            np.log2(self.ends[last] - self.starts[start]).astype(int), 5
        )
        coarse_shape = tokens.outline[start], self._outlines(start + 1, stop)
        return [
            (tokens.shape[start], self._shapes(start + 1, stop)),
            coarse_shape,
            (*coarse_shape, span_counts.exceeds_byte > 0),
            (n_digits, has_letter),
            (is_card_sized, is_card_sized & (luhn_sum % 10 == 0)),
            (stop - start, n_gaps),
            (
                length_bucket,
                n_digits > 0,
                has_letter,
                span_counts.has_capital > 0,
                n_gaps > 0,
            ),
            (np.minimum(span_counts.is_plain, 3), np.minimum(n_gaps, 3)),
            (tokens.shape[start], tokens.shape[start + 1], self._gaps[start + 1]),
            (tokens.shape[last], tokens.shape[last - 1], self._gaps[last]),
            (tokens.word[start],),
            (tokens.word[last],),
        ]

    def _context_features(
        self, start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        tokens, gaps = self._tokens, self._gaps
        after_stop = np.minimum(stop + 1, len(self) - 1)
        previous_word_index = self._word_before(start)
        return [
            (gaps[start], tokens.outline[start - 1]),
            (gaps[start], tokens.outline[start - 1], tokens.outline[start]),
            (
                gaps[start],
                tokens.outline[start - 1],
                gaps[start - 1],
                tokens.outline[start - 2],
            ),
            (gaps[stop], tokens.outline[stop]),
            (gaps[stop], tokens.outline[stop], tokens.outline[stop - 1]),
            (
                gaps[stop],
                tokens.outline[stop],
                gaps[after_stop],
                tokens.outline[after_stop],
            ),
            (tokens.word[previous_word_index],),
            (tokens.word[previous_word_index], tokens.outline[start]),
            (tokens.word[self._word_before(previous_word_index)],),
            (tokens.word[stop],),
        ]

    def _word_before(self, token_index: np.ndarray) -> np.ndarray:
        """Return the index of the previous word, skipping punctuation but going back at most ``MAX_CUE_DISTANCE`` tokens."""
        previous_index = np.maximum(token_index - 1, 0)
        for _ in range(MAX_CUE_DISTANCE - 1):
            previous_index = previous_index - (
                self._tokens.is_word[previous_index] == 0
            )
        return previous_index


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums of ``values``, followed by the total."""
    return np.concatenate([[0], np.cumsum(values)])


@lru_cache(maxsize=1 << 16)
def _extract_token_features(token: str) -> _TokenFeatures:
    is_number = token.isascii() and token.isdigit()
    is_word = token.isalnum()
    is_long = len(token) >= LONG_TOKEN
    if is_number:
        coarse_shape, length_bucket = "9", min(len(token), 20)
    elif is_word and is_long and not (token.isalpha() and token[1:].islower()):
        coarse_shape, length_bucket = "long A9" if token.isupper() else "long a9", min(
            len(token).bit_length(), 6
        )
    elif token.isalpha():
        coarse_shape, length_bucket = (
            "a"
            if token.islower()
            else "Aa" if token.istitle() else "A" if token.isupper() else "aA"
        ), 0
    elif is_word:
        coarse_shape, length_bucket = "a9", len(token).bit_length()
    else:
        coarse_shape, length_bucket = token, 0
    shape = f"{coarse_shape} {length_bucket}"
    word = (
        token[:PREFIX_LENGTH]
        if is_long and not is_number
        else token.lower() if token.isalpha() else shape
    )
    hashes = (crc32(text.encode()) for text in (word, shape, coarse_shape))
    return _TokenFeatures(
        *hashes,
        is_word=is_word or token == "\0",
        is_plain=coarse_shape == "a",
        has_letter=is_word and not is_number,
        has_capital=token != token.lower(),
        exceeds_byte=is_number and int(token[:4]) > 255,
        may_start=is_word or token in "+(",
        may_end=is_word or token in "=!",
    )
