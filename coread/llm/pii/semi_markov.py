"""A semi-Markov conditional random field (Sarawagi and Cohen 2004) over candidate segments.

A segmentation splits a text into single outside (non-entity) tokens and candidate segments labelled with an
entity kind. Its score is the sum of the entities' feature weights and the transition weights between adjacent
labels. Training maximizes the conditional likelihood of the gold segmentations, and decoding finds the
highest-scoring one, so boundaries and kinds are always predicted jointly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from coread.llm.batches import group_indices
from coread.llm.pii.patterns import KINDS, Span
from coread.llm.pii.segments import FEATURE_BITS, Segments

EPOCHS = 2
TRAIN_BATCH_SIZE = 100
LEARNING_RATE = 0.3
SCORING_BATCH_TOKENS = 4096
# The label index for non-entity tokens follows those of the entity kinds.
OUTSIDE_LABEL = len(KINDS)

Example = tuple[str, Sequence[Span]]


class _ViterbiPath(NamedTuple):
    """The highest-scoring path ending in a given entity, with ``before`` as its backpointer."""

    score: float
    first: int
    stop: int
    kind: int
    before: _ViterbiPath | None


@dataclass(frozen=True)
class SemiMarkovTagger:
    """An entity tagger. ``weights`` has shape (hashed features, kinds) and ``transitions`` (labels, labels)."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, examples: Sequence[Example], epochs: int = EPOCHS) -> SemiMarkovTagger:
        """Train with AdaGrad on short texts and their gold spans. Non-candidate spans are labelled as outside."""
        tagger = cls(
            np.zeros((1 << FEATURE_BITS, len(KINDS)), np.float32),
            np.zeros((OUTSIDE_LABEL + 1, OUTSIDE_LABEL + 1)),
        )
        weight_sq_grads = np.ones_like(tagger.weights)
        transition_sq_grads = np.ones_like(tagger.transitions)
        for start in [*range(0, len(examples), TRAIN_BATCH_SIZE)] * epochs:
            lattice = Lattice(examples[start : start + TRAIN_BATCH_SIZE])
            _, weight_grads, transition_grads = lattice.likelihood(tagger)
            weight_sq_grads[lattice.used] += weight_grads**2
            transition_sq_grads += transition_grads**2
            tagger.weights[lattice.used] += (
                LEARNING_RATE * weight_grads / np.sqrt(weight_sq_grads[lattice.used])
            )
            tagger.transitions[:] += (
                LEARNING_RATE * transition_grads / np.sqrt(transition_sq_grads)
            )
        return tagger

    def tag(self, texts: Sequence[str]) -> Iterator[tuple[int, Span]]:
        """Yield ``(text index, span)`` for each entity in the best segmentation of each text."""
        segments = Segments(texts)
        path = self._best_path(self._promising(segments))
        while path.before:
            text_idx = int(np.searchsorted(segments.borders, path.first, "right")) - 1
            offset = segments.offsets[text_idx]
            start = int(segments.starts[path.first] - offset)
            end = int(segments.ends[path.stop - 1] - offset)
            yield text_idx, Span(start, end, KINDS[path.kind])
            path = path.before

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return a score matrix of shape (segments, kinds)."""
        return sum(self.weights.take(column, axis=0) for column in features.T)

    def _promising(self, segments: Segments) -> Iterator[_ViterbiPath]:
        """Yield scored candidate entities in order, pruning those that cannot beat the outside label in any context."""
        max_entry_gain = (self.transitions - self.transitions[:, [OUTSIDE_LABEL]]).max(
            axis=0
        )
        max_exit_gain = (self.transitions - self.transitions[OUTSIDE_LABEL]).max(axis=1)
        for start in range(0, len(segments), SCORING_BATCH_TOKENS):
            first, stop = segments.candidates(
                slice(start, start + SCORING_BATCH_TOKENS)
            )
            scores = self.scores(segments.features(first, stop))
            for segment, kind in zip(
                *np.nonzero(
                    scores + (max_entry_gain + max_exit_gain)[:OUTSIDE_LABEL] > 0
                )
            ):
                yield _ViterbiPath(
                    float(scores[segment, kind]),
                    first[segment],
                    stop[segment],
                    kind,
                    None,
                )

    def _best_path(self, entities: Iterator[_ViterbiPath]) -> _ViterbiPath:
        """Run Viterbi decoding. Consecutive outside tokens score zero, so only entities need to be visited."""

        def exit_score(path: _ViterbiPath) -> float:
            return path.score + self.transitions[path.kind, OUTSIDE_LABEL]

        best_finished, active = _ViterbiPath(0.0, 0, 0, OUTSIDE_LABEL, None), []
        for first, candidates in groupby(entities, key=attrgetter("first")):
            best_finished = max(
                [best_finished, *(path for path in active if path.stop < first)],
                key=exit_score,
            )
            active = [path for path in active if path.stop >= first]
            adjacent = [
                (path.score, path.kind, path) for path in active if path.stop == first
            ]
            predecessors = [
                (exit_score(best_finished), OUTSIDE_LABEL, best_finished),
                *adjacent,
            ]
            for entity in candidates:
                options = (
                    (score + self.transitions[label, entity.kind], path)
                    for score, label, path in predecessors
                )
                score, backpointer = max(options, key=lambda option: option[0])
                active.append(
                    entity._replace(score=score + entity.score, before=backpointer)
                )
        return max([best_finished, *active], key=exit_score)


class Lattice:
    """All possible segmentations of a batch of examples, together with the gold segmentation."""

    def __init__(self, examples: Sequence[Example]) -> None:
        segments = Segments([text for text, _ in examples])
        self.first, self.stop = segments.candidates()
        self.features = segments.features(self.first, self.stop)
        self.used, self._feature_of = np.unique(
            self.features.ravel(), return_inverse=True
        )

        # Position i is the start of token i. Each example lies between two consecutive boundary tokens.
        self._origins = segments.borders[:-1] + 1
        self._goals = segments.borders[1:] - 1
        self._example_of = np.repeat(
            np.arange(len(examples)), np.diff(segments.borders)
        )
        depths = np.arange(len(segments)) - segments.borders[self._example_of]
        self._layers = [
            positions for depth, positions in group_indices(depths) if depth
        ]
        self._starting = {
            depth - 1: candidates
            for depth, candidates in group_indices(depths[self.first])
        }

        bounds = zip(
            segments.starts[self.first].tolist(), segments.ends[self.stop - 1].tolist()
        )
        candidate_by_span = {span: idx for idx, span in enumerate(bounds)}
        self._true = np.zeros((len(self.first), len(KINDS)))
        labels = np.full(len(segments), OUTSIDE_LABEL)
        is_start = depths > 0
        for (_, spans), offset in zip(examples, segments.offsets.tolist()):
            for span in spans:
                if (
                    idx := candidate_by_span.get(
                        (span.start + offset, span.end + offset)
                    )
                ) is not None:
                    self._true[idx, KINDS.index(span.kind)] = 1
                    labels[self.first[idx] : self.stop[idx]] = KINDS.index(span.kind)
                    is_start[self.first[idx] + 1 : self.stop[idx]] = False
        self._true_transitions = np.zeros((OUTSIDE_LABEL + 1, OUTSIDE_LABEL + 1))
        np.add.at(
            self._true_transitions, (np.roll(labels, 1)[is_start], labels[is_start]), 1
        )

    def likelihood(
        self, tagger: SemiMarkovTagger
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the gold log-likelihood and its gradients with respect to the ``used`` weights and the transitions."""
        scores = tagger.scores(self.features).astype(float)
        transitions = tagger.transitions
        alpha, alpha_next = self._forward(scores, transitions)
        beta, beta_next = self._backward(scores, transitions)
        log_partition = beta[self._origins, OUTSIDE_LABEL]
        log_norm = log_partition[self._example_of, None]
        marginals = np.exp(
            (alpha_next - log_norm)[self.first, :OUTSIDE_LABEL]
            + scores
            + beta[self.stop, :OUTSIDE_LABEL]
        )
        alpha_max = np.nan_to_num(alpha.max(axis=1, keepdims=True), neginf=0)
        expected_counts = (
            np.exp(alpha - alpha_max).T
            @ np.exp(beta_next + alpha_max - log_norm)
            * np.exp(transitions)
        )
        transition_grads = self._true_transitions - expected_counts
        transition_grads[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
        residuals = np.repeat(
            (self._true - marginals).T, self.features.shape[1], axis=1
        )
        weight_grads = np.column_stack(
            [
                np.bincount(self._feature_of, residual, len(self.used))
                for residual in residuals
            ]
        )
        gold_score = np.sum(self._true * scores) + np.sum(
            self._true_transitions * transitions
        )
        return gold_score - log_partition.sum(), weight_grads, transition_grads

    def _forward(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp of prefix scores at each position, by last label and by next label."""
        log_sums = alpha, alpha_next = np.full(
            (2, len(self._example_of), OUTSIDE_LABEL + 1), -np.inf
        )
        for depth, positions in enumerate(self._layers):
            alpha[positions, OUTSIDE_LABEL] = (
                alpha_next[positions - 1, OUTSIDE_LABEL] if depth else 0
            )
            alpha_next[positions] = _log_matmul(alpha[positions], transitions)
            if (candidates := self._starting.get(depth)) is not None:
                ends = self.stop[candidates]
                prefix_scores = (
                    alpha_next[self.first[candidates], :OUTSIDE_LABEL]
                    + scores[candidates]
                )
                alpha[ends, :OUTSIDE_LABEL] = np.logaddexp(
                    alpha[ends, :OUTSIDE_LABEL], prefix_scores
                )
        return log_sums

    def _backward(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the log-sum-exp of suffix scores at each position, by previous label and by first label."""
        log_sums = beta, beta_next = np.full(
            (2, len(self._example_of), OUTSIDE_LABEL + 1), -np.inf
        )
        for depth, positions in reversed(list(enumerate(self._layers))):
            beta_next[positions, OUTSIDE_LABEL] = beta.take(
                positions + 1, axis=0, mode="clip"
            )[:, OUTSIDE_LABEL]
            beta_next[self._goals, OUTSIDE_LABEL] = 0
            if (candidates := self._starting.get(depth)) is not None:
                starts, group_offsets = np.unique(
                    self.first[candidates], return_index=True
                )
                suffix_scores = (
                    scores[candidates] + beta[self.stop[candidates], :OUTSIDE_LABEL]
                )
                beta_next[starts, :OUTSIDE_LABEL] = np.logaddexp.reduceat(
                    suffix_scores, group_offsets
                )
            beta[positions] = _log_matmul(beta_next[positions], transitions.T)
        return log_sums


def _log_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply two matrices, with both the inputs and the result in log space."""
    row_max = rows.max(axis=1, keepdims=True)
    return np.log(np.exp(rows - row_max) @ np.exp(matrix)) + row_max
