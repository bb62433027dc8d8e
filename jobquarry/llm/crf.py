"""Linear-chain conditional random field (CRF) for span tagging (Lafferty et al., 2001).

States use BIO encoding: 0 is outside any span, ``2k + 1`` begins a span of the k-th kind and
``2k + 2`` continues it. Every sequence implicitly starts and ends in state 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from jobquarry.llm.word_shapes import Tokens, tokenize
from jobquarry.llm.words import expand_row_indices, run_bounds

# Relative positions of the tokens whose features contribute to a token's emission score.
CONTEXT_OFFSETS = (0, -2, -1, 1)

TRAIN_BATCH_SIZE = 64

# Drop rarer features so the model learns token shapes instead of overfitting to its examples.
MIN_FEATURE_COUNT = 4


class Span(NamedTuple):
    """A labelled text span in code point offsets, end exclusive."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Crf:
    """A trained CRF model.

    ``weights[c, f, s]`` is the weight of feature ``f`` at ``CONTEXT_OFFSETS[c]`` for state ``s``.
    The last feature index is reserved for out-of-vocabulary features and has zero weight.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def tag(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield ``(row, span)`` for every span on each text's Viterbi path."""
        tokens = tokenize(texts)
        bounds = tokens.words.bounds
        states = decode_best_path(self.emissions(tokens), bounds, self.transitions)
        tagged = np.flatnonzero(states)
        rows = np.searchsorted(bounds, tagged, "right") - 1
        kinds = (states[tagged] - 1) // 2
        is_span_start = (states[tagged] % 2 == 1) | (tagged == bounds[rows])
        is_span_start |= (states[tagged - 1] - 1) // 2 != kinds
        span_bounds = run_bounds(np.cumsum(is_span_start))
        first = span_bounds[:-1]
        last = span_bounds[1:] - 1
        byte_offsets = [
            tokens.words.starts[tagged[first]],
            tokens.words.ends[tagged[last]],
        ]
        starts, ends = tokens.code_points(rows[first], np.array(byte_offsets)).tolist()
        for row, kind, start, end in zip(
            rows[first].tolist(), kinds[first], starts, ends
        ):
            yield row, Span(self.kinds[kind], start, end)

    def emissions(self, tokens: Tokens) -> np.ndarray:
        """Return emission scores with shape ``(n_states, n_tokens)``."""
        feature_ids = pd.Index(self.features).get_indexer(tokens.features.ravel())
        columns = feature_ids.reshape(tokens.features.shape).T
        scores = np.zeros((len(tokens.types), len(self.transitions)), np.float32)
        for weights, neighbours in zip(self.weights, _neighbour_types(tokens)):
            by_type = np.vstack(
                [sum(weights.take(ids, axis=0) for ids in columns), weights[-1]]
            )
            scores += by_type.take(neighbours, axis=0)
        return np.ascontiguousarray(scores.T)


def _neighbour_types(tokens: Tokens) -> Iterator[np.ndarray]:
    """Yield the neighbouring token types for each context offset, with -1 outside the text."""
    lengths = np.diff(tokens.words.bounds)
    rows, positions = expand_row_indices(lengths)
    for offset in CONTEXT_OFFSETS:
        in_bounds = (
            positions >= -offset if offset <= 0 else positions < lengths[rows] - offset
        )
        yield np.where(in_bounds, np.roll(tokens.types, -offset), -1)


def decode_best_path(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the exact Viterbi states of all texts, pruning tokens that cannot be in a span.

    The best path leaves state 0 only for a segment that scores higher than staying there. Prefix
    sums of an upper bound on that gain prune nearly all tokens of ordinary text, and the
    remaining segments are decoded as one batch.
    """
    relative_transitions = transitions - transitions[0, 0]
    max_incoming = relative_transitions[:, 1:].max(axis=0).astype(np.float32)
    gains = (emissions[1:] + max_incoming[:, None]).max(
        axis=0, initial=-1e6
    ) - emissions[0]
    prefix_sums = np.append(0.0, np.cumsum(gains, dtype=np.float64))
    max_gains = (
        np.maximum.accumulate(prefix_sums[::-1])[-2::-1]
        - np.minimum.accumulate(prefix_sums)[:-1]
    )
    candidates = np.flatnonzero(max_gains + relative_transitions[:, 0].max() > -1e-3)

    text_ids = np.searchsorted(bounds, candidates, "right")
    segment_bounds = run_bounds(candidates - np.arange(len(candidates)) + text_ids)
    states = np.zeros(len(gains), np.int64)
    states[candidates] = viterbi(
        emissions[:, candidates].T, segment_bounds, transitions
    )
    return states


def _steps(bounds: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each time step, ordered by descending sequence length."""
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    starts = bounds[order]
    return [starts[:n] + position for position, n in enumerate(n_active)]


def viterbi(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run Viterbi decoding on a batch of sequences. ``emissions`` has one row per token."""
    steps = _steps(bounds)
    path_scores = emissions.astype(np.float64)
    path_scores[bounds[:-1]] += transitions[0]
    for idx in steps[1:]:
        path_scores[idx] += (path_scores[idx - 1, :, None] + transitions).max(axis=1)
    states = (path_scores + transitions[:, 0]).argmax(axis=1)
    for idx in reversed(steps[1:]):
        states[idx - 1] = (path_scores[idx - 1] + transitions.T[states[idx]]).argmax(
            axis=1
        )
    return states


def train_crf(
    texts: Sequence[str],
    spans: Sequence[Sequence[Span]],
    epochs: int = 6,
    learning_rate: float = 0.2,
) -> Crf:
    """Train a CRF by maximising the spans' conditional likelihood with AdaGrad, in input order."""
    kinds = tuple(sorted({span.kind for text_spans in spans for span in text_spans}))
    tokens = tokenize(pa.array(texts, pa.string()))
    gold = _gold_states(tokens, spans, kinds)
    unique_features, counts = np.unique(
        tokens.features[tokens.types], return_counts=True
    )
    features = unique_features[counts >= MIN_FEATURE_COUNT]
    feature_ids = pd.Index(features).get_indexer(tokens.features.ravel())
    width = tokens.features.shape[1]
    ids_by_type = np.append(feature_ids, np.full(width, len(features))).reshape(
        -1, width
    )
    vocab_size = len(features) + 1
    n_states = 2 * len(kinds) + 1
    active_ids = np.hstack(
        [
            ids_by_type[types] + c * vocab_size
            for c, types in enumerate(_neighbour_types(tokens))
        ]
    )

    weights = np.zeros((len(CONTEXT_OFFSETS) * vocab_size, n_states))
    transitions = np.zeros((n_states, n_states))
    weight_accum = np.full_like(weights, 1e-2)
    transition_accum = np.full_like(transitions, 1e-2)
    bounds = np.unique(tokens.words.bounds)
    for batch_start in list(range(0, len(bounds) - 1, TRAIN_BATCH_SIZE)) * epochs:
        batch_bounds = bounds[batch_start : batch_start + TRAIN_BATCH_SIZE + 1]
        batch = slice(batch_bounds[0], batch_bounds[-1])
        emission_grad, transition_grad = _compute_gradients(
            weights[active_ids[batch]].sum(axis=1),
            batch_bounds - batch_bounds[0],
            transitions,
            gold[batch],
        )
        codes, unique_ids = pd.factorize(active_ids[batch].ravel())
        weight_grad = np.column_stack(
            [
                np.bincount(codes, np.repeat(grad, active_ids.shape[1]))
                for grad in emission_grad.T
            ]
        )
        weight_accum[unique_ids] += weight_grad**2
        weights[unique_ids] += (
            learning_rate * weight_grad / np.sqrt(weight_accum[unique_ids])
        )
        weights[vocab_size - 1 :: vocab_size] = 0
        transition_accum += transition_grad**2
        transitions += learning_rate * transition_grad / np.sqrt(transition_accum)
    weight_tensor = weights.reshape(len(CONTEXT_OFFSETS), vocab_size, n_states).astype(
        np.float32
    )
    return Crf(kinds, features, weight_tensor, transitions)


def _gold_states(
    tokens: Tokens, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
) -> np.ndarray:
    """Encode spans as one BIO state per token. A token belongs to a span if they overlap."""
    bounds = tokens.words.bounds
    rows = expand_row_indices(np.diff(bounds))[0]
    starts, ends = tokens.code_points(
        rows, np.array([tokens.words.starts, tokens.words.ends])
    )
    states = np.zeros(len(rows), np.int64)
    for row, text_spans in enumerate(spans):
        idx = np.arange(bounds[row], bounds[row + 1])
        for span in text_spans:
            span_tokens = idx[(starts[idx] < span.end) & (ends[idx] > span.start)]
            states[span_tokens] = 2 * kinds.index(span.kind) + 2
            states[span_tokens[:1]] -= 1
    return states


def _compute_gradients(
    emissions: np.ndarray, bounds: np.ndarray, transitions: np.ndarray, gold: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute emission and transition gradients with the forward-backward algorithm.

    Each log-likelihood gradient is the observed count minus the expected count.
    """
    exp_emit = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_trans = np.exp(transitions)
    steps = _steps(bounds)
    first_tokens = bounds[:-1]
    last_tokens = bounds[1:] - 1
    observed = np.eye(len(exp_trans))[gold]

    forward = _normalize_rows(exp_emit * exp_trans[0])
    backward = np.tile(exp_trans[:, 0], (len(gold), 1))
    for idx in steps[1:]:
        forward[idx] = _normalize_rows(forward[idx - 1] @ exp_trans * exp_emit[idx])
    for idx in reversed(steps[1:]):
        backward[idx - 1] = _normalize_rows(
            (exp_emit[idx] * backward[idx]) @ exp_trans.T
        )
    emission_grad = observed - _normalize_rows(forward * backward)

    prev_forward = np.roll(forward, 1, axis=0)
    prev_observed = np.roll(observed, 1, axis=0)
    prev_forward[first_tokens] = prev_observed[first_tokens] = np.eye(len(exp_trans))[0]
    suffix_scores = exp_emit * backward
    suffix_scores /= (prev_forward @ exp_trans * suffix_scores).sum(
        axis=1, keepdims=True
    )
    transition_grad = prev_observed.T @ observed - exp_trans * (
        prev_forward.T @ suffix_scores
    )
    transition_grad[:, 0] += emission_grad[last_tokens].sum(axis=0)
    return emission_grad, transition_grad


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
