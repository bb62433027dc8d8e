"""Count unigram tokens with dynamic programming over a trie of distinct pre-tokens.

The best segmentation of a word's first ``n`` bytes does not depend on what follows, so words with a
common prefix share that work. Each task inserts the distinct pre-tokens of its texts into a trie,
computes one forward score per node and stores the token count at the terminal nodes. A text's token
count is then a sum of lookups, and no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from jobquarry.llm.tables import text_or_empty
from jobquarry.llm.vocabulary import Vocabulary
from jobquarry.llm.words import (
    Words,
    distinct_spans,
    row_sums,
    slice_batches,
    build_text_buffer,
)

# Bytes of text per trie. Larger values share more prefixes but use more memory.
TRIE_BYTES = 4 << 20

# Vectorizing a trie level with fewer pre-tokens than this is not worth NumPy's overhead.
MIN_LEVEL_WIDTH = 8


def count_tokens(
    docs: DataFrame,
    pieces: Mapping[bytes, float],
    leading_space: bool = True,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id, n_tokens, log_prob`` for the most likely segmentation of each full text.

    ``pieces`` come from ``vocabulary.load_pieces``. Out-of-vocabulary bytes are one token each,
    and ties go to the segmentation with fewer tokens. ``leading_space`` prepends a space to each
    text, as SentencePiece does. The columns in ``keep`` are passed through.

    Returns one row per input row, even for null or duplicate ids. Null and empty texts have no
    tokens.
    """
    vocabulary = Vocabulary(pieces)
    prefix = " " if leading_space else ""
    passthrough_cols = ["doc_id", *keep]

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, n_bytes=TRIE_BYTES):
            data, text_starts = build_text_buffer(batch["text"], prefix)
            boundaries = _pretoken_bounds(data, text_starts, vocabulary)
            pretoken_ids, distinct_pretokens = distinct_spans(data, boundaries)
            costs = _terminal_costs(distinct_pretokens, vocabulary)[pretoken_ids]
            totals = row_sums(costs, np.searchsorted(boundaries, text_starts))
            totals[np.diff(text_starts) == len(prefix)] = 0
            result = batch.select(passthrough_cols).append_column(
                "n_tokens", totals.imag.astype(np.int64)
            )
            yield result.append_column("log_prob", 0.0 - totals.real)

    schema = docs.select(passthrough_cols).schema.toNullable()
    schema.add("n_tokens", "long").add("log_prob", "double")
    return docs.select(*passthrough_cols, text_or_empty().alias("text")).mapInArrow(
        count_batch_tokens, schema
    )


def _pretoken_bounds(
    data: bytes, text_starts: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return pre-token boundaries, splitting between bytes that are not adjacent in any piece.

    These splits cannot change the segmentation. With typical vocabularies, they fall before each
    space and around digits and punctuation.
    """
    byte_values = np.frombuffer(data, np.uint8).astype(np.uint16)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.joinable[byte_values[:-1] << 8 | byte_values[1:]]
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)


def _terminal_costs(pretokens: Words, vocabulary: Vocabulary) -> np.ndarray:
    """Return the minimum cost of each pre-token, building and scoring the trie level by level.

    Each node tracks its partial piece matches: ``states[j]`` is the vocabulary state after the
    node's last ``j`` bytes, and ``prefix_costs[j]`` is the forward score of its ``j``-th ancestor.
    """
    byte_values = np.frombuffer(pretokens.data, np.uint8)
    terminal_costs = np.zeros(len(pretokens.starts), complex)
    pretoken_ids = np.arange(len(terminal_costs))
    offsets = pretokens.starts
    nodes = np.zeros(len(pretoken_ids), np.int64)
    states = np.full((1, 1), Vocabulary.ROOT)
    prefix_costs = np.zeros((1, 1), complex)
    while len(pretoken_ids) >= MIN_LEVEL_WIDTH:
        nodes, edges = pd.factorize(nodes << 8 | byte_values[offsets])
        parents, last_bytes = edges >> 8, edges & 255
        states = states[:, parents]
        prefix_costs = prefix_costs[:, parents]
        is_active = states != Vocabulary.DEAD
        states[is_active] = vocabulary.follow((states << 8 | last_bytes)[is_active])
        forward_scores = (prefix_costs + vocabulary.costs[states]).min(axis=0)

        has_active_state = states.any(axis=1)
        states = np.vstack(
            [np.full(len(edges), Vocabulary.ROOT), states[has_active_state]]
        )
        prefix_costs = np.vstack([forward_scores, prefix_costs[has_active_state]])
        has_next = offsets + 1 < pretokens.ends[pretoken_ids]
        terminal_costs[pretoken_ids[~has_next]] = forward_scores[nodes[~has_next]]
        pretoken_ids = pretoken_ids[has_next]
        offsets = offsets[has_next] + 1
        nodes = nodes[has_next]

    for pretoken_id, start, node in zip(pretoken_ids, offsets, nodes):
        partial_matches = list(
            zip(states[:, node].tolist(), prefix_costs[:, node].tolist())
        )
        suffix = pretokens.data[start : pretokens.ends[pretoken_id]]
        terminal_costs[pretoken_id] = _score_remaining_branch(
            suffix, partial_matches, vocabulary
        )
    return terminal_costs


def _score_remaining_branch(
    suffix: bytes, partial_matches: list[tuple[int, complex]], vocabulary: Vocabulary
) -> complex:
    """Apply the :func:`_terminal_costs` recurrence along one remaining, possibly very long, branch."""
    for byte in suffix:
        partial_matches = [
            (next_state, prefix_cost)
            for state, prefix_cost in partial_matches
            if (next_state := vocabulary.edges.get(state << 8 | byte))
        ]
        totals = (
            prefix_cost + vocabulary.costs.item(state)
            for state, prefix_cost in partial_matches
        )
        partial_matches.insert(
            0, (Vocabulary.ROOT, min(totals, key=lambda cost: (cost.real, cost.imag)))
        )
    return partial_matches[0][1]
