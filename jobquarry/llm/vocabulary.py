"""Unigram vocabularies: subword pieces and their log probabilities, stored in a trie."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pandas as pd

DEFAULT_VOCABULARY_FILE = "piece_bpe_32k.model"

# Byte fallback: an out-of-vocabulary byte gets the rarest piece's log probability minus this.
FALLBACK_PENALTY = 10.0

# Costs are quantized to multiples of this so that sums are exact and ties compare equal.
COST_UNIT = 2.0**-16


def load_pieces(path: str | None = None) -> dict[bytes, float]:
    """Load pieces and log probabilities from a SentencePiece ``.model`` or a ``.tiktoken`` file.

    Unigram models provide their own probabilities. BPE vocabularies only provide ranks, so their
    probabilities are derived from Zipf's law. ``path`` defaults to ``DEFAULT_VOCABULARY_FILE`` in
    the directory given by the ``TOKENIZER_DIR`` environment variable.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
    if path.endswith(".tiktoken"):
        lines = sorted(
            map(bytes.split, Path(path).read_bytes().splitlines()), key=_parse_rank
        )
        return _zipf_log_probs([base64.b64decode(piece) for piece, _ in lines])

    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {
        model.id_to_piece(i).replace("▁", " ").encode(): model.get_score(i)
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }
    scores_are_ranks = all(score.is_integer() for score in scores.values())
    return _zipf_log_probs(list(scores)) if scores_are_ranks else scores


def _parse_rank(line: list[bytes]) -> int:
    return int(line[1])


def _zipf_log_probs(ranked_pieces: list[bytes]) -> dict[bytes, float]:
    normalizer = sum(1 / rank for rank in range(1, len(ranked_pieces) + 1))
    return {
        piece: -math.log(rank * normalizer)
        for rank, piece in enumerate(ranked_pieces, 1)
    }


class Vocabulary:
    """A byte-level trie of vocabulary pieces that supports vectorized traversal.

    Costs are complex numbers: negative log probability plus ``1j`` per token. NumPy orders complex
    numbers by real part first, so the minimum cost selects the most likely segmentation, with ties
    going to the one with the fewest tokens.
    """

    DEAD, ROOT = 0, 1

    def __init__(self, pieces: Mapping[bytes, float]) -> None:
        fallback_score = min(pieces.values(), default=0.0) - FALLBACK_PENALTY
        edges: dict[int, int] = {}
        costs: dict[int, complex] = {}
        self.joinable = np.zeros(1 << 16, bool)
        for piece, score in (
            {bytes([b]): fallback_score for b in range(256)} | dict(pieces)
        ).items():
            state = self.ROOT
            for byte in piece:
                state = edges.setdefault(state << 8 | byte, len(edges) + 2)
            costs[state] = round(-score / COST_UNIT) * COST_UNIT + 1j
            self.joinable[[a << 8 | b for a, b in zip(piece, piece[1:])]] = True
        self.edges = edges
        self._edge_index = pd.Index(list(edges))
        self.costs = np.full(len(edges) + 2, np.inf, complex)
        self.costs[list(costs)] = list(costs.values())

    def follow(self, edges: np.ndarray) -> np.ndarray:
        """Return the next state for each ``state << 8 | byte`` edge, or ``DEAD`` if none exists."""
        indices = self._edge_index.get_indexer(edges)
        return np.where(indices < 0, self.DEAD, indices + 2)
