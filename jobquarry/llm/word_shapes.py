"""Tokenization and word-shape features, computed once per distinct token in a batch."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from jobquarry.llm.words import (
    WHITE_SPACE,
    Words,
    distinct_spans,
    hash_spans,
    salted_hash,
    split_words,
)

# These characters are never part of a value, so ``key="value"`` splits into two tokens.
_SEPARATORS = WHITE_SPACE + b"\"'`=,;<>[]{}|!?*"

# Map uppercase letters to "A", digits to "9", and lowercase letters and non-ASCII bytes to "a".
_SHAPES = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)

# One bit per informative character class, plus one shared by all other characters.
_CHAR_CLASS_BITS = np.array(
    [1 << (b"Aa9@.-+(/:_".find(byte) + 1) for byte in range(256)], np.uint64
)


class Tokens(NamedTuple):
    """A tokenized batch; ``features[types[i]]`` holds the hashed features of token ``i``."""

    words: Words
    types: np.ndarray
    features: np.ndarray

    def code_points(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert buffer byte offsets to code point offsets within the texts at ``rows``."""
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self.words.data, np.uint8) >> 6 == 2
        )
        text_starts = self.words.text_starts[rows]
        n_continuation = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return byte_offsets - text_starts - n_continuation


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into tokens, stripping a trailing period or colon and keeping it as a feature."""
    words = split_words(texts, _SEPARATORS)
    bounds = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    types, distinct_tokens = distinct_spans(words.data, bounds, step=2)
    return Tokens(
        words._replace(ends=words.ends - _has_trailing_punctuation(words)),
        types,
        _extract_features(distinct_tokens),
    )


def _has_trailing_punctuation(tokens: Words) -> np.ndarray:
    last_byte = np.frombuffer(tokens.data, np.uint8)[tokens.ends - 1]
    return ((last_byte == ord(".")) | (last_byte == ord(":"))) & (
        tokens.ends - tokens.starts > 1
    )


def _extract_features(tokens: Words) -> np.ndarray:
    has_trailing_punct = _has_trailing_punctuation(tokens)
    starts = tokens.starts
    ends = tokens.ends - has_trailing_punct
    shapes = tokens.data.translate(_SHAPES)
    shape_codes = np.frombuffer(shapes, np.uint8)
    is_run_start = shape_codes != np.roll(shape_codes, 1)
    is_run_start[starts] = True
    run_starts = np.flatnonzero(is_run_start)
    class_bits = _CHAR_CLASS_BITS[shape_codes]
    class_bits[ends[has_trailing_punct]] = 0
    class_masks = np.bitwise_or.reduceat(class_bits, starts)
    columns = [
        hash_spans(tokens.data.lower(), starts, ends),
        hash_spans(tokens.data, starts, np.minimum(starts + 4, ends)),
        hash_spans(shapes, starts, ends),
        hash_spans(
            shape_codes[run_starts].tobytes(),
            *np.searchsorted(run_starts, [starts, ends]),
        ),
        salted_hash(class_masks, np.minimum(2 * np.log2(ends - starts), 10)),
        class_masks,
        has_trailing_punct.astype(np.uint64),
    ]
    return salted_hash(np.column_stack(columns), np.arange(len(columns)))
