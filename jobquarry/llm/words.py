"""Vectorized splitting and hashing of Arrow text batches, without a Python object per word.

A ragged array is stored as flat values plus ``bounds``: row ``i`` is ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\x0b\x0c\r"

# Limits memory use: NumPy's temporary arrays take tens of bytes per byte of text.
SLICE_BYTES = 1 << 20

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """The words in a batch of texts, stored as byte ranges in a shared buffer."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def bounds(self) -> np.ndarray:
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", n_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with roughly ``n_bytes`` of text each."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(run_bounds(sizes_to_bounds(sizes)[:-1] // n_bytes)):
            yield batch.slice(start, end - start)


def build_text_buffer(
    texts: pa.Array, before: str = "", after: str = ""
) -> tuple[bytes, np.ndarray]:
    """Wrap each text in ``before`` and ``after``; return one UTF-8 buffer and the text bounds."""
    delimiters = [pa.scalar(part, pa.large_string()) for part in (before, after, "")]
    large_strings = texts.cast(pa.large_string()).fill_null("")
    wrapped = pc.binary_join_element_wise(delimiters[0], large_strings, *delimiters[1:])
    bounds = sizes_to_bounds(pc.binary_length(wrapped).to_numpy())
    return wrapped.buffers()[2].to_pybytes()[: bounds[-1]], bounds


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
) -> Words:
    """Split texts into words on ASCII ``separators``, which must include the newline character.

    ``lower`` lowercases A-Z only. Every text in the buffer is terminated by a newline.
    """
    data, text_starts = build_text_buffer(texts, after="\n")
    data = data.lower() if lower else data
    is_word_byte = bytes(byte not in separators for byte in range(256))
    bounds = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(is_word_byte), bool), prepend=False)
    )
    return Words(data, text_starts, bounds[0::2], bounds[1::2])


def distinct_spans(
    data: bytes, bounds: np.ndarray, step: int = 1
) -> tuple[np.ndarray, Words]:
    """Dictionary-encode every ``step``-th span and return the indices and distinct values."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    spans = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
    encoded = (spans if step == 1 else spans[::step]).dictionary_encode()
    offsets = sizes_to_bounds(pc.binary_length(encoded.dictionary).to_numpy())
    values = encoded.dictionary.buffers()[2].to_pybytes()[: offsets[-1]]
    return encoded.indices.to_numpy(), Words(values, offsets, offsets[:-1], offsets[1:])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def salted_hash(values: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Hash each value with a small integer salt."""
    return mix64(values + salts.astype(np.uint64) * GOLDEN_GAMMA)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = salted_hash(
        uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], -lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    rows, chunk_indices = expand_row_indices(n_extra_chunks)
    spans = long_spans[rows]
    offsets = 8 * (chunk_indices + 1)
    chunks = (
        uint64_view[starts[spans] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offsets, 8)]
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + row_sums(salted_hash(chunks, offsets), sizes_to_bounds(n_extra_chunks))
    )
    return hashes


class RollingHasher:
    """Hashes any slice of a sequence of hashes in constant time using polynomial prefix sums."""

    def __init__(self, hashes: np.ndarray) -> None:
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))
        self.sums = sizes_to_bounds(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA))
        )
        self.shifts = np.cumprod(np.full(len(hashes) + 1, inverse))

    def part(
        self, starts: np.ndarray, ends: np.ndarray, origin: np.ndarray
    ) -> np.ndarray:
        """Return each slice's contribution to a sequence hash at offset ``starts - origin``."""
        return (self.sums[ends] - self.sums[starts]) * self.shifts[origin]

    def runs(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return mix64(self.part(starts, ends, starts))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    totals = np.cumsum(sizes)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def expand_row_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's row index and position within its row, given the row sizes."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - np.repeat(sizes_to_bounds(sizes)[:-1], sizes)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(sizes_to_bounds(values)[bounds])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each row into a single binary value, which Spark transfers much faster than a list."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`to_blobs` into values and bounds."""
    values = np.frombuffer(b"".join(blobs.to_pylist()), dtype)
    return (
        values,
        sizes_to_bounds(pc.binary_length(blobs).to_numpy()) // values.itemsize,
    )
