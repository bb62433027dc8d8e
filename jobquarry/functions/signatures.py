"""Similarity search's two kernels, which run NumPy on Arrow batches inside the tasks.

Both take hashed n-grams and the bucket weights, as those are a third the size of finished vectors.
"""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_BITS = 256

# A key spells out this many draws, each of which names a column in this many bits. Buckets beyond
# that number share columns, which only blurs the order.
_MINHASHES_PER_KEY = 7
_MINHASH_BITS = 9
_SEED = 42


def lsh_signature(hashed: Column, idf: Sequence[float], n_keys: int) -> Column:
    """``struct<keys, sketch>`` of a text whose TF-IDF vector is not zero.

    A key lists weighted MinHash draws, each of which picks a bucket with a chance in proportion to
    its squared weight (Moulton and Jiang, 2018), so like vectors tend to have keys that begin
    alike. The sketch has one bit per random hyperplane (Charikar, 2002), so the share of bits in
    which two sketches differ estimates the angle between their vectors.
    """
    bucket_weights = np.array(idf)
    width = min(len(idf), 1 << _MINHASH_BITS)

    @F.pandas_udf("keys array<bigint>, sketch array<bigint>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        random = np.random.default_rng(_SEED)
        luck = 1 / random.standard_exponential(
            (n_keys, _MINHASHES_PER_KEY, width), np.float32
        )
        planes = random.standard_normal((width, SKETCH_BITS), dtype=np.float32)
        for texts in batches:
            buckets = np.concatenate(texts.values)
            cells = (
                np.repeat(np.arange(len(texts)) * width, texts.map(len))
                + buckets % width
            )
            sums = np.bincount(cells, bucket_weights[buckets], len(texts) * width)
            vectors = sums.reshape(-1, width).astype(np.float32)
            squares = vectors**2
            keys = np.zeros((n_keys, len(texts)), np.int64)
            for key, draw in np.ndindex(luck.shape[:2]):
                keys[key] = keys[key] << _MINHASH_BITS | (
                    squares * luck[key, draw]
                ).argmax(axis=1)
            sketches = np.packbits(vectors @ planes > 0, axis=1).view(np.int64)
            yield pd.DataFrame({"keys": list(keys.T), "sketch": list(sketches)})

    return sign(hashed)


def hamming_distance(a: Column, b: Column) -> Column:
    """The number of bits in which two sketches differ."""
    words = range(SKETCH_BITS // 64)
    return reduce(operator.add, (F.bit_count(a[i].bitwiseXOR(b[i])) for i in words))


def tfidf_cosine_similarity(a: Column, b: Column, idf: Sequence[float]) -> Column:
    """The cosine of the TF-IDF vectors of two hashed texts, neither of which may be zero.

    With a new pair in every row, nothing can be prepared once, and the built-in array functions
    take more than ten times as long as this.
    """
    bucket_weights = np.array(idf)
    width = len(bucket_weights)

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        def unit_entries(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
            """The cells in use of the matrix with one unit vector per text, and their values."""
            offsets = np.repeat(np.arange(len(texts)) * width, texts.map(len))
            cells, counts = np.unique(
                offsets + np.concatenate(texts.values), return_counts=True
            )
            weights = counts * bucket_weights[cells % width]
            return (
                cells,
                weights
                / np.sqrt(np.bincount(cells // width, weights**2))[cells // width],
            )

        (cells, values), (other_cells, other_values) = unit_entries(left), unit_entries(
            right
        )
        shared, i, j = np.intersect1d(
            cells, other_cells, assume_unique=True, return_indices=True
        )
        return pd.Series(
            np.bincount(shared // width, values[i] * other_values[j], len(left))
        )

    return compare(a, b)
