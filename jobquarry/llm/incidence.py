"""Builds the document by n-gram incidence matrix, pruned to what a similarity join needs.

Documents are hash-partitioned into row blocks, and shingles into column blocks. Each row block
pre-aggregates its shingle counts, so even a shingle that occurs in every document produces at most
one entry per block. The column blocks sum the counts and return the shingles that occur more than
once. The others cannot contribute to any intersection and only count towards the set size.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from jobquarry.llm.tables import DOC_KEY, DOC_KEY_FIELDS
from jobquarry.llm.words import (
    RollingHasher,
    to_blobs,
    to_list_array,
    sizes_to_bounds,
    expand_row_indices,
    from_blobs,
    mix64,
    row_sums,
    run_bounds,
    slice_batches,
    split_words,
)
from jobquarry.operators.joins import lookup, shuffle_partitions

ROW_BLOCK_BYTES = 4 << 20
ROW_BLOCKS_PER_COLUMN_BLOCK = 2

_KEY_COUNTS_SCHEMA = "row_block int, column_block int, keys binary, counts binary"
_ROW_SCHEMA = (
    f"{DOC_KEY_FIELDS}, n_shingles bigint, digest binary, "
    "rarest array<bigint>, n_core bigint, n_shared bigint, shared binary"
)


def build_incidence_rows(texts: DataFrame, n: int, threshold: Fraction) -> DataFrame:
    """Return one row per text, with its shingle set's size ``n_shingles`` and 128-bit ``digest``.

    The other columns support prefix filtering (Xiao et al., 2008). With shingles ordered by
    ascending frequency, two sets that reach ``threshold`` must share a shingle between the
    ``rarest`` prefix of the larger and the first ``n_core`` of the smaller. Both prefix lengths
    are derived from the set size. ``rarest`` excludes shingles unique to the text. When it is
    non-empty, ``shared`` holds all ``n_shared`` hashes that may also occur in other texts.
    """
    row_bytes = F.col("size")
    n_copies = F.col("count")
    # Duplicate rows hash to the same block, but two copies suffice to mark their shingles shared.
    capped_copies = F.least(n_copies, F.lit(2)).cast("int")
    grouped = texts.groupBy(
        *DOC_KEY, (F.octet_length("text").cast("long") + 64).alias("size")
    )
    byte_aggs = (
        F.sum(row_bytes * n_copies),
        F.sum(row_bytes * capped_copies),
        F.max(row_bytes * (n_copies - capped_copies)),
    )
    total_bytes, capped_bytes, max_excess_bytes = (
        grouped.count().agg(*byte_aggs).first()
    )
    if (max_excess_bytes or 0) <= ROW_BLOCK_BYTES:
        return _rows_by_block(texts, total_bytes or 0, n, threshold)

    text = F.explode(F.array_repeat("text", capped_copies)).alias("text")
    capped_texts = texts.groupBy(*DOC_KEY, "text").count().select(*DOC_KEY, text)
    rows = _rows_by_block(capped_texts, capped_bytes, n, threshold)
    return lookup(texts.select(DOC_KEY), rows.dropDuplicates(DOC_KEY), DOC_KEY)


def _rows_by_block(
    texts: DataFrame, n_bytes: int, n: int, threshold: Fraction
) -> DataFrame:
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_row_blocks = max(parallelism, math.ceil(n_bytes / ROW_BLOCK_BYTES))
    n_column_blocks = math.ceil(n_row_blocks / ROW_BLOCKS_PER_COLUMN_BLOCK)

    def count_keys(block: pa.Table) -> pa.Table:
        keys = np.sort(_short_keys(_shingle_sets(block, n)[0], n_column_blocks))
        key_bounds = run_bounds(keys)
        keys = keys[key_bounds[:-1]]
        bounds = run_bounds(keys >> 32)
        return pa.table(
            {
                "row_block": pa.repeat(block["row_block"][0], len(bounds) - 1),
                "column_block": (keys[bounds[:-1]] >> 32).astype(np.int32),
                "keys": to_blobs(keys.astype(np.uint32), bounds),
                "counts": to_blobs(np.diff(key_bounds).astype(np.uint32), bounds),
            }
        )

    def build_block_rows(block: pa.Table, repeated_keys: pa.Table) -> pa.Table:
        hashes, bounds = _shingle_sets(block, n)
        levels = _lookup_frequency_levels(
            _short_keys(hashes, n_column_blocks), repeated_keys
        )
        rows = _build_reduced_rows(hashes, bounds, levels, threshold)
        return pa.table(
            {"doc_id": block["doc_id"], "text_hash": block["text_hash"], **rows}
        )

    row_block = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(n_row_blocks)).cast(
        "int"
    )
    blocks = _group_by_block(texts.withColumn("row_block", row_block), "row_block")
    key_counts = _group_by_block(
        blocks.applyInArrow(count_keys, _KEY_COUNTS_SCHEMA), "column_block"
    )
    repeated_keys = _group_by_block(
        key_counts.applyInArrow(_filter_repeated_keys, _KEY_COUNTS_SCHEMA), "row_block"
    )
    return blocks.cogroup(repeated_keys).applyInArrow(build_block_rows, _ROW_SCHEMA)


def _group_by_block(df: DataFrame, block: str) -> GroupedData:
    """Group by block, partitioning blocks round-robin. Hashing so few keys would cause skew."""
    return df.repartitionById(shuffle_partitions(df), block).groupBy(block)


def _shingle_sets(block: pa.Table, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text, and their row bounds."""
    shingle_sets, sizes = [], []
    for batch in slice_batches(block.to_batches()):
        words = split_words(batch["text"], lower=True)
        word_bounds = words.bounds
        n_words = np.diff(word_bounds)
        n_shingles = np.where(n_words > 0, np.maximum(n_words - n + 1, 1), 0)
        rows, positions = expand_row_indices(n_shingles)
        starts = word_bounds[rows] + positions
        hashes = RollingHasher(words.hashes()).runs(
            starts, starts + np.minimum(n_words, n)[rows]
        )
        bounds = sizes_to_bounds(n_shingles)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = (positions == 0) | (hashes != np.roll(hashes, 1))
        shingle_sets.append(hashes[is_first])
        sizes.append(row_sums(is_first, bounds))
    return np.concatenate(shingle_sets), sizes_to_bounds(np.concatenate(sizes))


def _short_keys(hashes: np.ndarray, n_column_blocks: int) -> np.ndarray:
    """Build keys with the column block in the high half and 32 hash bits in the low half.

    Collisions only overestimate a shingle's frequency, which costs time but not correctness.
    """
    return (hashes >> 32) * np.uint64(n_column_blocks) >> 32 << 32 | hashes & 0xFFFFFFFF


def _filter_repeated_keys(tallies: pa.Table) -> pa.Table:
    """Keep a column block's repeated keys, replacing each count with 8 * log2(total count)."""
    keys, bounds = from_blobs(tallies["keys"], np.uint32)
    sorted_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = sorted_keys.astype(np.uint32)
    key_bounds = run_bounds(sorted_keys >> 32)
    totals = row_sums(from_blobs(tallies["counts"], np.uint32)[0][order], key_bounds)
    levels = np.empty(len(keys), np.uint8)
    levels[order] = np.repeat(
        np.minimum(8 * np.log2(totals), 255).astype(np.uint8), np.diff(key_bounds)
    )
    repeated_indices = np.flatnonzero(levels)
    bounds = np.searchsorted(repeated_indices, bounds)
    return pa.table(
        {
            "row_block": tallies["row_block"],
            "column_block": tallies["column_block"],
            "keys": to_blobs(keys[repeated_indices], bounds),
            "counts": to_blobs(levels[repeated_indices], bounds),
        }
    ).filter(np.diff(bounds) > 0)


def _lookup_frequency_levels(keys: np.ndarray, repeated_keys: pa.Table) -> np.ndarray:
    """Look up each key's log-scaled frequency in ``repeated_keys``; 0 if it occurs only once."""
    low_bits, bounds = from_blobs(repeated_keys["keys"], np.uint32)
    high_bits = np.repeat(
        repeated_keys["column_block"].to_numpy().astype(np.uint64), np.diff(bounds)
    )
    levels = np.append(from_blobs(repeated_keys["counts"], np.uint8)[0], np.uint8(0))
    return levels[pd.Index(high_bits << 32 | low_bits).get_indexer(keys)]


def _build_reduced_rows(
    hashes: np.ndarray, bounds: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> dict[str, np.ndarray | pa.Array]:
    sizes = np.diff(bounds)
    n_shared = row_sums(levels > 0, bounds)

    def compute_prefix_lengths(overlap_ratio: Fraction) -> np.ndarray:
        min_overlap = -(-sizes * overlap_ratio.numerator // overlap_ratio.denominator)
        return np.clip(n_shared - min_overlap + 1, 0, n_shared)

    prefix_lengths = compute_prefix_lengths(threshold)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    shared_indices = np.flatnonzero((levels > 0) & (prefix_lengths > 0)[rows])
    shared_hashes = hashes[
        shared_indices[
            np.argsort(
                rows[shared_indices] << 8 | levels[shared_indices], kind="stable"
            )
        ]
    ]
    shared_bounds = np.searchsorted(shared_indices, bounds)
    prefix_rows, positions = expand_row_indices(prefix_lengths)
    prefix_hashes = shared_hashes[shared_bounds[prefix_rows] + positions].view(np.int64)
    digests = np.column_stack(
        [row_sums(hashes, bounds), row_sums(mix64(hashes), bounds)]
    )
    return {
        "n_shingles": sizes,
        "digest": to_blobs(digests.ravel(), 2 * np.arange(len(bounds))),
        "rarest": to_list_array(prefix_hashes, sizes_to_bounds(prefix_lengths)),
        "n_core": compute_prefix_lengths(2 * threshold / (1 + threshold)),
        "n_shared": n_shared,
        "shared": to_blobs(shared_hashes, shared_bounds),
    }
