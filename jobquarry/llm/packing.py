"""Packs documents into training sequences using best-fit bin packing with conflict constraints.

Pieces are distributed across roughly equal partitions (the ``lane`` column), and each partition is
packed independently, longest piece first. A hot source is salted across many partitions, while a
small one stays in a single partition so that its pieces can share bins. Open bins are sorted by
remaining capacity and track their sources and duplicate clusters in bitmaps. The search starts at
the tightest bin that fits the piece and continues until it finds a compatible one.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.operators.joins import plan_skew_salts, lookup, shuffle_partitions
from jobquarry.sources.scratch import materialize

# Target pieces per partition. Each wastes about one bin, so larger partitions gain very little.
LANE_PIECES = 20_000

# Sources are split into chunks small enough that each partition gets at least this many, which
# balances partition sizes.
CHUNKS_PER_PARTITION = 40

_PIECE_COLUMNS = ["doc_id", "piece", "start", "n_tokens", "source", "cluster"]
_PACKED_SCHEMA = (
    "doc_id bigint, piece int, start bigint, n_tokens bigint, source string, cluster bigint, "
    "bin_id bigint, bin_offset bigint"
)


def pack_sequences(
    items: DataFrame,
    capacity: int = 2048,
    max_sources: int | None = None,
    apart: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Pack ``items`` (``doc_id, n_tokens, source, cluster``) into bins of ``capacity`` tokens.

    A bin never contains two members of the same duplicate ``cluster`` (an integer), more than
    ``max_sources`` sources, or both sources of a pair in ``apart``. Only documents longer than a
    bin are split, into full-size pieces and a remainder, and no tokens are dropped.

    Returns one row per piece: ``doc_id, piece, start`` (its token offset in the document),
    ``n_tokens, source, cluster, bin_id, bin_offset``. An item with a null or zero token count
    produces one row with 0 tokens and a null bin. A null source counts as a separate source, and a
    null cluster never conflicts. Duplicate rows and null ids are packed like any others. Ties go to
    the older bin.
    """
    if capacity < 1 or (max_sources is not None and max_sources < 1):
        raise ValueError("capacity and max_sources must be at least 1")
    pieces = materialize(_split_into_pieces(items, capacity), "pieces")
    non_empty_pieces = pieces.filter(F.col("n_tokens") > 0)
    n_pieces = non_empty_pieces.count()
    n_partitions = max(1, math.ceil(n_pieces / LANE_PIECES))

    def pack_partition(partition: pa.Table) -> pa.Table:
        tiebreakers = [
            (name, "ascending") for name in ("cluster", "source", "doc_id", "piece")
        ]
        partition = partition.sort_by([("n_tokens", "descending"), *tiebreakers])
        bins, offsets = _pack_best_fit(
            _encode_constraints(partition, apart),
            capacity,
            max_sources or len(partition),
        )
        packed = partition.select(_PIECE_COLUMNS).append_column(
            "bin_id", [bins * n_partitions + partition["lane"]]
        )
        return packed.append_column("bin_offset", [offsets])

    partitioned = _assign_partitions(non_empty_pieces, n_pieces, n_partitions)
    empty_pieces = pieces.filter(F.col("n_tokens") == 0).select(
        *_PIECE_COLUMNS, F.lit(None), F.lit(None)
    )
    return (
        partitioned.groupBy("lane")
        .applyInArrow(pack_partition, _PACKED_SCHEMA)
        .union(empty_pieces)
    )


def _split_into_pieces(items: DataFrame, capacity: int) -> DataFrame:
    """Split items into pieces of at most ``capacity`` tokens.

    ``copy`` numbers duplicate rows so that they can hash to different partitions. Heavily
    duplicated rows are numbered in ranges, which are distributed across all tasks.
    """
    item_counts = items.groupBy(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("length"),
        F.col("source").cast("string").alias("source"),
        F.col("cluster").cast("long").alias("cluster"),
    ).count()
    last_offset = F.greatest(F.col("length") - 1, F.lit(0))
    piece_starts = F.sequence(
        F.lit(0).cast("long"), last_offset, F.lit(capacity).cast("long")
    )
    range_starts = F.sequence(
        F.lit(1).cast("long"), "count", F.lit(LANE_PIECES).cast("long")
    )
    copy_ids = F.sequence("run", F.least(F.col("run") + LANE_PIECES - 1, "count"))
    return (
        item_counts.withColumn("run", F.explode(range_starts))
        .repartition(shuffle_partitions(items), *item_counts.columns, "run")
        .withColumn("copy", F.explode(copy_ids))
        .select("*", F.posexplode(piece_starts).alias("piece", "start"))
        .withColumn(
            "n_tokens", F.least(F.col("length") - F.col("start"), F.lit(capacity))
        )
        .select(*_PIECE_COLUMNS, "copy")
    )


def _assign_partitions(
    pieces: DataFrame, n_pieces: int, n_partitions: int
) -> DataFrame:
    """Assign each source's chunks to partitions (``lane``) round-robin, from a hashed offset."""
    n_chunks = F.ceil(F.count("*") * CHUNKS_PER_PARTITION / LANE_PIECES).alias(
        "n_hands"
    )
    skew_salts = plan_skew_salts(pieces, ["source"], n_pieces)
    with_chunk_counts = lookup(
        pieces, pieces.groupBy("source").agg(n_chunks), ["source"], "inner", skew_salts
    )
    first_partition = F.pmod(F.xxhash64("source"), F.lit(n_partitions))
    chunk_id = F.pmod(F.xxhash64(*_PIECE_COLUMNS, "copy"), F.col("n_hands"))
    return with_chunk_counts.select(
        *_PIECE_COLUMNS, ((first_partition + chunk_id) % n_partitions).alias("lane")
    )


def _encode_constraints(
    partition: pa.Table, apart: Sequence[tuple[str, str]]
) -> list[tuple[int, int, int, int]]:
    """Encode each piece as its size, source bit, bitmap of conflicting sources and cluster bit.

    Only clusters with multiple pieces in the partition need a bit.
    """
    source_bits = {
        name: 1 << i
        for i, name in enumerate(pc.unique(partition["source"]).to_pylist())
    }
    conflict_masks = dict.fromkeys(source_bits, 0)
    for a, b in apart:
        if a in source_bits and b in source_bits:
            conflict_masks[a] |= source_bits[b]
            conflict_masks[b] |= source_bits[a]
    cluster_counts = pc.value_counts(partition["cluster"].drop_null()).to_pylist()
    repeated_clusters = [
        entry["values"] for entry in cluster_counts if entry["counts"] > 1
    ]
    cluster_bits = {cluster: 1 << i for i, cluster in enumerate(repeated_clusters)}
    columns = (
        partition[name].to_pylist() for name in ("n_tokens", "source", "cluster")
    )
    return [
        (
            size,
            source_bits[source],
            conflict_masks[source],
            cluster_bits.get(cluster, 0),
        )
        for size, source, cluster in zip(*columns)
    ]


class _Bin(NamedTuple):
    """A bin that sorts by remaining capacity, then by creation order."""

    room: int
    number: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """An index of the bins with remaining capacity, stored in sorted buckets.

    Bucket 0 holds the bins that can accept another source. Bins at the source limit are indexed
    under each source they contain, so a search never scans bins that the limit rules out.
    """

    def __init__(self, max_sources: int) -> None:
        self._max_sources = max_sources
        self._shelves: dict[int, list[_Bin]] = defaultdict(list)

    def add(self, open_bin: _Bin) -> None:
        for bucket in self._shelves_of(open_bin.sources):
            insort(bucket, open_bin)

    def take(
        self, lower_bound: _Bin, source: int, conflict_mask: int, cluster: int
    ) -> _Bin | None:
        """Remove and return the first compatible bin at or after ``lower_bound``, if any."""
        best_bin = None
        for bucket in (self._shelves[source.bit_length()], self._shelves[0]):
            end = bisect_left(bucket, best_bin) if best_bin else len(bucket)
            for index in range(bisect_left(bucket, lower_bound), end):
                if not (
                    bucket[index].clusters & cluster
                    or bucket[index].sources & conflict_mask
                ):
                    best_bin = bucket[index]
                    break
        if best_bin:
            for bucket in self._shelves_of(best_bin.sources):
                del bucket[bisect_left(bucket, best_bin)]
        return best_bin

    def _shelves_of(self, source_mask: int) -> Iterator[list[_Bin]]:
        if source_mask.bit_count() < self._max_sources:
            yield self._shelves[0]
            return
        while source_mask:
            yield self._shelves[source_mask.bit_length()]
            source_mask ^= 1 << source_mask.bit_length() - 1


def _pack_best_fit(
    pieces: list[tuple[int, int, int, int]], capacity: int, max_sources: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the pieces by best fit and return the bin id and offset of each."""
    open_bins = _OpenBins(max_sources)
    assignments = []
    n_bins = 0
    previous_piece = selected_bin = None
    for piece in pieces:
        size, source, conflict_mask, cluster = piece
        # Bins that reject a piece also reject identical ones, so resume from the last selected bin.
        lower_bound = (
            selected_bin if cluster and piece == previous_piece else _Bin(size, 0)
        )
        selected_bin = open_bins.take(
            lower_bound, source, conflict_mask, cluster
        ) or _Bin(capacity, n_bins)
        remaining, bin_id, source_mask, cluster_mask = selected_bin
        previous_piece = piece
        n_bins = max(n_bins, bin_id + 1)
        assignments.append((bin_id, capacity - remaining))
        if remaining > size:
            open_bins.add(
                _Bin(
                    remaining - size,
                    bin_id,
                    source_mask | source,
                    cluster_mask | cluster,
                )
            )
    bins, offsets = np.array(assignments, np.int64).T
    return bins, offsets
