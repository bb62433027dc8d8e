"""Packing preserves all tokens, satisfies all constraints, and selects the best-fit bin."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from jobquarry.llm import packing
from jobquarry.llm.packing import pack_sequences
from tests.compare import assert_same_rows
from tests.llm.corpus import table

ITEMS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def brute_force_best_fit(
    pieces: list[tuple], capacity: int, max_sources: int
) -> list[int]:
    bins, assignments = [], []
    for piece in pieces:
        size, source_mask, conflict_mask, cluster_mask = piece
        candidates = [
            (remaining, bin_id)
            for bin_id, bin_pieces in enumerate(bins)
            if (remaining := capacity - sum(other[0] for other in bin_pieces)) >= size
            and len({source_mask, *(other[1] for other in bin_pieces)}) <= max_sources
            and not any(
                other[1] & conflict_mask or other[3] & cluster_mask
                for other in bin_pieces
            )
        ]
        assignments.append(min(candidates)[1] if candidates else len(bins))
        bins += [[]] if not candidates else []
        bins[assignments[-1]].append(piece)
    return assignments


@pytest.mark.parametrize("max_sources", [1, 2, 3, 9])
@pytest.mark.parametrize("seed", range(10))
def test_best_fit_matches_brute_force(seed, max_sources):
    rng = random.Random(seed)
    conflict_masks = {1: 2, 2: 1, 4: 0, 8: 0}
    pieces = [
        (
            rng.randint(1, 9),
            source,
            conflict_masks[source],
            rng.choice([0, 0, 1, 1, 2, 4]),
        )
        for source in rng.choices(list(conflict_masks), k=300)
    ]
    pieces.sort(reverse=True)
    assignments, _ = packing._pack_best_fit(pieces, 12, max_sources)
    assert assignments.tolist() == brute_force_best_fit(pieces, 12, max_sources)


def test_bins_are_valid_and_nearly_full(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_PIECES", 1000)
    rng = random.Random(1)
    sources = ["a", "a", "b", "c", None]
    clusters = [None, *range(60)]
    rows = [
        (i, rng.randint(1, 150), *map(rng.choice, (sources, clusters)))
        for i in range(3000)
    ]
    items = table(spark, rows, ITEMS_SCHEMA)
    packed = pack_sequences(items, 100, max_sources=2, apart=[("a", "b")]).collect()

    bins, tokens_by_doc = defaultdict(list), Counter()
    for piece in sorted(packed, key=lambda piece: piece.bin_offset):
        bins[piece.bin_id].append(piece)
        tokens_by_doc[piece.doc_id] += piece.n_tokens
    assert tokens_by_doc == {row[0]: row[1] for row in rows}
    for bin_pieces in bins.values():
        *offsets, end = accumulate((piece.n_tokens for piece in bin_pieces), initial=0)
        assert offsets == [piece.bin_offset for piece in bin_pieces] and end <= 100
        bin_sources = {piece.source for piece in bin_pieces}
        assert len(bin_sources) <= 2 and bin_sources != {"a", "b"}
        bin_clusters = [
            piece.cluster for piece in bin_pieces if piece.cluster is not None
        ]
        assert len(bin_clusters) == len(set(bin_clusters))
    assert tokens_by_doc.total() > 0.97 * 100 * len(bins)
    assert_same_rows(pack_sequences(items.repartition(5), 100, 2, [("a", "b")]), packed)


def test_skewed_sources_pack_densely_across_balanced_lanes(spark, monkeypatch):
    monkeypatch.setattr(packing, "LANE_PIECES", 2000)
    doc_id = F.col("id")
    items = spark.range(24_000).select(
        doc_id.alias("doc_id"),
        (F.pmod(F.hash(doc_id), F.lit(300)) + 20).alias("n_tokens"),
        F.when(doc_id % 3 > 0, doc_id % 400).alias("source"),
        doc_id.alias("cluster"),
    )
    packed = pack_sequences(items, 2048, max_sources=2).collect()
    assert sorted(piece.doc_id for piece in packed) == list(range(24_000))
    n_bins = len({piece.bin_id for piece in packed})
    assert sum(piece.n_tokens for piece in packed) > 0.85 * 2048 * n_bins
    lane_sizes = Counter(piece.bin_id % 12 for piece in packed)
    assert len(lane_sizes) == 12 and max(lane_sizes.values()) < 1.5 * 2000


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (1, None, None, None),
        (2, 0, "a", 1),
        (None, 25, "a", 2),
        *[(3, 2, None, 7)] * 2,
    ]
    packed = pack_sequences(table(spark, rows, ITEMS_SCHEMA), 10).drop(
        "source", "cluster"
    )
    assert_same_rows(
        packed,
        [
            (1, 0, 0, 0, None, None),
            (2, 0, 0, 0, None, None),
            (None, 0, 0, 10, 0, 0),
            (None, 1, 10, 10, 1, 0),
            (None, 2, 20, 5, 2, 0),
            (3, 0, 0, 2, 2, 5),
            (3, 0, 0, 2, 3, 0),
        ],
    )
    assert pack_sequences(table(spark, [], ITEMS_SCHEMA)).collect() == []
