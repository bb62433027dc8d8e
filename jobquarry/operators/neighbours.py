"""Approximate nearest neighbour search over postings, using an LSH forest to avoid all-pairs scoring.

Each tree sorts all vectors by a locality-sensitive key, so similar vectors tend to share a prefix
(Bawa et al., 2005). A probe is compared with only a fixed window of vectors on either side in each
tree. Its cost is therefore independent of both the history size and the number of near-duplicates,
and there are no hot keys. Identical vectors are deduplicated first, and every reported cosine
similarity is exact.

As the history grows, more unrelated vectors sort between two similar ones. Close pairs are barely
affected; increase ``n_trees`` to maintain recall for more distant pairs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import optimization_barrier
from jobquarry.functions.signatures import (
    SKETCH_BITS,
    lsh_signature,
    hamming_distance,
    tfidf_cosine_similarity,
)
from jobquarry.operators.features import distinct_texts, with_text_ids
from jobquarry.operators.joins import plan_skew_salts, lookup
from jobquarry.operators.ordering import number_rows, top_n_per_group
from jobquarry.schemas import POSTING_KEY
from jobquarry.sources.scratch import checkpoint, materialize

OTHER_KEY = tuple(f"other_{name}" for name in POSTING_KEY)

_PAIR_KEY = ["probe_id", "text_id"]


def similar_postings(
    features: DataFrame,
    probes: DataFrame,
    idf: Sequence[float],
    min_cosine: float = 0.8,
    k: int = 5,
    n_trees: int = 32,
    checks_per_match: int = 3,
) -> DataFrame:
    """Find up to ``k`` other postings per probe with a similarity of at least ``min_cosine``.

    ``probes`` are rows of ``features``. The result has the posting's key, ``rank``, the
    neighbour's key under ``OTHER_KEY`` and ``cosine``.

    A probe's candidates are the ``k`` vectors on either side of it in each tree. Exact similarity
    is computed first for the ``k * checks_per_match`` candidates whose sketches are closest by
    Hamming distance. A probe that still has fewer than ``k`` neighbours is then compared with its
    remaining candidates, at most ``2 * k * n_trees`` in total.
    """
    if not 0 <= min_cosine < 1:
        raise ValueError("min_cosine must be at least 0 and below 1")
    index = _build_index(features, probes, idf, n_trees)
    flip_prob = math.acos(min_cosine) / math.pi
    max_bits = SKETCH_BITS * flip_prob + 3 * math.sqrt(
        SKETCH_BITS * flip_prob * (1 - flip_prob)
    )
    candidates = checkpoint(
        _meetings(index, k, max_bits if min_cosine else SKETCH_BITS)
    )
    shortlist = checkpoint(
        top_n_per_group(
            candidates, ["probe_id"], ["bits", "text_id"], k * checks_per_match
        )
    )
    matches = checkpoint(
        _filter_candidates_by_cosine(shortlist, index, idf, min_cosine)
    )
    complete_probes = matches.groupBy("probe_id").count().filter(F.col("count") >= k)
    remaining = checkpoint(
        candidates.join(complete_probes, "probe_id", "left_anti").join(
            shortlist, _PAIR_KEY, "left_anti"
        )
    )
    if not remaining.isEmpty():
        matches = matches.union(
            _filter_candidates_by_cosine(remaining, index, idf, min_cosine)
        )
    self_matches = index.filter("is_probe").select("text_id", "text_id", F.lit(1.0))
    return _resolve_top_k_postings(matches.union(self_matches), features, probes, k)


def nearest_postings(
    features: DataFrame, probes: DataFrame, idf: Sequence[float], k: int = 20
) -> DataFrame:
    """Find each probe's approximate ``k`` nearest neighbours, with no similarity threshold.

    Each probe gets ``k`` rows if enough other postings exist. Sketches rank distant vectors less
    accurately than close ones, so more candidates are checked than in :func:`similar_postings`.
    """
    return similar_postings(features, probes, idf, 0.0, k, checks_per_match=10)


def _build_index(
    features: DataFrame, probes: DataFrame, idf: Sequence[float], n_trees: int
) -> DataFrame:
    """Materialize ``text_id, hashed, is_probe, keys, sketch`` for each distinct non-zero vector."""
    probe_ids = (
        with_text_ids(probes)
        .select("text_id", F.lit(True).alias("is_probe"))
        .distinct()
    )
    with_signatures = (
        distinct_texts(features, idf)
        .join(probe_ids, "text_id", "left")
        .withColumn("signature", lsh_signature(F.col("hashed"), idf, n_trees))
    )
    return materialize(
        with_signatures.select("text_id", "hashed", "is_probe", "signature.*"), "index"
    )


def _meetings(index: DataFrame, reach: int, max_bits: float) -> DataFrame:
    """Generate candidate pairs as ``probe_id, text_id, bits``.

    A candidate lies within ``reach`` positions of the probe in any tree, and the Hamming distance
    between their sketches is at most ``max_bits``.
    """
    keys = F.posexplode("keys").alias("tree", "key")
    leaves = index.select("text_id", "is_probe", "sketch", keys)
    # Break ties between equal keys differently in each tree.
    sort_keys = ["key", F.xxhash64("tree", "text_id")]
    ranked = number_rows(leaves, ["tree"], sort_keys, "place").withColumn(
        "cell", F.floor(F.col("place") / reach)
    )
    probe_cells = ranked.filter("is_probe").select(
        "tree",
        F.struct("text_id", "sketch", "place").alias("probe"),
        F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)).alias("cell"),
    )
    distance = hamming_distance(F.col("probe.sketch"), F.col("sketch"))
    return (
        ranked.join(probe_cells, ["tree", "cell"])
        .filter(
            F.abs(F.col("place") - F.col("probe.place")).between(1, reach)
            & (distance <= max_bits)
        )
        .select(
            F.col("probe.text_id").alias("probe_id"), "text_id", distance.alias("bits")
        )
        .distinct()
    )


def _filter_candidates_by_cosine(
    candidates: DataFrame, index: DataFrame, idf: Sequence[float], min_cosine: float
) -> DataFrame:
    """Return ``probe_id, text_id, cosine`` for the candidates that meet ``min_cosine``.

    Two probes that are each other's candidates are compared only once.
    """
    canonical_ids = F.least(*_PAIR_KEY).alias("probe_id"), F.greatest(*_PAIR_KEY).alias(
        "text_id"
    )
    pairs = (
        candidates.select(*canonical_ids, F.struct(*_PAIR_KEY).alias("asked"))
        .groupBy(_PAIR_KEY)
        .agg(F.collect_list("asked").alias("asked"))
    )
    matches = _with_cosines(pairs, index, idf).filter(F.col("cosine") >= min_cosine)
    return matches.select(F.inline("asked"), "cosine")


def _with_cosines(
    candidates: DataFrame, index: DataFrame, idf: Sequence[float]
) -> DataFrame:
    """Add each pair's ``cosine``. Either join key can be skewed, so both lookups are salted."""
    pairs = checkpoint(candidates)
    n_pairs = pairs.count()
    with_texts = pairs
    for key, text_col in (("text_id", "text"), ("probe_id", "probe")):
        texts = index.select("text_id", "hashed").toDF(key, text_col)
        with_texts = lookup(
            with_texts, texts, [key], "inner", plan_skew_salts(pairs, [key], n_pairs)
        )
    cosine = tfidf_cosine_similarity(F.col("probe"), F.col("text"), idf)
    return with_texts.select(
        *pairs.columns, optimization_barrier(cosine).alias("cosine")
    )


def _resolve_top_k_postings(
    matches: DataFrame, features: DataFrame, probes: DataFrame, k: int
) -> DataFrame:
    """Map matched vector pairs back to postings and return each probe's top ``k`` neighbours.

    At most ``k + 1`` postings per vector are needed, since one may be the probe itself.
    """
    sort_keys = [F.desc("cosine"), "text_id"]
    top_vectors = checkpoint(
        top_n_per_group(matches, ["probe_id"], sort_keys, k + 1).drop("rank")
    )
    posting_keys = with_text_ids(features).select(
        "text_id", F.struct(*POSTING_KEY).alias("other")
    )
    neighbours = lookup(
        top_vectors,
        top_n_per_group(posting_keys, ["text_id"], ["other"], k + 1),
        ["text_id"],
        "inner",
    )
    sorted_neighbours = F.sort_array(
        F.collect_list(F.struct("cosine", "other")), asc=False
    )
    neighbour_lists = neighbours.groupBy(F.col("probe_id").alias("text_id")).agg(
        F.slice(sorted_neighbours, 1, k + 1).alias("best")
    )

    excluding_self = F.filter(
        "best", lambda entry: entry["other"] != F.struct(*POSTING_KEY)
    )
    return (
        lookup(
            with_text_ids(probes).select(*POSTING_KEY, "text_id"),
            neighbour_lists,
            ["text_id"],
            "inner",
        )
        .select(
            *POSTING_KEY,
            F.posexplode(F.slice(excluding_self, 1, k)).alias("position", "entry"),
        )
        .select(
            *POSTING_KEY,
            F.col("position").cast("long") + 1,
            "entry.other.*",
            "entry.cosine",
        )
        .toDF(*POSTING_KEY, "rank", *OTHER_KEY, "cosine")
    )
