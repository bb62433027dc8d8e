"""Score postings by cosine similarity to selected examples, the *ideal postings*."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import let
from jobquarry.functions.vectors import to_dense, dot, percent_score
from jobquarry.operators.features import fit_weights, with_vectors
from jobquarry.operators.joins import cross_apply, broadcast_if_small
from jobquarry.schemas import PICK_KEY
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

IDEAL_KEY = tuple(f"ideal_{name}" for name in PICK_KEY)

_MAX_UNMATCHED_EXAMPLES = 10


def resolve_picks(
    postings: DataFrame, picks: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Match each distinct ``(title, company, state)`` in ``picks`` to a posting.

    If a job is posted in several cities, the ``city`` that sorts first is used. Returns the pick
    key, ``n_matches``, ``city`` and ``extra_cols``; the last two are null for unmatched picks.
    """
    pick_keys = picks.select(*PICK_KEY)
    matches = postings.join(broadcast_if_small(pick_keys), list(PICK_KEY), "left_semi")
    first_match = F.min_by(F.struct("city", *extra_cols), "city")
    return (
        matches.unionByName(pick_keys, allowMissingColumns=True)
        .groupBy(*PICK_KEY)
        .agg(F.count("city").alias("n_matches"), first_match.alias("chosen"))
        .select(*PICK_KEY, "n_matches", "chosen.*")
    )


def resolve_matched_picks(
    postings: DataFrame, picks: DataFrame, extra_cols: Sequence[str]
) -> DataFrame:
    """Apply :func:`resolve_picks` and drop unmatched picks."""
    return resolve_picks(postings, picks, extra_cols).filter(F.col("n_matches") > 0)


def ideal_vectors(
    features: DataFrame, ideals: DataFrame, idf: Sequence[float]
) -> DataFrame:
    """Return each ideal posting's ``vector``, searching ``features`` regardless of age or class.

    Unmatched ideal postings are logged as a warning and dropped.
    """
    resolved = checkpoint(resolve_picks(features, ideals, ["hashed"]))
    unmatched = resolved.filter(F.col("n_matches") == 0).select(*PICK_KEY)
    examples = [tuple(row) for row in unmatched.take(_MAX_UNMATCHED_EXAMPLES)]
    if examples:
        count = (
            unmatched.count()
            if len(examples) == _MAX_UNMATCHED_EXAMPLES
            else len(examples)
        )
        logger.warning(
            "%d ideal posting(s) match no posting and are ignored: %s", count, examples
        )
    matched = with_vectors(resolved.filter(F.col("n_matches") > 0), idf)
    return matched.select(*PICK_KEY, "vector").toDF(*IDEAL_KEY, "vector")


def score_pairs(candidates: DataFrame, ideals: DataFrame) -> DataFrame:
    """Compute the cosine similarity of every candidate's ``vector`` to every ideal posting's.

    Returns the non-vector columns of both inputs, plus ``cosine`` and ``score``. If there are no
    ideal postings, each candidate keeps one row with nulls in all added columns.
    """
    ideal_cols = [name for name in ideals.columns if name != "vector"]

    def score_pair(ideal: Column) -> Column:
        return let(
            dot(F.col("vector"), ideal["dense"]),
            lambda cosine: F.struct(
                *(ideal[name].alias(name) for name in ideal_cols),
                cosine.alias("cosine"),
                percent_score(cosine).alias("score"),
            ),
        )

    dense_ideals = ideals.select(*ideal_cols, to_dense(F.col("vector")).alias("dense"))
    return cross_apply(candidates, dense_ideals, score_pair).drop("vector")


def mean_score(pairs: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`score_pairs` to one unweighted mean score per candidate."""
    candidate_cols = [
        name for name in pairs.columns if name not in (*IDEAL_KEY, "cosine", "score")
    ]
    return pairs.groupBy(*candidate_cols).agg(F.avg("score").alias("score"))


def compare_with_ideals(
    candidates: DataFrame,
    features: DataFrame,
    ideals: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Apply :func:`score_pairs`, using IDF weights and ideal vectors from all ``features``."""
    idf = fit_weights(features, settings)
    return score_pairs(
        with_vectors(candidates, idf), ideal_vectors(features, ideals, idf)
    )
