"""Explain similarity scores in terms of n-gram contributions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import typed_lit, optimization_barrier, value_counts
from jobquarry.functions.text import hash_bucket, hash_ngrams
from jobquarry.functions.vectors import l2_norm, tfidf
from jobquarry.operators.features import fit_weights, with_grams, with_vectors
from jobquarry.operators.joins import join_null_safe, lookup_small
from jobquarry.operators.postings import listed_postings
from jobquarry.operators.scoring import (
    IDEAL_KEY,
    resolve_matched_picks,
    ideal_vectors,
    score_pairs,
)
from jobquarry.schemas import PICK_KEY, POSTING_KEY
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.scratch import materialize

_PAIR_KEY = (*POSTING_KEY, *IDEAL_KEY)


def explain_scores(
    postings: DataFrame,
    ideals: DataFrame,
    as_of: dt.date,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    top_n: int = 5,
) -> DataFrame:
    """Decompose the ``cosine`` similarity between each listed posting and each ideal posting.

    ``shared_part`` comes from the ``n_shared`` n-grams they have in common, of which ``top_grams``
    contribute the most. ``collision_part`` comes from hash collisions between different n-grams.
    If ``cosine`` is null, both parts are null and ``top_grams`` is empty.
    """
    hashed = hash_ngrams(F.col("grams"), settings.num_features)
    grams = with_grams(postings, stop_words, settings).withColumn("hashed", hashed)
    features = materialize(grams, "features")
    idf = fit_weights(features, settings)
    listed = listed_postings(features, as_of, settings)
    candidates = with_vectors(listed.select(*POSTING_KEY, "hashed"), idf)
    pairs = score_pairs(candidates, ideal_vectors(features, ideals, idf)).dropna(
        subset="score"
    )

    ideal_features = resolve_matched_picks(features, ideals, ["grams", "hashed"])
    ideal_weights = _gram_weights(ideal_features, PICK_KEY, idf).toDF(
        *IDEAL_KEY, "gram", "their_weight"
    )
    contribution = F.col("weight") * F.col("their_weight")
    ranked_grams = F.sort_array(
        F.collect_list(F.struct(-F.round(contribution, 9), "gram"))
    )
    shared = (
        lookup_small(_gram_weights(listed, POSTING_KEY, idf), ideal_weights, ["gram"])
        .groupBy(*_PAIR_KEY)
        .agg(
            F.count("*").alias("n_shared"),
            F.sum(contribution).alias("part"),
            F.slice(ranked_grams, 1, top_n)["gram"].alias("best"),
        )
    )
    has_cosine = F.isnotnull("cosine")
    shared_part = F.when(has_cosine, F.coalesce("part", F.lit(0.0)))
    collision_part = F.when(
        has_cosine, F.greatest(F.col("cosine") - shared_part, F.lit(0.0))
    )
    return join_null_safe(pairs, shared, _PAIR_KEY, "left").select(
        *_PAIR_KEY,
        "cosine",
        F.coalesce("n_shared", F.lit(0)).alias("n_shared"),
        shared_part.alias("shared_part"),
        collision_part.alias("collision_part"),
        F.coalesce(F.when(has_cosine, F.col("best")), F.array()).alias("top_grams"),
    )


def _gram_weights(
    features: DataFrame, keys: Sequence[str], idf: Sequence[float]
) -> DataFrame:
    """Return the ``weight`` each distinct ``gram`` contributes to its bucket in the unit vector."""
    idf_array = typed_lit(list(idf), "array<double>")
    gram_counts = (
        features.withColumn(
            "length", optimization_barrier(l2_norm(tfidf(F.col("hashed"), idf_array)))
        )
        .withColumn("tf", optimization_barrier(value_counts(F.col("grams"))))
        .select(
            "*", F.inline(F.arrays_zip("tf.values", "tf.counts")).alias("gram", "n")
        )
    )
    weight = F.try_divide(
        F.col("n") * idf_array[hash_bucket(F.col("gram"), len(idf))], "length"
    )
    return gram_counts.select(*keys, "gram", weight.alias("weight"))
