"""Rank fresh postings by region and by job seeker."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobquarry.functions.text import hash_ngrams
from jobquarry.operators.features import (
    featurize,
    fit_weights,
    remove_terms,
    with_vectors,
)
from jobquarry.operators.joins import join_null_safe, lookup_small
from jobquarry.operators.ordering import SortOrder, top_n_per_group
from jobquarry.operators.phrases import find_frequent_ngrams, materialize_ngrams
from jobquarry.operators.postings import (
    dedup_postings,
    listed_postings,
    snapshot_postings,
)
from jobquarry.operators.scoring import (
    IDEAL_KEY,
    compare_with_ideals,
    resolve_matched_picks,
    mean_score,
    score_pairs,
)
from jobquarry.schemas import PICK_KEY, POSTING_KEY
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.scratch import materialize

RANKING_COLUMNS = (
    "region",
    "rank",
    "title",
    "company",
    "date",
    "city",
    "state",
    "link",
    "score",
)


def order_by_score() -> SortOrder:
    """Order by score descending, with the posting key as a deterministic tiebreaker."""
    return [F.desc("score"), *POSTING_KEY]


def order_by_freshness() -> SortOrder:
    """Order by date descending, then by score descending."""
    return [F.desc("date"), *order_by_score()]


def score_listing(
    features: DataFrame,
    ideals: DataFrame,
    as_of: dt.date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return postings listed on ``as_of`` with their mean ``score`` against the ideal postings."""
    listed = listed_postings(features, as_of, settings)
    candidates = listed.select("region", *POSTING_KEY, "date", "link", "hashed")
    return mean_score(compare_with_ideals(candidates, features, ideals, settings))


def rank_in_region(scored: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank each region's postings by date and score, keeping the first ``top_n`` (all if None)."""
    return top_n_per_group(scored, ["region"], order_by_freshness(), top_n).select(
        *RANKING_COLUMNS
    )


def rank_postings(
    sightings: DataFrame,
    ideals: DataFrame,
    as_of: dt.date,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    top_n: int | None = None,
) -> DataFrame:
    """Deduplicate raw sightings, then score and rank each region's fresh, relevant postings."""
    features = featurize(dedup_postings(sightings), stop_words, settings)
    return rank_in_region(score_listing(features, ideals, as_of, settings), top_n)


def rank_for_seekers(
    features: DataFrame,
    picks: DataFrame,
    as_of: dt.date,
    settings: Settings = DEFAULTS,
    top_n: int = 20,
) -> DataFrame:
    """Return the top postings per seeker and region, scored by weighted mean over their picks.

    Null weights default to 1 and duplicate picks keep their maximum weight. Unmatched picks and
    non-positive weights are ignored. A posting picked by multiple seekers is scored only once.
    """
    weighted_picks = (
        picks.groupBy("seeker_id", *PICK_KEY)
        .agg(F.max(F.coalesce("weight", F.lit(1))).alias("weight"))
        .filter(F.col("weight") > 0)
        .toDF("seeker_id", *IDEAL_KEY, "weight")
    )
    idf = fit_weights(features, settings)
    pick_vectors = with_vectors(resolve_matched_picks(features, picks, ["hashed"]), idf)
    ideals = pick_vectors.select(*PICK_KEY, "vector").toDF(*IDEAL_KEY, "vector")

    listing_cols = ("region", *POSTING_KEY, "date")
    listed = listed_postings(features, as_of, settings).select(*listing_cols, "hashed")
    candidates = with_vectors(_prune_older_days(listed, top_n), idf)
    scored = (
        lookup_small(score_pairs(candidates, ideals), weighted_picks, IDEAL_KEY)
        .filter(F.col("score").isNotNull())
        .groupBy("seeker_id", *listing_cols)
        .agg((F.sum(F.col("score") * F.col("weight")) / F.sum("weight")).alias("score"))
    )
    ranked = top_n_per_group(
        scored, ["seeker_id", "region"], order_by_freshness(), top_n
    )
    return ranked.select("seeker_id", "region", "rank", *POSTING_KEY, "date", "score")


def _prune_older_days(listed: DataFrame, n: int) -> DataFrame:
    """Per region, drop dates with at least ``n`` newer postings, as they cannot reach the top N."""
    daily_counts = listed.groupBy("region", "date").count()
    date_desc_window = Window.partitionBy("region").orderBy(F.desc("date"))
    n_newer = F.sum("count").over(date_desc_window) - F.col("count")
    region_cutoffs = (
        daily_counts.withColumn("above", n_newer)
        .filter(F.col("above") < n)
        .groupBy("region")
        .agg(F.min("date").alias("_oldest"))
    )
    with_cutoff = listed.join(F.broadcast(region_cutoffs), "region")
    return with_cutoff.filter(F.col("date") >= F.col("_oldest")).drop("_oldest")


def rank_without_boilerplate(
    postings: DataFrame,
    ideals: DataFrame,
    as_of: dt.date,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    max_doc_freq: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Rank after removing n-grams found in more than a ``max_doc_freq`` fraction of all postings.

    These are menus, footers and stock phrases. ``old_score`` is the score before their removal.
    """
    grams = materialize_ngrams(postings, stop_words, settings)
    boilerplate = find_frequent_ngrams(grams, max_doc_freq, inclusive=False).select(
        "gram"
    )
    hashed = hash_ngrams(F.col("grams"), settings.num_features)
    filtered = remove_terms(grams.withColumn("with_junk", hashed), "grams", boilerplate)
    features = materialize(
        filtered.withColumn("hashed", hashed).drop("grams"), "features"
    )

    new = score_listing(features, ideals, as_of, settings)
    old = score_listing(
        features.withColumn("hashed", F.col("with_junk")), ideals, as_of, settings
    )
    joined = join_null_safe(
        new, old.select(*POSTING_KEY, old.score.alias("old_score")), POSTING_KEY
    )
    ranked = top_n_per_group(joined, ["region"], order_by_freshness(), None)
    return ranked.select("region", "rank", *POSTING_KEY, "date", "score", "old_score")


def ranking_changes(
    sightings: DataFrame,
    ideals: DataFrame,
    as_of: dt.date,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare the ``as_of`` rankings with the previous day's, built from data delivered by then."""
    snapshots = featurize(snapshot_postings(sightings, as_of), stop_words, settings)

    def rank_snapshot(flag_col: str, day: dt.date, prefix: str) -> DataFrame:
        ranked = rank_in_region(
            score_listing(snapshots.filter(flag_col), ideals, day, settings)
        )
        prefixed_cols = [
            F.col(name).alias(f"{prefix}_{name}") for name in ("rank", "score")
        ]
        return ranked.select(*POSTING_KEY, "region", *prefixed_cols)

    old = rank_snapshot("is_earlier", as_of - dt.timedelta(days=1), "old")
    new = rank_snapshot("is_current", as_of, "new")
    change_type = (
        F.when(F.col("old_rank").isNull(), "added")
        .when(F.col("new_rank").isNull(), "dropped")
        .otherwise("kept")
    )
    return join_null_safe(old, new, [*POSTING_KEY, "region"], "full").select(
        *POSTING_KEY,
        "region",
        change_type.alias("change"),
        "old_rank",
        "new_rank",
        "old_score",
        "new_score",
    )
