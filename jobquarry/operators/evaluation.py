"""Evaluate the similarity score against user ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobquarry.functions.titles import classify_title
from jobquarry.operators.scoring import compare_with_ideals, mean_score
from jobquarry.schemas import POSTING_KEY
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.tables import literal_table

ALL = "ALL"


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return ``liked`` and ``rated_at`` from each posting's latest non-null rating."""
    latest = F.max_by(F.struct("liked", "rated_at"), F.struct("rated_at", "rating_id"))
    valid_ratings = ratings.filter(F.col("liked").isNotNull())
    return (
        valid_ratings.groupBy(*POSTING_KEY)
        .agg(latest.alias("last"))
        .select(*POSTING_KEY, "last.*")
    )


def evaluate_score(
    features: DataFrame,
    ideals: DataFrame,
    ratings: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return ``title_class, n_liked, n_disliked, auc`` per rated title class and for ``ALL``.

    ``auc`` is the probability that a liked posting scores higher than a disliked one, with ties
    counting as half. It is computed from a histogram rather than pairwise, since the score is a
    mean of integer percentages and has low cardinality.
    """
    title_class = classify_title(F.col("title"), settings.title_rules)
    rated = features.join(get_latest_ratings(ratings), list(POSTING_KEY))
    candidates = rated.select(*POSTING_KEY, "liked", "hashed")
    scored = mean_score(compare_with_ideals(candidates, features, ideals, settings))
    total_row = literal_table(
        features.sparkSession, [{"title_class": ALL}], "title_class string"
    )
    histogram = (
        scored.withColumn("title_class", F.explode(F.array(title_class, F.lit(ALL))))
        .unionByName(total_row, allowMissingColumns=True)
        .groupBy("title_class", "score")
        .agg(
            F.count_if("liked").alias("likes"),
            F.count_if(~F.col("liked")).alias("dislikes"),
        )
    )
    score_window = Window.partitionBy("title_class").orderBy("score")
    dislikes_below = F.sum("dislikes").over(score_window) - F.col("dislikes") / 2
    concordant_pairs = F.when(
        F.col("score").isNotNull(), F.col("likes") * dislikes_below
    )
    n_pairs = F.sum("likes").cast("double") * F.sum("dislikes")
    return (
        histogram.withColumn("wins", concordant_pairs)
        .groupBy("title_class")
        .agg(
            F.sum("likes").alias("n_liked"),
            F.sum("dislikes").alias("n_disliked"),
            F.try_divide(F.sum("wins"), n_pairs).alias("auc"),
        )
    )
