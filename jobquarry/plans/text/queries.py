"""Queries for text feature extraction, similarity search, clustering and classification."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.text import ngrams
from jobquarry.learning import classifiers, clusters
from jobquarry.operators import collisions, features, neighbours, phrases
from jobquarry.operators.postings import listed_postings
from jobquarry.operators.scoring import resolve_matched_picks
from jobquarry.plans.inputs import Inputs
from jobquarry.plans.run import DEFAULT_RUN, RunContext
from jobquarry.schemas import IDF_SCHEMA, PICK_KEY, POSTING_KEY
from jobquarry.sources.scratch import checkpoint

# Bigrams that occur in at least this fraction of postings are boilerplate candidates.
_COMMON_SHARE = Fraction(2, 100)


def posting_bigrams(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return each posting's normalized tokens, with stop words removed, and their bigrams."""
    inputs = Inputs(spark, data_dir)
    tokenized = features.with_tokens(inputs.texts(), inputs.stop_words)
    bigrams = ngrams(F.col("tokens"), run.settings.ngram)
    return tokenized.select(*POSTING_KEY, "tokens", bigrams.alias("bigrams"))


def hashed_bigram_counts(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Count each posting's bigrams per hash bucket."""
    inputs = Inputs(spark, data_dir)
    hashed = features.with_hashed_grams(inputs.texts(), inputs.stop_words, run.settings)
    return features.hashed_tf(hashed).select(*POSTING_KEY, "buckets", "counts")


def fit_idf(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Compute the inverse document frequency of each hash bucket over all postings."""
    inputs = Inputs(spark, data_dir)
    hashed = features.with_hashed_grams(inputs.texts(), inputs.stop_words, run.settings)
    return features.fit_idf(hashed, run.settings)


def update_idf(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Store the log's IDF weights, then update them incrementally from newly delivered lines."""
    store = Inputs(spark, data_dir).weighted_store(
        run.folder(spark, "weights"), run.settings
    )
    initial_idf = spark.read.schema(IDF_SCHEMA).parquet(
        f"{store.commits.history()[0].path}/idf"
    )
    old_doc_freqs = initial_idf.select("bucket", F.col("df").alias("old_df"))
    return old_doc_freqs.join(store.commits.read("idf", IDF_SCHEMA), "bucket")


def tfidf_vectors(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return each posting's TF-IDF vector as one row per non-empty bucket."""
    hashed = (
        Inputs(spark, data_dir).features(run.settings).select(*POSTING_KEY, "hashed")
    )
    return features.tfidf_entries(hashed, features.fit_weights(hashed, run.settings))


def class_phrases(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return the 20 bigrams that best distinguish each title class from all other postings."""
    inputs = Inputs(spark, data_dir)
    top_phrases = phrases.class_phrases(inputs.texts(), inputs.stop_words, run.settings)
    return top_phrases.withColumnRenamed("gram", "bigram")


def approx_common_bigrams(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Find bigrams that occur in at least 2% of postings without counting the full vocabulary."""
    inputs = Inputs(spark, data_dir)
    posting_ngrams = phrases.materialize_ngrams(
        inputs.texts().select("text"), inputs.stop_words, run.settings
    )
    return phrases.find_frequent_ngrams(
        posting_ngrams, _COMMON_SHARE
    ).withColumnRenamed("gram", "bigram")


def hash_width_error(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Measure similarity error from hash collisions at three bucket counts, to help choose one."""
    inputs = Inputs(spark, data_dir)
    posting_ngrams = phrases.materialize_ngrams(
        inputs.texts(), inputs.stop_words, run.settings
    )
    return collisions.hash_width_error(
        posting_ngrams, inputs.ideals, run.day, run.settings
    )


def approx_similar_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Find up to five approximate nearest neighbours of each listed posting among all postings."""
    hashed = Inputs(spark, data_dir).features(run.settings)
    listed = listed_postings(hashed, run.day, run.settings)
    idf = features.fit_weights(hashed, run.settings)
    return neighbours.similar_postings(hashed, listed, idf).drop("rank")


def approx_best_matches(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Find the 20 approximate nearest neighbours of each seeker pick among all postings."""
    inputs = Inputs(spark, data_dir)
    hashed = inputs.features(run.settings)
    matched_picks = checkpoint(
        resolve_matched_picks(hashed, inputs.table("seeker_picks"), ["hashed"])
    )
    idf = features.fit_weights(hashed, run.settings)
    matches = neighbours.nearest_postings(hashed, matched_picks, idf).drop("city")
    return matches.toDF(
        *(f"pick_{name}" for name in PICK_KEY), "rank", *POSTING_KEY, "cosine"
    )


def cluster_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Group all postings into eight clusters by text, regardless of title."""
    hashed = Inputs(spark, data_dir).features(run.settings)
    return clusters.cluster_postings(
        hashed, run.folder(spark, "clusters"), run.settings
    )


def learn_title_class(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Predict each posting's title class from its text to find jobs that the title rules miss."""
    inputs = Inputs(spark, data_dir)
    model_dir = run.folder(spark, "title_class_model")
    return classifiers.train_title_classifier(
        inputs.texts(), run.first_fresh_day, model_dir, inputs.stop_words, run.settings
    )


def learn_relevance(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Train a classifier on user ratings and predict the probability that each posting is liked."""
    inputs = Inputs(spark, data_dir)
    model_dir = run.folder(spark, "relevance_model")
    return classifiers.train_relevance_classifier(
        inputs.texts(),
        inputs.table("posting_ratings"),
        run.first_fresh_day,
        model_dir,
        inputs.stop_words,
    )
