"""Text features of postings: tokens, hashed n-grams and TF-IDF weights."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import typed_lit, array_digest, value_counts
from jobquarry.functions.text import (
    clean_text,
    hash_ngrams,
    ngrams,
    remove_stop_words,
    tokenize,
)
from jobquarry.functions.vectors import tfidf, l2_normalize
from jobquarry.operators.joins import lookup
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.scratch import materialize

# Term lists up to this length are inlined in the query plan; longer ones are joined.
MAX_INLINE_TERMS = 5_000


def remove_terms(
    df: DataFrame,
    column: str,
    terms: DataFrame,
    key_func: Callable[[Column], Column] = lambda item: item,
) -> DataFrame:
    """Remove array elements whose ``key_func`` value is in the single-column table ``terms``."""
    terms = terms.toDF("_term").dropna()
    inline_terms = [row[0] for row in terms.take(MAX_INLINE_TERMS + 1)]
    if len(inline_terms) <= MAX_INLINE_TERMS:
        return df.withColumn(
            column, F.filter(column, lambda item: ~key_func(item).isin(inline_terms))
        )

    materialized = materialize(
        df.withColumn("_digest", array_digest(F.col(column))), "terms"
    )
    row_terms = F.array_distinct(F.transform(column, key_func))
    occurrences = materialized.select("_digest", F.explode(row_terms).alias("_term"))
    matches = (
        lookup(occurrences, terms, ["_term"], "left_semi")
        .groupBy("_digest")
        .agg(F.collect_set("_term").alias("_found"))
    )
    filtered = F.filter(
        column,
        lambda item: ~F.array_contains("_found", key_func(item)).eqNullSafe(True),
    )
    return (
        lookup(materialized, matches, ["_digest"])
        .withColumn(column, filtered)
        .drop("_digest", "_found")
    )


def with_tokens(postings: DataFrame, stop_words: DataFrame | None = None) -> DataFrame:
    """Replace ``text`` with its cleaned ``tokens``, excluding stop words.

    ``stop_words`` must have a ``word`` column. It defaults to Spark's English stop words.
    """
    tokenized = postings.withColumn("tokens", tokenize(clean_text(F.col("text")))).drop(
        "text"
    )
    if stop_words is not None:
        return remove_terms(tokenized, "tokens", stop_words.select("word"))
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    return tokenized.withColumn(
        "tokens", remove_stop_words(F.col("tokens"), default_stop_words)
    )


def with_grams(
    postings: DataFrame,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replace ``text`` with ``grams``, its n-grams after stop word removal."""
    tokenized = with_tokens(postings, stop_words)
    return tokenized.withColumn("grams", ngrams(F.col("tokens"), settings.ngram)).drop(
        "tokens"
    )


def with_hashed_grams(
    postings: DataFrame,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Replace ``text`` with ``hashed``, the hash bucket of each of its n-grams."""
    hashed = hash_ngrams(F.col("grams"), settings.num_features)
    return (
        with_grams(postings, stop_words, settings)
        .withColumn("hashed", hashed)
        .drop("grams")
    )


def featurize(
    postings: DataFrame,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Materialize the result of :func:`with_hashed_grams`.

    Weights, examples and candidates all come from this table, so the texts are read, shuffled and
    tokenized only once.
    """
    return materialize(with_hashed_grams(postings, stop_words, settings), "features")


def hashed_tf(features: DataFrame) -> DataFrame:
    """Replace ``hashed`` with its distinct ``buckets`` in ascending order and their ``counts``."""
    with_tf = features.withColumn("_tf", value_counts(F.col("hashed")))
    columns = {
        "buckets": F.col("_tf.values"),
        "counts": F.col("_tf.counts").cast("array<bigint>"),
    }
    return with_tf.withColumns(columns).drop("hashed", "_tf")


def inverse_document_frequency(
    doc_freq: Column, n_postings: Column, min_doc_freq: int = 0
) -> Column:
    """Return a feature's smoothed IDF, or 0 if ``doc_freq`` is below ``min_doc_freq``."""
    return F.when(
        doc_freq >= min_doc_freq, F.log((n_postings + 1) / (doc_freq + 1))
    ).otherwise(0.0)


def count_buckets(features: DataFrame) -> DataFrame:
    """Return the document frequency ``df`` per ``bucket``. The null bucket counts all postings."""
    return _sum_per_bucket(_explode_buckets(features, F.lit(1)))


def fit_idf(features: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit an IDF model: ``bucket, df, n_postings, idf``, with one row for every bucket."""
    return _idf_from_counts(_explode_buckets(features, F.lit(1)), settings)


def revise_idf(
    model: DataFrame, changes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update the IDF model incrementally for added (``sign`` 1) and removed (``sign`` -1) texts."""
    previous_counts = model.select("bucket", "df").union(
        model.filter(F.col("bucket") == 0).select(F.lit(None), "n_postings")
    )
    return _idf_from_counts(
        previous_counts.union(_explode_buckets(changes, F.col("sign"))), settings
    )


def _explode_buckets(features: DataFrame, weight: Column) -> DataFrame:
    buckets = F.concat(F.array_distinct("hashed"), F.array(F.lit(None).cast("int")))
    return features.select(
        F.explode(buckets).alias("bucket"), weight.cast("long").alias("df")
    )


def _sum_per_bucket(counts: DataFrame) -> DataFrame:
    return counts.groupBy("bucket").agg(F.sum("df").alias("df"))


def _idf_from_counts(counts: DataFrame, settings: Settings) -> DataFrame:
    all_buckets = counts.sparkSession.range(settings.num_features, numPartitions=1)
    doc_freqs = _sum_per_bucket(
        counts.union(all_buckets.select(F.col("id").cast("int"), F.lit(0)))
    )
    is_bucket = F.col("bucket").isNotNull()
    # At most num_features + 1 rows remain here, regardless of the input size.
    collected = doc_freqs.agg(
        F.collect_list(F.when(is_bucket, F.struct("bucket", "df"))).alias("buckets"),
        F.sum(F.when(is_bucket, 0).otherwise(F.col("df"))).alias("n_postings"),
    )
    idf = inverse_document_frequency(
        F.col("df"), F.col("n_postings"), settings.min_doc_freq
    )
    return collected.select(F.inline("buckets"), "n_postings").withColumn("idf", idf)


def idf_weights(model: DataFrame) -> list[float]:
    """Collect the IDF weights in bucket order: ``num_features`` values, regardless of data size."""
    return [idf for _, idf in sorted(model.select("bucket", "idf").collect())]


def fit_weights(features: DataFrame, settings: Settings = DEFAULTS) -> list[float]:
    """Fit an IDF model on ``features`` and return its weights."""
    return idf_weights(fit_idf(features, settings))


def with_vectors(features: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Replace ``hashed`` with the L2-normalized TF-IDF ``vector``, or null for a zero vector."""
    vector = l2_normalize(tfidf(F.col("hashed"), _idf_array_literal(idf)))
    return features.withColumn("vector", vector).drop("hashed")


def tfidf_entries(features: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Explode ``hashed`` into unnormalized TF-IDF rows of ``bucket, tf, weight``."""
    entries = hashed_tf(features).select(
        "*", F.inline(F.arrays_zip("buckets", "counts")).alias("bucket", "tf")
    )
    weight = F.col("tf") * _idf_array_literal(idf)[F.col("bucket")]
    return entries.drop("buckets", "counts").withColumn("weight", weight)


def with_text_ids(features: DataFrame) -> DataFrame:
    """Add ``text_id``, a digest shared by postings with identical bucket counts."""
    return features.withColumn("text_id", array_digest(F.sort_array("hashed")))


def distinct_texts(features: DataFrame, idf: Sequence[float]) -> DataFrame:
    """Return ``text_id, n_copies, hashed`` for each distinct text with a non-zero vector."""
    weights = _idf_array_literal(idf)
    nonzero_features = features.filter(
        F.exists("hashed", lambda bucket: weights[bucket] > 0)
    )
    return (
        with_text_ids(nonzero_features)
        .groupBy("text_id")
        .agg(F.count("*").alias("n_copies"), F.first("hashed").alias("hashed"))
    )


def _idf_array_literal(idf: Sequence[float]) -> Column:
    return typed_lit(list(idf), "array<double>")
