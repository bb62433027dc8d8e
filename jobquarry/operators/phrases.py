"""Find frequent n-grams across all postings and distinctive n-grams per title class."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import typed_lit
from jobquarry.functions.text import hash_bucket, hash_ngrams, ngrams
from jobquarry.functions.titles import classify_title
from jobquarry.operators.features import count_buckets, with_grams, with_tokens
from jobquarry.operators.ordering import top_n_per_group
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.scratch import materialize

# Number of hash buckets in the find_frequent_ngrams prefilter. Far larger than the number of
# n-grams per posting, so few buckets reach the support threshold.
PREFILTER_BUCKETS = 1 << 17


def materialize_ngrams(
    postings: DataFrame,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Like ``with_grams``, for multiple passes. Materializes only tokens, which compress better."""
    tokenized = materialize(with_tokens(postings, stop_words), "tokens")
    return tokenized.withColumn("grams", ngrams(F.col("tokens"), settings.ngram)).drop(
        "tokens"
    )


def find_frequent_ngrams(
    grams: DataFrame, min_support: Fraction, inclusive: bool = True
) -> DataFrame:
    """Return ``gram, n_postings`` for n-grams in at least a ``min_support`` fraction of postings.

    If ``inclusive`` is False, the fraction must be strictly greater than ``min_support``.

    Uses the PCY algorithm (Park, Chen and Yu, 1995) to get exact counts without aggregating the
    full vocabulary. The first pass counts postings in a fixed number of hash buckets. An n-gram
    can only be frequent if its bucket is, so the second pass counts only those buckets' n-grams.
    """
    hashed = grams.select(
        hash_ngrams(F.col("grams"), PREFILTER_BUCKETS).alias("hashed")
    )
    threshold = grams.count() * min_support
    min_count = math.ceil(threshold) if inclusive else math.floor(threshold) + 1
    frequent_buckets = count_buckets(hashed).filter(
        F.col("bucket").isNotNull() & (F.col("df") >= min_count)
    )

    mask = np.zeros(PREFILTER_BUCKETS, dtype=bool)
    mask[[row.bucket for row in frequent_buckets.collect()]] = True
    bitmap = typed_lit(
        np.packbits(mask, bitorder="little").view("<i8").tolist(), "array<bigint>"
    )

    def is_candidate(gram: Column) -> Column:
        bucket = hash_bucket(gram, PREFILTER_BUCKETS)
        return F.bit_get(bitmap[F.shiftright(bucket, 6)], bucket % 64) == 1

    return (
        grams.select(
            F.explode(F.array_distinct(F.filter("grams", is_candidate))).alias("gram")
        )
        .groupBy("gram")
        .agg(F.count("*").alias("n_postings"))
        .filter(F.col("n_postings") >= min_count)
    )


def class_phrases(
    postings: DataFrame,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    top_n: int = 20,
) -> DataFrame:
    """Return each title class's top n-grams by in-class minus out-of-class share of postings."""
    title_class = classify_title(F.col("title"), settings.title_rules)
    classified = postings.select(title_class.alias("title_class"), "text")
    class_sizes = dict(classified.groupBy("title_class").count().collect())

    def build_class_counts(class_name: str) -> Column:
        class_size = class_sizes.get(class_name, 0)
        return F.struct(
            F.lit(class_name).alias("title_class"),
            F.count_if(F.col("title_class") == class_name).alias("n_inside"),
            F.lit(class_size).cast("long").alias("all_inside"),
            F.lit(max(sum(class_sizes.values()) - class_size, 1))
            .cast("long")
            .alias("all_outside"),
        )

    class_counts = F.array(*map(build_class_counts, settings.title_rules))
    counts = (
        with_grams(classified, stop_words, settings)
        .select("title_class", F.explode(F.array_distinct("grams")).alias("gram"))
        .groupBy("gram")
        .agg(F.count("*").alias("n"), class_counts.alias("each"))
        .select("gram", "n", F.inline("each"))
        .filter(F.col("n_inside") > 0)
        .withColumn("n_outside", F.col("n") - F.col("n_inside"))
    )
    n_class, n_rest, class_total, rest_total = (
        F.col(name) for name in ("n_inside", "n_outside", "all_inside", "all_outside")
    )
    # The denominator is constant within a class, so sort by the numerator to avoid rounding errors.
    gap_numerator = (
        n_class.cast("decimal(18)") * rest_total
        - n_rest.cast("decimal(18)") * class_total
    )
    gap = n_class / class_total - n_rest / rest_total
    ranked = top_n_per_group(
        counts, ["title_class"], [gap_numerator.desc(), "gram"], top_n
    )
    return ranked.select(
        "title_class", "rank", "gram", "n_inside", "n_outside", gap.alias("gap")
    )
