"""Measures the cosine similarity error caused by hashing n-grams into a fixed number of buckets.

A *term* is a hash bucket or, for the unhashed baseline, the n-gram itself. The baseline vocabulary
grows with the data, so all weights stay in DataFrames and are joined on term. The hash widths bound
the number of buckets, so bucket weights can usually be broadcast and only the n-grams are shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobquarry.functions.text import hash_bucket, hash_of
from jobquarry.operators.features import inverse_document_frequency
from jobquarry.operators.joins import (
    broadcast_if_small,
    plan_skew_salts,
    lookup,
    materialize_and_check_size,
)
from jobquarry.operators.postings import listed_postings
from jobquarry.operators.scoring import resolve_matched_picks
from jobquarry.schemas import PICK_KEY
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.scratch import checkpoint, materialize
from jobquarry.sources.tables import literal_table

HASH_WIDTHS = (350, 4096, 262144)

# Sentinel width for the unhashed baseline.
_UNHASHED_WIDTH = 0

# Sentinel ideal ID that pairs a listed posting with itself.
_SELF_IDEAL_ID = -1

# The term comes first because sorting is fastest with a high-cardinality leading key.
_TERM_KEY = ["term", "width"]

# Hash buckets in the ideal-posting prefilter. Bounds its size regardless of the number of ideals.
_PICK_HASH_BUCKETS = 4096


def hash_width_error(
    grams: DataFrame,
    ideals: DataFrame,
    as_of: dt.date,
    settings: Settings = DEFAULTS,
    widths: Sequence[int] = HASH_WIDTHS,
) -> DataFrame:
    """Report bucket load and the listed postings' cosine similarity error for each hash width."""
    idf = inverse_document_frequency(
        F.col("count"), F.lit(grams.count()), settings.min_doc_freq
    )
    terms = materialize(
        _document_frequencies(grams, widths).select(*_TERM_KEY, idf.alias("idf")),
        "terms",
    )
    ideal_postings = _assign_posting_ids(_filter_ideal_postings(grams, ideals))
    ideal_weights = _normalized_weights(
        _term_counts(ideal_postings, [_UNHASHED_WIDTH, *widths]), terms
    )
    errors = _compute_hashing_errors(
        _assign_posting_ids(listed_postings(grams, as_of, settings)),
        ideal_weights,
        terms,
        widths,
    )
    ideal_counts = ideal_weights.groupBy("width").agg(
        F.count_distinct("ideal").alias("n_ideals")
    )

    report = literal_table(
        grams.sparkSession, [{"width": width} for width in widths], "width int"
    )
    for width_stats in (_bucket_load_stats(terms, widths), ideal_counts, errors):
        report = report.join(F.broadcast(width_stats), "width", "left")
    n_pairs = F.col("n_listed") * F.col("n_ideals")
    return report.fillna(0).select(
        "width",
        "n_bigrams",
        "n_buckets",
        "max_load",
        n_pairs.alias("n_pairs"),
        F.try_divide("total_error", n_pairs).alias("mean_error"),
        F.when(n_pairs > 0, F.col("max_error")).alias("max_error"),
    )


def _explode_widths(widths: Sequence[int]) -> Column:
    return F.explode(F.lit(list(widths))).alias("width")


def _count_terms_by_width(
    postings: DataFrame,
    widths: Sequence[int],
    build_columns: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Count each posting's terms at every width, generating and hashing its n-grams only once.

    ``build_columns(batch, terms, rows, codes, tf)`` returns the output columns for one batch at one
    width, where the term ``terms[codes[i]]`` occurs ``tf[i]`` times in the posting at ``rows[i]``.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent_rows = (
                batch["grams"].value_parent_indices().to_numpy().astype(np.int64)
            )
            hashes = batch["hashes"].flatten().to_numpy()
            for width in widths:
                terms = (
                    batch["grams"].flatten()
                    if width == _UNHASHED_WIDTH
                    else pa.array(hashes % width)
                )
                encoded = terms.dictionary_encode(null_encoding="encode")
                packed_keys, tf = np.unique(
                    parent_rows << 32 | encoded.indices.to_numpy(), return_counts=True
                )
                rows = packed_keys >> 32
                codes = packed_keys & 0xFFFFFFFF
                result = pa.record_batch(
                    build_columns(batch, encoded.dictionary, rows, codes, tf)
                )
                yield result.append_column(
                    "width", pa.array(np.full(len(result), width, np.int32))
                )

    hashed = postings.withColumn("hashes", F.transform("grams", hash_of))
    return hashed.mapInArrow(count_terms, f"{schema}, width int")


def _document_frequencies(grams: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return document frequencies as ``term, width, count``, including the unhashed baseline."""

    def build_columns(batch, terms, rows, codes, tf) -> dict:
        return {"term": terms.cast("string"), "count": np.bincount(codes)}

    schema = "term string, count bigint"
    counts = _count_terms_by_width(
        grams.select("grams"), [_UNHASHED_WIDTH, *widths], build_columns, schema
    )
    return counts.groupBy(*_TERM_KEY).agg(F.sum("count").alias("count"))


def _bucket_load_stats(terms: DataFrame, widths: Sequence[int]) -> DataFrame:
    return (
        terms.filter(F.col("width") == _UNHASHED_WIDTH)
        .select("term", _explode_widths(widths))
        .groupBy("width", hash_bucket(F.col("term"), F.col("width")))
        .count()
        .groupBy("width")
        .agg(
            F.sum("count").alias("n_bigrams"),
            F.count("*").alias("n_buckets"),
            F.max("count").alias("max_load"),
        )
    )


def _filter_ideal_postings(grams: DataFrame, ideals: DataFrame) -> DataFrame:
    """Return the ideal postings.

    Unlike a join, the hash prefilter drops other postings before their n-grams are computed.
    """
    bucket = F.pmod(F.hash(*PICK_KEY), F.lit(_PICK_HASH_BUCKETS))
    ideal_buckets = [row[0] for row in ideals.select(bucket).distinct().collect()]
    return resolve_matched_picks(
        grams.filter(bucket.isin(ideal_buckets)), ideals, ["grams"]
    )


def _assign_posting_ids(postings: DataFrame) -> DataFrame:
    """Return ``posting, grams``, materialized so that the generated IDs are stable across reads."""
    posting_id = F.monotonically_increasing_id().alias("posting")
    return materialize(postings.select(posting_id, "grams"), "numbered")


def _term_counts(postings: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return term frequencies as ``posting, term, tf, width``.

    Unless ``widths`` includes the unhashed baseline, terms remain integers for faster joins.
    """
    arrow_type, spark_type = (
        ("string", "string") if _UNHASHED_WIDTH in widths else ("int32", "int")
    )

    def build_columns(batch, terms, rows, codes, tf) -> dict:
        term = terms.cast(arrow_type).take(codes)
        return {"posting": batch["posting"].take(rows), "term": term, "tf": tf}

    return _count_terms_by_width(
        postings, widths, build_columns, f"posting bigint, term {spark_type}, tf bigint"
    )


def _normalized_weights(counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return L2-normalized TF-IDF as ``term, width, idf, ideal, weight``, dropping zero vectors."""
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("posting", "width")))
    normalized = terms.join(broadcast_if_small(counts), _TERM_KEY).select(
        *_TERM_KEY,
        "idf",
        F.col("posting").alias("ideal"),
        F.try_divide(weight, norm).alias("weight"),
    )
    return checkpoint(normalized.dropna())


def _join_grams(listed: DataFrame, term_weights: DataFrame) -> DataFrame:
    occurrences = listed.select(
        F.lit(_UNHASHED_WIDTH).alias("width"), F.explode("grams").alias("term")
    )
    # Force a sort-merge join. Spark would otherwise underestimate the size of the listed terms
    # from their small source files and broadcast them.
    vocabulary = term_weights.filter(F.col("width") == _UNHASHED_WIDTH).hint("merge")
    return lookup(
        _term_counts(listed, [_UNHASHED_WIDTH]),
        vocabulary,
        _TERM_KEY,
        "inner",
        plan_skew_salts(occurrences, _TERM_KEY),
    )


def _join_buckets(
    listed: DataFrame, term_weights: DataFrame, widths: Sequence[int]
) -> DataFrame:
    counts = _term_counts(listed, widths)
    bucket = F.col("term").cast("int")
    buckets, can_broadcast = materialize_and_check_size(
        term_weights.filter(F.col("width") != _UNHASHED_WIDTH).withColumn(
            "term", bucket
        )
    )
    if can_broadcast:
        return counts.join(F.broadcast(buckets), _TERM_KEY)
    return lookup(counts, buckets.hint("merge"), _TERM_KEY, "inner")


def _compute_hashing_errors(
    listed: DataFrame, ideal_weights: DataFrame, terms: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return ``width, n_listed, total_error, max_error`` over listed postings with nonzero vectors.

    The joins produce each posting's dot products with the ideal postings and, under
    ``_SELF_IDEAL_ID``, with itself. Pairs that share no bucket produce no rows; their hashed and
    exact cosines are both 0, so they contribute no error.
    """
    self_terms = terms.withColumn("ideal", F.lit(_SELF_IDEAL_ID))
    term_weights = ideal_weights.unionByName(self_terms, allowMissingColumns=True)
    gram_matches = _join_grams(listed, term_weights).drop("term")
    bucket_matches = _join_buckets(listed, term_weights, widths).drop("term")
    posting_weight = F.col("tf") * F.col("idf")
    dot_products = (
        gram_matches.unionByName(bucket_matches)
        .groupBy("posting", "ideal", "width")
        .agg(F.sum(posting_weight * F.coalesce("weight", posting_weight)).alias("dot"))
    )
    dot = F.col("dot")
    cosine = F.col("cosine")
    is_self_pair = F.col("ideal") == _SELF_IDEAL_ID
    squared_norm = F.max(F.when(is_self_pair, dot)).over(
        Window.partitionBy("posting", "width")
    )
    exact_cosine = F.max(
        F.when(F.col("width") == _UNHASHED_WIDTH, cosine).otherwise(0.0)
    )
    return (
        dot_products.withColumn(
            "cosine", F.when(~is_self_pair, F.try_divide(dot, F.sqrt(squared_norm)))
        )
        .withColumn(
            "error",
            F.abs(cosine - exact_cosine.over(Window.partitionBy("posting", "ideal"))),
        )
        .groupBy("width")
        .agg(
            F.count_if(is_self_pair & (dot > 0)).alias("n_listed"),
            F.sum("error").alias("total_error"),
            F.max("error").alias("max_error"),
        )
    )
