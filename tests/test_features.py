"""Test text features against Spark ML and NumPy."""

import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.feature import IDF, NGram, StopWordsRemover, Tokenizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from jobquarry import Settings
from jobquarry.functions import text, vectors
from jobquarry.functions.arrays import value_counts
from jobquarry.operators import features
from jobquarry.schemas import VECTOR_TYPE
from tests.awkward import TEXTS
from tests.builders import evaluate, random_words, table
from tests.compare import assert_same_rows, rows


def generate_random_texts(n: int) -> list[str]:
    rng = random.Random(1)
    fragments = [
        "the",
        "Of",
        "big",
        "DATA",
        "team",
        " ",
        " ",
        "  ",
        "!",
        "3+",
        "é",
        "\n",
        "\N{KELVIN SIGN}",
    ]
    generated = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(n)]
    return [t for t in TEXTS if t is not None] + generated


@pytest.fixture(scope="module")
def texts(spark):
    return table(spark, "id int, text string", enumerate(generate_random_texts(300)))


def test_clean_text_keeps_ascii_letters_and_does_not_trim(spark):
    samples = generate_random_texts(300)
    expected = [re.sub("[^a-zA-Z]+", " ", sample).lower() for sample in samples]
    assert evaluate(spark, text.clean_text(F.col("x")), samples) == expected


def test_leading_non_letters_produce_bigram_with_empty_token(spark):
    postings = table(spark, "text string", [("3+ the Big data of Résumé!",)])
    assert rows(features.with_grams(postings)) == [
        ([" big", "big data", "data r", "r sum"],)
    ]


@pytest.mark.parametrize("n", [1, 2, 3])
def test_ngrams_match_spark_ml(texts, n):
    expected = texts.withColumn("clean", text.clean_text(F.col("text")))
    for stage in (
        Tokenizer(inputCol="clean", outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="tokens"),
        NGram(n=n, inputCol="tokens", outputCol="grams"),
    ):
        expected = stage.transform(expected)
    assert_same_rows(
        features.with_grams(texts, settings=Settings(ngram=n)),
        expected.select("id", "grams"),
    )


def test_tokens_are_unchanged_when_stop_words_exceed_inline_limit(
    spark, texts, monkeypatch
):
    stop_words = table(spark, "stop_words", [("the",), ("big",), ("",), (None,)])
    inlined = rows(features.with_tokens(texts, stop_words))
    monkeypatch.setattr(features, "MAX_INLINE_TERMS", 2)
    assert rows(features.with_tokens(texts, stop_words)) == inlined
    assert not any({"the", "big", ""} & set(tokens) for _, tokens in inlined)


def test_hash_bucket_matches_known_values(spark):
    buckets = evaluate(
        spark, text.hash_bucket(F.col("x"), 350), ["big data", " big", "ABC"]
    )
    assert buckets == [88, 60, -757602832 % 350]


def test_value_counts_matches_counter(spark):
    rng = random.Random(2)
    arrays = [rng.choices(range(6), k=n) for n in range(20)]
    for items, actual in zip(
        arrays, evaluate(spark, value_counts(F.col("x")), arrays, "array<int>")
    ):
        assert list(zip(*actual)) == sorted(Counter(items).items())


@pytest.mark.parametrize("min_doc_freq", [0, 20])
def test_idf_matches_spark_ml(texts, min_doc_freq):
    settings = Settings(num_features=40, min_doc_freq=min_doc_freq)
    hashed = features.with_hashed_grams(texts, settings=settings)
    binary_tf = F.transform(
        F.sequence(F.lit(0), F.lit(39)),
        lambda b: F.array_contains("hashed", b).cast("double"),
    )
    expected = IDF(minDocFreq=min_doc_freq, inputCol="tf").fit(
        hashed.select(array_to_vector(binary_tf).alias("tf"))
    )
    assert features.idf_weights(features.fit_idf(hashed, settings)) == pytest.approx(
        list(expected.idf)
    )


def test_incremental_idf_update_matches_full_refit(texts):
    hashed = features.with_hashed_grams(texts)
    added = hashed.filter("id >= 200").withColumn("sign", F.lit(1))
    removed = hashed.filter("id < 50").withColumn("sign", F.lit(-1))
    updated = features.revise_idf(
        features.fit_idf(hashed.filter("id < 200")), added.union(removed)
    )
    assert_same_rows(updated, features.fit_idf(hashed.filter("id >= 50")))


def test_cosine_similarity_matches_numpy(spark):
    rng = np.random.default_rng(3)
    pairs = rng.random((60, 2, 12)) * (rng.random((60, 2, 12)) < 0.2)

    def to_sparse(weights: np.ndarray) -> dict:
        return {
            "buckets": np.flatnonzero(weights).tolist(),
            "weights": weights[weights > 0].tolist(),
        }

    values = [{"a": to_sparse(a), "b": to_sparse(b)} for a, b in pairs]
    actual = evaluate(
        spark,
        vectors.dot(
            vectors.l2_normalize(F.col("x.a")),
            vectors.to_dense(vectors.l2_normalize(F.col("x.b"))),
        ),
        values,
        f"struct<a: {VECTOR_TYPE}, b: {VECTOR_TYPE}>",
    )
    expected = [
        a @ b / math.sqrt((a @ a) * (b @ b)) if a.any() and b.any() else None
        for a, b in pairs
    ]
    assert None in expected
    assert actual == pytest.approx(expected)


def test_percent_score_truncates_with_float_tolerance(spark):
    cosines = [0.709, 0.29, 0.9999999999999998, 0.999999, 0.0, None]
    actual = evaluate(spark, vectors.percent_score(F.col("x")), cosines, "double")
    assert actual == [70, 29, 100, 99, 0, 0]


def test_long_text_is_fully_processed_within_time_limit(spark):
    postings = table(
        spark, "text string", [(" ".join(random_words(random.Random(4), 300_000)),)]
    )
    start_time = time.monotonic()
    entries = features.tfidf_entries(features.with_hashed_grams(postings), [1.0] * 350)
    assert entries.agg(F.sum("tf")).first()[0] == 299_999
    assert time.monotonic() - start_time < 30
