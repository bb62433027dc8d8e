"""Test the cosine error from feature hashing against NumPy, and check its shuffle behavior."""

import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobquarry.operators import collisions, joins
from jobquarry.schemas import POSTING_KEY_SCHEMA
from tests.builders import TODAY, evaluate, random_words, table
from tests.compare import assert_same_rows, rows

HASH_WIDTHS = (61, 4096)
N_IDEALS = 3


def generate_random_ngrams() -> list[list[str]]:
    rng = random.Random(12)
    vocabulary = random_words(rng, 120)
    return [rng.choices(vocabulary, k=rng.randrange(5, 40)) for _ in range(60)] + [
        []
    ] * 10


def compute_hash_width_errors(spark, docs: list[list[str]]):
    postings = [
        ("ML Lead", str(i), "Vela", "WA", TODAY, ngrams)
        for i, ngrams in enumerate(docs)
    ]
    ngrams_df = table(
        spark, f"{POSTING_KEY_SCHEMA}, date date, grams array<string>", postings
    )
    ideals_df = table(
        spark, "ideal_postings", [("ML Lead", str(i), "WA") for i in range(N_IDEALS)]
    )
    return collisions.hash_width_error(ngrams_df, ideals_df, TODAY, widths=HASH_WIDTHS)


def compute_cosine_similarities(docs: list[list]) -> np.ndarray:
    terms = sorted(set().union(*docs))
    tf = np.array([[doc.count(term) for term in terms] for doc in docs if doc])
    tfidf = tf * np.log((len(docs) + 1) / (np.count_nonzero(tf, axis=0) + 1))
    unit_vectors = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors[:N_IDEALS].T


@pytest.mark.parametrize("broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_hash_errors_match_numpy_with_salted_terms(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1)
    docs = generate_random_ngrams()
    vocabulary = sorted(set().union(*docs))
    hashes = dict(zip(vocabulary, evaluate(spark, F.hash("x"), vocabulary)))
    expected = []
    for width in HASH_WIDTHS:
        bucket_sizes = Counter(value % width for value in hashes.values())
        hashed = [[hashes[ngram] % width for ngram in doc] for doc in docs]
        errors = abs(
            compute_cosine_similarities(hashed) - compute_cosine_similarities(docs)
        )
        occupancy = (len(vocabulary), len(bucket_sizes), max(bucket_sizes.values()))
        expected.append(
            (width, *occupancy, errors.size, float(errors.mean()), float(errors.max()))
        )
    assert_same_rows(compute_hash_width_errors(spark, docs), expected)


def test_only_unhashed_baseline_is_shuffled_by_term(spark):
    with mock.patch.object(joins, "lookup", wraps=joins.lookup) as lookup_spy:
        with mock.patch.object(collisions, "lookup", lookup_spy):
            compute_hash_width_errors(spark, generate_random_ngrams())
    widths = [
        rows(call.args[0].select("width").distinct())
        for call in lookup_spy.call_args_list
    ]
    assert widths == [[(0,)]]
