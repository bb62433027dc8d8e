"""Test approximate similarity search against a brute-force pairwise baseline."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobquarry.operators import neighbours
from jobquarry.plans.sql import render_sql
from jobquarry.plans.text.queries import approx_best_matches, approx_similar_postings
from jobquarry.schemas import POSTING_KEY_SCHEMA
from tests.builders import table
from tests.compare import run_sql, unit_vectors

UNIFORM_WEIGHTS = [1.0] * 350


def build_hashed_postings(spark, texts: list[list[int]]):
    postings = [(str(i), None, "Vela", "WA", text) for i, text in enumerate(texts)]
    return table(spark, f"{POSTING_KEY_SCHEMA}, hashed array<int>", postings)


def compute_pairwise_similarities(texts: list[list[int]]) -> np.ndarray:
    counts = np.array(
        [np.bincount(np.array(text, dtype=int), minlength=350) for text in texts]
    )
    normalized = counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1)
    return normalized @ normalized.T - 2 * np.eye(len(texts))


def test_similar_postings_has_no_false_positives_and_high_recall(spark, medium_dir):
    vectors = unit_vectors(medium_dir)
    result = approx_similar_postings(spark, medium_dir).collect()
    for row in result:
        assert row[:4] != row[4:8] and row.cosine >= 0.8
        assert row.cosine == pytest.approx(
            vectors[row[:4]] @ vectors[row[4:8]], abs=1e-9
        )
    exact_counts = Counter(
        row[:4] for row in run_sql(render_sql("similar_postings"), medium_dir)[1]
    )
    assert (
        len({row[:8] for row in result}) == len(result) >= 0.95 * exact_counts.total()
    )
    assert Counter(row[:4] for row in result) <= exact_counts


def test_approx_best_matches_score_close_to_exact_matches(spark, medium_dir):
    approx_matches = defaultdict(list)
    exact_totals = defaultdict(float)
    for row in approx_best_matches(spark, medium_dir).orderBy("rank").collect():
        approx_matches[row[:3]].append(row)
    for row in run_sql(render_sql("nearest_postings"), medium_dir)[1]:
        exact_totals[row[:3]] += row[-1]
    assert approx_matches.keys() == exact_totals.keys()
    for matches in approx_matches.values():
        assert [row.rank for row in matches] == list(range(1, 21))
        assert len({row[4:8] for row in matches}) == 20
        assert all(a.cosine >= b.cosine for a, b in zip(matches, matches[1:]))
    ratios = [
        sum(row.cosine for row in approx_matches[key]) / exact_totals[key]
        for key in exact_totals
    ]
    assert min(ratios) >= 0.8 and 0.93 <= np.mean(ratios) and max(ratios) <= 1 + 1e-9


@pytest.fixture
def work(monkeypatch) -> Counter:
    """Count the pairs compared by sketch (``met``) and by exact cosine (``compared``)."""
    counts = Counter()
    generate_candidates = neighbours._meetings
    with_cosines = neighbours._with_cosines

    def candidates_spy(*args):
        pairs = generate_candidates(*args)
        counts["met"] += pairs.count()
        return pairs

    def cosines_spy(pairs, *args):
        counts["compared"] += pairs.count()
        return with_cosines(pairs, *args)

    monkeypatch.setattr(neighbours, "_meetings", candidates_spy)
    monkeypatch.setattr(neighbours, "_with_cosines", cosines_spy)
    return counts


def test_comparisons_stay_linear_in_dense_cluster_just_below_threshold(spark, work):
    rng = random.Random(4)
    texts = [[*range(30), *rng.sample(range(30, 350), 10)] for _ in range(5000)]
    postings = build_hashed_postings(spark, texts)
    result = neighbours.similar_postings(postings, postings, UNIFORM_WEIGHTS).collect()
    assert all(row.cosine >= 0.8 for row in result)
    assert work["met"] <= 320 * len(texts) and work["compared"] <= 15 * len(texts)


def test_recall_stays_high_in_dense_cluster_just_below_threshold(spark):
    rng = random.Random(4)
    texts = [[*range(30), *rng.sample(range(30, 350), 11)] for _ in range(1000)]
    postings = build_hashed_postings(spark, texts)
    result = neighbours.similar_postings(postings, postings, UNIFORM_WEIGHTS).collect()

    exact_cosines = compute_pairwise_similarities(texts)
    pairs = [(int(row.title), int(row.other_title)) for row in result]
    assert [row.cosine for row in result] == pytest.approx(
        [exact_cosines[pair] for pair in pairs]
    )
    assert all(exact_cosines[pair] >= 0.8 for pair in pairs) and len(set(pairs)) == len(
        pairs
    )
    assert len(result) >= 0.9 * np.minimum((exact_cosines >= 0.8).sum(axis=1), 5).sum()


def test_large_duplicate_groups_are_matched_without_all_pairs_comparison(spark, work):
    rng = random.Random(9)
    template, duplicate = (rng.choices(range(350), k=100) for _ in range(2))
    texts = [template + rng.choices(range(350), k=3) for _ in range(1500)] + [
        duplicate
    ] * 500
    for _ in range(100):
        base_text = rng.choices(range(350), k=100)
        texts += [
            base_text,
            base_text[:85] + rng.choices(range(350), k=15),
            rng.choices(range(350), k=100),
            [],
        ]

    postings = build_hashed_postings(spark, texts)
    result = neighbours.similar_postings(postings, postings, UNIFORM_WEIGHTS).collect()

    exact_cosines = compute_pairwise_similarities(texts)
    assert [row.cosine for row in result] == pytest.approx(
        [exact_cosines[int(row.title), int(row.other_title)] for row in result]
    )
    assert len(result) >= np.minimum((exact_cosines >= 0.8).sum(axis=1), 5).sum() - 10
    assert work["compared"] < 20 * len(texts)


def test_probe_with_few_candidates_matches_all_other_nonempty_postings(spark):
    texts = [[1, 2], [1, 2], [1, 1, 2, 2], [2, 3], [7], []]
    postings = build_hashed_postings(spark, texts)
    probes = postings.filter("title IN ('0', '5')")
    result = neighbours.nearest_postings(postings, probes, UNIFORM_WEIGHTS).collect()
    assert {row.title for row in result} == {"0"}
    assert {row.other_title: row.cosine for row in result} == pytest.approx(
        {"1": 1, "2": 1, "3": 0.5, "4": 0}
    )
