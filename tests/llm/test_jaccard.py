"""The blocked Jaccard join finds exactly the same pairs as a brute-force comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from jobquarry.llm import incidence, jaccard
from jobquarry.llm.jaccard import jaccard_join
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, apply_random_edits, edge_case_rows, random_words

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def brute_force_jaccard(rows: list[tuple], n: int, threshold: Fraction) -> list[tuple]:
    shingle_sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[i : i + n])
                for i in range(max(len(words) - n + 1, bool(words)))
            }
        )
    components = [{i} for i in range(len(rows))]
    n_links = [0] * len(rows)
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and overlap >= threshold * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            n_links[i] += 1
            n_links[j] += 1
            merged = components[i] | components[j]
            for member in merged:
                components[member] = merged
    return [
        (
            doc_id,
            len(shingles),
            min({rows[i][0] for i in component} - {None}, default=None),
            degree,
        )
        for (doc_id, _), shingles, component, degree in zip(
            rows, shingle_sets, components, n_links
        )
    ]


def near_duplicate_rows() -> list[tuple]:
    """Build near-threshold clusters, a long chain, texts sharing a passage, and short texts."""
    rng = random.Random(3)
    texts = ["a b", "A  b", "a b c", "a a a a a a", "a a a a a a a"]
    for n_words, n_copies in ((30, 20), (80, 90), (200, 30)):
        original = random_words(rng, n_words)
        texts += [
            " ".join(apply_random_edits(rng, original, rng.randrange(5)))
            for _ in range(n_copies)
        ]
    chain_words = random_words(rng, 400)
    passage = random_words(rng, 60)
    texts += [" ".join(chain_words[i : i + 74]) for i in range(0, 300, 10)]
    texts += [
        " ".join(passage + random_words(rng, rng.randrange(30))) for _ in range(60)
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "n, threshold, tiny_blocks", [(5, "3/4", True), (2, "1/2", False)]
)
def test_jaccard_join_matches_brute_force(
    spark, monkeypatch, n, threshold, tiny_blocks
):
    if tiny_blocks:
        monkeypatch.setattr(incidence, "ROW_BLOCK_BYTES", 20_000)
        monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 6_000)
        monkeypatch.setattr(jaccard, "PANEL_CELLS", 500)
    rows = near_duplicate_rows()
    joined = jaccard_join(documents(spark, rows), n, float(Fraction(threshold)))
    assert_same_rows(
        joined.select(COLUMNS), brute_force_jaccard(rows, n, Fraction(threshold))
    )
    assert all(
        row.is_first == (row.doc_id == row.component_id) for row in joined.collect()
    )


def test_components_only_mode_limits_tile_count_on_skewed_data(spark, monkeypatch):
    tile_counts = []
    original_multiply = jaccard._multiply

    def count_tiles(tiles, *args):
        tile_counts.append(tiles.count())
        return original_multiply(tiles, *args)

    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", 6_000)
    monkeypatch.setattr(jaccard, "_multiply", count_tiles)
    template = " ".join(random_words(random.Random(4), 40))
    rows = near_duplicate_rows() + [
        (1000 + i, f"{template} number {i}") for i in range(1200)
    ]
    joined = jaccard_join(documents(spark, rows), count_links=False).select(COLUMNS[:3])
    assert_same_rows(
        joined, (row[:3] for row in brute_force_jaccard(rows, 5, Fraction(3, 4)))
    )
    # The large cluster alone fills 110 blocks, or over 6,000 tiles without pruning.
    assert sum(tile_counts) < 600


def test_threshold_is_inclusive(spark):
    rows = [(1, "a b c d"), (2, "a b c"), (3, "p q r s t u v"), (4, "p q r s t")]
    joined = jaccard_join(documents(spark, rows), n=1).select(COLUMNS)
    assert_same_rows(joined, [(1, 4, 1, 1), (2, 3, 1, 1), (3, 7, 3, 0), (4, 5, 4, 0)])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    joined = jaccard_join(documents(spark, rows)).select(COLUMNS)
    assert_same_rows(joined, [(doc_id, 0, doc_id, 0) for doc_id, _ in rows])
