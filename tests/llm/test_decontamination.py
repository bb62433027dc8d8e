"""Test that winnowing finds exactly the same windows as a brute-force search."""

import random
import re

import pytest

from jobquarry.llm import decontamination
from jobquarry.llm.decontamination import WORD_PATTERN, find_contamination
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, random_words, table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def search(rows: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = reference_tokenize(text)
        for i in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(tuple(words[i : i + window]), set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        for ngram_size in set(map(len, ngram_index)):
            for i in range(len(words) - ngram_size + 1):
                if matched_ids := ngram_index.get(tuple(words[i : i + ngram_size])):
                    hit_positions.update(range(i, i + ngram_size))
                    item_ids |= matched_ids
        results.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(item_ids - {None}),
                bool(hit_positions),
            )
        )
    return results


@pytest.mark.parametrize("window, sieve_words", [(10, 1 << 20), (3, 1)])
def test_matches_brute_force_search(spark, monkeypatch, window, sieve_words):
    monkeypatch.setattr(decontamination, "SIEVE_WORDS", sieve_words)
    rng = random.Random(window)
    passages = [random_words(rng, n) for n in (2, 4, 9, 10, 11, 30, 60)] + [["la"] * 14]
    items = [(i, " ".join(words)) for i, words in enumerate(passages)]
    items += [
        items[5],
        (20, items[5][1]),
        (None, items[6][1]),
        (21, None),
        (22, "?!"),
        (23, "ONE"),
    ]
    rows = edge_case_rows()
    for doc_id in range(150):
        passage = rng.choice(passages)
        start = rng.choice([0, rng.randrange(len(passage))])
        excerpt = passage[start : start + rng.choice([9, 10, 11, 99])] * rng.choice(
            [1, 2]
        )
        words = (
            random_words(rng, rng.randrange(9))
            + excerpt
            + random_words(rng, rng.randrange(9))
        )
        rows.append(
            (doc_id, rng.choice([" ", ", ", "\n"]).join(words).replace("a", "A", 2))
        )

    result = find_contamination(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA), window
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        search(rows, items, window),
    )


def test_spans_are_merged_and_never_cross_documents(spark):
    docs = documents(spark, [(1, "x a b c d y a b c"), (2, "z a b"), (3, "c d")])
    result = find_contamination(
        docs, table(spark, [(7, "a b c d")], BENCHMARK_SCHEMA), 3
    ).collect()
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in result}
    assert spans == {1: [(1, 5), (6, 9)], 2: [], 3: []}


@pytest.mark.parametrize("rows, items", [([], [(1, "a")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    result = find_contamination(
        documents(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit"), [(1, 2, 0)] * len(rows)
    )
