"""Tests for PII patterns, Viterbi decoding and training. All PII and credentials are synthetic."""

import random
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobquarry.llm import crf
from jobquarry.llm.pii import find_pii, train_tagger
from jobquarry.llm.pii_patterns import is_plausible, find_pattern_spans
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, random_words

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def make_labelled_examples(n: int, seed: int) -> list[tuple[str, list[tuple]]]:
    rng, rows = random.Random(seed), []
    for _ in range(n):
        digits, (first_name, last_name) = str(
            rng.randrange(10**9, 10**10)
        ), rng.sample(NAMES, 2)
        kind, prefix, value = rng.choice(
            [
                ("phone", "", f"({digits[:3]}) {digits[3:6]}-{digits[6:]}"),
                ("secret", "password=", f"a1{rng.getrandbits(64):016x}"),
                ("name", "Dr. ", f"{first_name} {last_name}"),
                (None, "", digits[:4]),
                (None, "", f"{first_name} {last_name}"),
            ]
        )
        before = " ".join(random_words(rng, 5)) + f" {prefix}"
        after = " ".join(random_words(rng, 4))
        spans = [(kind, len(before), len(before + value))] if kind else []
        rows.append((f"{before}{value}, {after}", spans))
    return rows


NAMES = [word.capitalize() for word in random_words(random.Random(0), 3000)]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        *make_labelled_examples(800, 1),
        (None, None),
        ("no spans", None),
        ("", [None]),
    ]
    return train_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))


def path_score(states, emissions, transitions) -> float:
    transition_score = sum(transitions[a, b] for a, b in pairwise([0, *states, 0]))
    return transition_score + sum(emissions[i, state] for i, state in enumerate(states))


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_path_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    bounds = np.append(0, np.cumsum(rng.integers(0, 7, 6)))
    emissions = 2 * rng.normal(size=(bounds[-1], 3))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += seed % 5
    states = crf.decode_best_path(emissions.T, bounds, transitions)
    for start, end in pairwise(bounds):
        paths = product(range(3), repeat=end - start)
        best_path = max(
            paths, key=lambda path: path_score(path, emissions[start:end], transitions)
        )
        assert tuple(states[start:end]) == best_path


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    emissions = rng.normal(size=(5, 3))
    transitions = rng.normal(size=(3, 3))
    bounds = np.array([0, 1, 5])
    gold = np.array([1, 0, 1, 2, 0])

    def compute_log_likelihood() -> float:
        total = 0.0
        for start, end in pairwise(bounds):
            paths = [gold[start:end], *product(range(3), repeat=end - start)]
            scores = [
                path_score(path, emissions[start:end], transitions) for path in paths
            ]
            total += scores[0] - np.logaddexp.reduce(scores[1:])
        return total

    gradients = crf._compute_gradients(emissions, bounds, transitions, gold)
    baseline = compute_log_likelihood()
    for values, gradient in zip((emissions, transitions), gradients):
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            assert (compute_log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            values[index] -= 1e-6


def test_detects_spans_in_held_out_data(spark, tagger):
    held_out = make_labelled_examples(300, 2)
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(held_out)])
    predicted = {
        (row.doc_id, *s[:3])
        for row in find_pii(docs, tagger).collect()
        for s in row.spans
    }
    expected = {(i, *span) for i, (_, spans) in enumerate(held_out) for span in spans}
    assert len(predicted & expected) >= 0.98 * len(predicted | expected)


FRAGMENTS = [
    "1",
    "25",
    "256",
    "007",
    ".",
    "1.2.",
    " ",
    "-",
    "+",
    "@",
    "a",
    "b.c",
    "é",
    "(",
    "\n",
]


@given(
    st.lists(st.sampled_from([*FRAGMENTS, "4111 1111 1111 1111", "+1 (202) 555-0100"]))
)
def test_linear_time_patterns_match_reference_patterns(fragments):
    text = "".join(fragments)
    expected = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_plausible(kind, match[0])
    ]
    assert list(find_pattern_spans(text)) == expected


def test_validates_and_redacts_pii(spark, tagger):
    cases = {
        "é🙂 jo@example.com, 10.0.0.255": "é🙂 [EMAIL], [IP]",
        "pay 4111-1111-1111-1111 or +1 (202) 555-0100": "pay [CARD] or [PHONE]",
        "not 10.0.0.256 nor 4111111111111112": "not 10.0.0.256 nor 4111111111111112",
        "both 1.2.3.4@example.com at once": "both [EMAIL] at once",
        "é call (202) 555-0100, the": "é call [PHONE], the",
        "": "",
        None: None,
    }
    redacted = find_pii(documents(spark, list(enumerate(cases))), tagger, redact=True)
    assert_same_rows(redacted.select("doc_id", "text"), enumerate(cases.values()))


def test_handles_edge_cases_and_empty_input(spark, tagger):
    rows = [*edge_case_rows(), (1, "a" * 300_000 + "@"), (2, "1" * 300_000 + ".1.1.1")]
    untrained = train_tagger(spark.createDataFrame([], LABELLED_SCHEMA))
    assert_same_rows(
        find_pii(documents(spark, rows), untrained), [(row[0], []) for row in rows]
    )
    assert find_pii(documents(spark, rows), tagger).count() == len(rows)
    assert find_pii(documents(spark, [(1, None)]), tagger).collect() == [(1, [])]
    assert find_pii(documents(spark, []), tagger).collect() == []
