"""The deletion-neighbourhood join removes the same lines as a brute-force comparison."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from jobquarry.llm import line_dedup
from jobquarry.llm.line_dedup import dedup_lines, edit_distance, repeated_lines
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, apply_random_edits, edge_case_rows, random_words


def levenshtein(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_line_dedup(
    texts: list[str], max_edits: int, min_words: int
) -> list[tuple]:
    seen, results = [], []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        retained_lines = []
        n_exact = 0
        for line in lines:
            words = line.split()
            candidates = [
                other for other in seen if min(len(words), len(other)) >= min_words
            ]
            if words and words in seen:
                n_exact += 1
            elif not any(
                levenshtein(words, other) <= max_edits for other in candidates
            ):
                retained_lines.append(line)
            seen.append(words)
        n_near = len(lines) - len(retained_lines) - n_exact
        results.append((doc_id, len(lines), n_exact, n_near, "\n".join(retained_lines)))
    return results


@pytest.mark.parametrize("max_edits, min_words", [(1, 8), (1, 4), (2, 3)])
def test_dedup_lines_matches_brute_force(spark, monkeypatch, max_edits, min_words):
    monkeypatch.setattr(line_dedup, "VARIANTS_PER_BATCH", 50)
    rng = random.Random(max_edits)
    originals = [random_words(rng, n) for n in (5, 7, 8, 9, 15)]
    lines = [
        " ".join(apply_random_edits(rng, rng.choice(originals), rng.randrange(4)))
        for _ in range(170)
    ]
    lines += [" ".join(rng.choices("ab", k=rng.randrange(12))) for _ in range(70)]
    rng.shuffle(lines)
    texts = ["\n".join(lines[i : i + 6]) for i in range(0, len(lines), 6)]
    deduped = dedup_lines(
        documents(spark, list(enumerate(texts))), max_edits, min_words
    )
    assert_same_rows(deduped, brute_force_line_dedup(texts, max_edits, min_words))


def test_removes_near_duplicates_only_if_longer_than_three_words(spark):
    # These lines are synthetic.
    first = (
        "sign up for our free weekly letter\nshare this with a friend\nback to the top"
    )
    second = "sign up for our free daily letter\nshare with a friend\nback to the start"
    rows = [(1, f"{first}\nsalt and pepper\nyes"), (2, f"{second}\nsalt and light\nno")]
    assert_same_rows(
        dedup_lines(documents(spark, rows)),
        [(1, 5, 0, 0, rows[0][1]), (2, 5, 0, 3, "salt and light\nno")],
    )
    duplicates = repeated_lines(documents(spark, rows)).select("doc_id", "line_no")
    assert_same_rows(duplicates, [(2, 0), (2, 1), (2, 2)])


def test_large_near_duplicate_cluster_maps_to_first_occurrence(spark):
    rows = [(i, f"this is page {i} of our very long list") for i in range(3000)]
    duplicates = repeated_lines(documents(spark, rows)).select(
        "doc_id", "source_doc_id", "distance"
    )
    assert_same_rows(duplicates, [(i, 0, 1) for i in range(1, 3000)])


def test_long_runs_of_one_word_do_not_cause_join_explosion(spark):
    rows = [(1, "la " * 40_000), (2, "la " * 20_000 + "di " + "la " * 19_999)]
    assert_same_rows(
        repeated_lines(documents(spark, rows)).select("doc_id", "distance"), [(2, 1)]
    )


def test_handles_edge_cases(spark):
    rows = edge_case_rows() + [
        (1, " ".join(map(str, range(20_000)))),
        (3, "a  b\n\n\na b\r"),
    ]
    rows.append((2, rows[-2][1].replace(" 777 ", " ")))
    deduped = dedup_lines(documents(spark, rows)).collect()
    assert len(deduped) == len(rows)
    by_id = {row.doc_id: tuple(row)[1:] for row in deduped}
    assert by_id[2] == (1, 0, 1, "")
    assert by_id[3] == (4, 1, 0, "a  b\n\n")
    assert by_id[9001] == (0, 0, 0, None)
    assert by_id[9002] == (1, 0, 0, "")
    assert by_id[9006] == (1500, 0, 0, dict(rows)[9006])
    assert [row.text for row in deduped if row.doc_id == 9008] == ["", ""]
    assert dict(rows)[9008] in {row.text for row in deduped if row.doc_id is None}


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


@given(
    *[st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=7)] * 2, st.integers(0, 3)
)
def test_bounded_edit_distance(a, b, limit):
    assert edit_distance(a, b, limit) == min(levenshtein(a, b), limit + 1)
