"""Tests for text metrics, the label model and scoring. Junk texts are deliberately corrupted."""

import random
import re
from collections import Counter

import pytest

from jobquarry.llm.label_model import ABSTAIN, BAD, GOOD, fit_from_vote_counts
from jobquarry.llm.quality import (
    RULES,
    fit_quality_model,
    score_quality,
    compute_text_metrics,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, edge_case_rows, random_prose

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]

CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.upper().replace(" ", "!! "),
    lambda text: " | ".join(word for word in text.split() if len(word) > 3),
    lambda text: " ".join(word for word in text.split()[:4] for _ in range(20)),
]


def measure(text: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_metrics_match_reference(spark):
    rng, fragments = random.Random(1), ["a ", "a ", "b ", "a\n", "#\t", " \n"]
    rows = [
        (i, "".join(rng.choices(fragments[: 2 + i % 5], k=i))) for i in range(120)
    ] + edge_case_rows()
    expected = [(doc_id, *measure(text)) for doc_id, text in rows]
    assert_same_rows(
        compute_text_metrics(documents(spark, rows)).select(BASE_COLUMNS), expected
    )


def test_text_metrics_use_no_python_udfs(spark, capsys):
    compute_text_metrics(documents(spark, [(1, "a")]).repartition(2)).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_recovers_accuracies_without_labels():
    rng = random.Random(2)
    good_accuracies = (0.95, 0.9, 0.8, 0.99, 0.6)
    bad_accuracies = (0.9, 0.5, 0.8, 0.3, 0.45)

    def sample_votes() -> tuple[int, ...]:
        label, accuracies = (
            (GOOD, good_accuracies) if rng.random() < 0.7 else (BAD, bad_accuracies)
        )
        votes = (
            label if rng.random() < accuracy else -label for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = fit_from_vote_counts(
        Counter(sample_votes() for _ in range(50_000)), 5, 500, 1e-6
    )
    assert model.converged
    assert (model.good_share, *model.on_good, *model.on_bad) == pytest.approx(
        (0.7, *good_accuracies, *bad_accuracies), abs=0.025
    )


@pytest.mark.parametrize("n_junk", [0, 4, 120])
def test_filters_junk_but_tolerates_one_failed_rule(spark, n_junk):
    rng = random.Random(3)
    rows = [(i, random_prose(rng, rng.randint(1, 9))) for i in range(200)]
    rows.append((200, random_prose(rng, 6).replace(".", "")))
    rows += [(-1 - i, CORRUPTIONS[i % 4](random_prose(rng))) for i in range(n_junk)]
    scored_by_id = {
        row.doc_id: row for row in score_quality(documents(spark, rows)).collect()
    }
    assert {doc_id for doc_id, row in scored_by_id.items() if row.kept} == set(
        range(201)
    )
    assert scored_by_id[200].objections == ["finished_lines"]


def test_long_number_fails_no_rules(spark):
    text = f"{random_prose(random.Random(5), 1, 25)} {'1234567890' * 3}."
    assert score_quality(documents(spark, [(1, text)])).first().objections == []


def test_duplicates_do_not_bias_model(spark):
    rng = random.Random(4)
    rows = [(i, random_prose(rng)) for i in range(50)] + [
        (50, "\n".join([random_prose(rng, 1)[:-1]] * 2))
    ]
    duplicates = [(100 + i, rows[-1][1]) for i in range(500)]
    baseline, with_duplicates = (
        score_quality(documents(spark, data)) for data in (rows, rows + duplicates)
    )
    assert_same_rows(with_duplicates.where("doc_id < 100"), baseline)


def test_streaming_scores_match_batch_with_fitted_model(spark, tmp_path):
    rng = random.Random(6)
    texts = [
        *(random_prose(rng) for _ in range(40)),
        *(corrupt(random_prose(rng)) for corrupt in CORRUPTIONS),
        None,
    ]
    docs = documents(spark, list(enumerate(texts)))
    docs.write.parquet(str(tmp_path / "in"))
    model = fit_quality_model(docs)
    stream = spark.readStream.schema(docs.schema).parquet(str(tmp_path / "in"))
    writer = score_quality(stream, model=model).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "at")
    ).awaitTermination()
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), score_quality(docs))
    with pytest.raises(ValueError):
        score_quality(docs, RULES[:3], model=model)


def test_handles_edge_cases_and_empty_input(spark):
    scored = score_quality(documents(spark, edge_case_rows())).select(
        "doc_id", "base_failed", "kept"
    )
    short_flags = [(doc_id, measure(text)[0] < 20) for doc_id, text in edge_case_rows()]
    assert_same_rows(
        scored, [(doc_id, is_short, not is_short) for doc_id, is_short in short_flags]
    )
    assert score_quality(documents(spark, [])).collect() == []
