"""Score text quality with weak supervision, using only built-in Spark functions.

Each rule checks one text metric and votes good, votes bad or abstains. A label model estimates each
rule's accuracy from their agreement, and texts are filtered on their posterior probability of being
good. Unlike a filter that requires all rules to pass, a single rule therefore rarely rejects a text.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import optimization_barrier, let
from jobquarry.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from jobquarry.llm.tables import DOC_KEY, select_keyed_texts
from jobquarry.sources.scratch import materialize

REPEAT_WINDOW = 8

# Word offsets to hash within a window. Identical windows always match at these, and others rarely.
_HASHED_OFFSETS = (0, 2, 5, 7)

# The most common function words (stop words) in English, French, German and Spanish.
FUNCTION_WORDS = (
    "the of and to a in is that it for with as was on be "
    "de la le les et des en un une du que est pour qui dans "
    "der die und das den von zu mit ist im nicht auf ein "
    "el y los las del se por con para una"
).split()


class Rule(NamedTuple):
    """A labelling rule: votes good if ``measure`` is within ``good``, bad if outside ``tolerated``.

    ``measure`` is a SQL expression over the columns of :func:`compute_text_metrics`. The rule
    abstains on any other value, including null.
    """

    name: str
    measure: str
    good: tuple[float, float]
    tolerated: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.measure)
        is_bad = ~value.between(*self.tolerated)
        return (
            F.when(is_bad, BAD).when(value.between(*self.good), GOOD).otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.02), (0, 0.1)),
    Rule("punctuation", "try_divide(n_punctuation, word_chars)", (0, 0.08), (0, 0.12)),
    Rule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.1), (0, 0.3)),
    Rule("plain_words", "1 - try_divide(n_odd_words, n_words)", (0.9, 1), (0.75, 1)),
    Rule(
        "punctuation_runs",
        "try_divide(n_punctuation_runs, n_words)",
        (0, 0.02),
        (0, 0.15),
    ),
    Rule(
        "function_words", "try_divide(n_function_words, n_words)", (0.12, 1), (0.06, 1)
    ),
    Rule("word_length", "try_divide(word_chars, n_words)", (3.5, 8), (2.5, 12)),
    Rule("finished_lines", "try_divide(n_finished_lines, n_lines)", (0.7, 1), (0.3, 1)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.1), (0, 0.3)),
    Rule(
        "repeated_passages", "try_divide(n_repeat_words, n_words)", (0, 0.1), (0, 0.3)
    ),
    Rule("doubled_words", "try_divide(n_doubled_words, n_words)", (0, 0.05), (0, 0.25)),
    Rule(
        "variety",
        "try_divide(n_distinct_words, sqrt(n_words))",
        (4, math.inf),
        (2.5, math.inf),
    ),
)


def fit_quality_model(docs: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Fit the label model as :func:`score_quality` would, with accuracies in rule order."""
    return _fit_from_metrics(compute_text_metrics(docs), rules)


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    model: LabelModel | None = None,
) -> DataFrame:
    """Return the :func:`compute_text_metrics` columns plus ``base_failed, kept, p_good, objections``.

    ``base_failed`` flags texts under ``min_words`` or with more than ``max_repeat_percent`` of
    their words in repeated passages; these are always rejected. Other texts are kept if ``p_good``
    is at least ``min_probability``. ``objections`` lists the rules that voted bad. Passing a
    ``model`` from :func:`fit_quality_model` avoids fitting, materialization and shuffles, so
    ``docs`` may be a streaming DataFrame.

    Returns one row per input row, even for null or duplicate ids. The model is fitted on distinct
    texts, so duplicates cannot bias it. A null text is treated as empty: all its metrics are 0,
    all rules abstain, and it fails the base check.
    """
    metrics_df = compute_text_metrics(docs)
    if model is None:
        metrics_df = materialize(metrics_df, "measures")
        model = _fit_from_metrics(metrics_df, rules)
    if len(model.on_good) != len(rules):
        raise ValueError("the model was fitted to other rules")

    n_words, votes = F.col("n_words"), F.col("votes")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    failed_rules = (F.when(votes[i] == BAD, rule.name) for i, rule in enumerate(rules))
    return (
        _add_votes(metrics_df, rules)
        .withColumn("p_good", model.posterior(votes))
        .select(
            *metrics_df.columns,
            base_failed.alias("base_failed"),
            (~base_failed & (F.col("p_good") >= min_probability)).alias("kept"),
            "p_good",
            F.array_compact(F.array(*failed_rules)).alias("objections"),
        )
    )


def _add_votes(metrics_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return metrics_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))


def _fit_from_metrics(metrics_df: DataFrame, rules: Sequence[Rule]) -> LabelModel:
    distinct_votes_df = (
        _add_votes(metrics_df, rules).select("text_hash", "votes").distinct()
    )
    model = fit_label_model(distinct_votes_df, len(rules))
    if not model.converged:
        logging.getLogger(__name__).warning(
            "the accuracies of the rules have not converged"
        )
    return model


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute counts over each full text. Words split on ASCII whitespace; blank lines are ignored.

    ``n_dup_lines`` counts lines that duplicate an earlier line of the text. ``n_repeat_words``
    counts words inside a window of ``REPEAT_WINDOW`` words that occurs more than once in the text.
    ``n_odd_words`` counts words other than lowercase or title-case ones with ordinary punctuation.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    # None of the patterns count lowercase letters or whitespace, so collapse these once up front.
    reduced_text = F.regexp_replace(text, r"[a-z\s\p{Ll}]+", " ")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count("marks", F.lit(pattern))

    plain_word_pattern = (
        r"""^["'(]?\p{L}[\p{Ll}\p{Lo}\p{M}'’-]*+["')]?[.,;:!?]?["')]?\z"""
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_matches(r"[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_finished_lines": F.size(
            F.filter(
                lines,
                lambda line: F.right(line, F.lit(4)).rlike(r"""[.!?。]["')\s]*\z"""),
            )
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_function_words": F.size(
            F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_odd_words": F.size(
            F.filter(words, lambda word: ~word.rlike(plain_word_pattern))
        ),
        "n_punctuation": count_matches(r"[^\p{L}\s\p{M}\p{N}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_punctuation_runs": count_matches(r"[!?#*$%&|<>=_~^]{2,}"),
    }
    return (
        select_keyed_texts(docs)
        .withColumn(
            "words", optimization_barrier(F.regexp_extract_all(text, F.lit(r"\S+"), 0))
        )
        .withColumn(
            "lines",
            optimization_barrier(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
            ),
        )
        .withColumn("marks", optimization_barrier(reduced_text))
        .select(
            *DOC_KEY,
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated windows. Only windows with matching hashes are compared as text."""

    def hash_window(start: Column) -> Column:
        return F.hash(*(words[start + offset] for offset in _HASHED_OFFSETS))

    def count_from_hashes(hashes: Column) -> Column:
        indexed_hashes = F.transform(
            hashes, lambda value, i: F.shiftleft(value.cast("long"), 32) + i
        )
        candidates = _filter_repeated_entries(
            indexed_hashes, lambda entry: F.shiftright(entry, 32)
        )
        windows = F.transform(candidates, extract_window)
        starts = F.sort_array(
            _filter_repeated_entries(windows, lambda entry: entry["words"])["start"]
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(let(starts, count_covered_words))

    def extract_window(entry: Column) -> Column:
        start = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        window = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(window.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
        return F.aggregate(
            gaps, F.lit(0), lambda acc, gap: acc + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    window_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hash_window
    )
    return F.when(
        F.size(words) > REPEAT_WINDOW, let(window_hashes, count_from_hashes)
    ).otherwise(0)


def _filter_repeated_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose ``key`` is duplicated. Entries must sort by that key first."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_repeated(entry: Column, i: Column) -> Column:
            prev_key = key(F.get(sorted_entries, i - 1))
            next_key = key(F.get(sorted_entries, i + 1))
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return F.filter(sorted_entries, is_repeated)

    return let(F.sort_array(entries), filter_adjacent_duplicates)
