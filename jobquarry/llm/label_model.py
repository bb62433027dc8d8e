"""Estimates the accuracy of rules that vote or abstain, without labels (Dawid and Skene, 1979).

Each rule has one accuracy on good items and one on bad items, and rule errors are assumed to be
independent. The likelihood then depends only on the frequency of each vote pattern. Spark counts
the patterns over all rows, and expectation-maximisation runs on those counts: at most
``3 ** n_rules`` values, regardless of table size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

MAX_RULES = 12

# Priors, and their strength as a pseudocount. Bad items have different kinds of defects, so a
# single rule is expected to detect only some of them.
PRIOR_GOOD_FRACTION = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.98
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_PSEUDOCOUNT = 20


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good items, and each rule's accuracy on good and bad items."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]
    converged: bool = False

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that an item is good, given its array of votes."""
        log_odds = F.lit(_logit(self.good_share))
        for rule, weight in enumerate(self._weights()):
            log_odds += F.lit([weight[BAD], weight[ABSTAIN], weight[GOOD]])[
                votes[rule] - BAD
            ]
        return 1 / (1 + F.exp(-log_odds))

    def posteriors(self, patterns: Sequence[Sequence[int]]) -> list[float]:
        prior_log_odds = _logit(self.good_share)
        weights = self._weights()
        log_likelihood_ratios = (
            sum(w[vote] for w, vote in zip(weights, votes)) for votes in patterns
        )
        return [
            1 / (1 + math.exp(-prior_log_odds - llr)) for llr in log_likelihood_ratios
        ]

    def _weights(self) -> list[dict[int, float]]:
        return [
            {
                GOOD: math.log(good_accuracy / (1 - bad_accuracy)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - good_accuracy) / bad_accuracy),
            }
            for good_accuracy, bad_accuracy in zip(self.on_good, self.on_bad)
        ]


def fit_label_model(
    votes_df: DataFrame,
    n_rules: int,
    max_iterations: int = 500,
    tolerance: float = 1e-7,
) -> LabelModel:
    """Fit the model to the ``votes`` column of all rows. Empty input returns the priors."""
    if n_rules > MAX_RULES:
        raise ValueError(f"at most {MAX_RULES} rules can vote")
    counts = sorted(
        (tuple(votes), n) for votes, n in votes_df.groupBy("votes").count().collect()
    )
    return fit_from_vote_counts(dict(counts), n_rules, max_iterations, tolerance)


def fit_from_vote_counts(
    counts: Mapping[tuple[int, ...], int],
    n_rules: int,
    max_iterations: int,
    tolerance: float,
) -> LabelModel:
    """Fit the model by expectation-maximisation on the item count of each vote pattern."""
    model = LabelModel(
        PRIOR_GOOD_FRACTION,
        (PRIOR_ACCURACY_ON_GOOD,) * n_rules,
        (PRIOR_ACCURACY_ON_BAD,) * n_rules,
    )

    def estimate_accuracy(
        class_counts: list[float], rule: int, label: int, prior: float
    ) -> float:
        weighted_votes = [
            (votes[rule], n)
            for votes, n in zip(counts, class_counts)
            if votes[rule] != ABSTAIN
        ]
        n_correct = sum(n for vote, n in weighted_votes if vote == label)
        return _smoothed_rate(n_correct, sum(n for _, n in weighted_votes), prior)

    for _ in range(max_iterations):
        good_counts = [
            p * n for p, n in zip(model.posteriors(list(counts)), counts.values())
        ]
        bad_counts = [n - n_good for n_good, n in zip(good_counts, counts.values())]
        good_share = _smoothed_rate(
            sum(good_counts), sum(counts.values()), PRIOR_GOOD_FRACTION
        )
        on_good = [
            estimate_accuracy(good_counts, rule, GOOD, PRIOR_ACCURACY_ON_GOOD)
            for rule in range(n_rules)
        ]
        # Clamp at chance level: a rule may be uninformative, but its votes are never inverted.
        on_bad = [
            max(estimate_accuracy(bad_counts, i, BAD, PRIOR_ACCURACY_ON_BAD), 1 - p)
            for i, p in enumerate(on_good)
        ]
        previous_params = (model.good_share, *model.on_good, *model.on_bad)
        max_delta = max(
            abs(a - b) for a, b in zip(previous_params, (good_share, *on_good, *on_bad))
        )
        model = LabelModel(
            good_share, tuple(on_good), tuple(on_bad), max_delta < tolerance
        )
        if model.converged:
            break
    return model


def _smoothed_rate(successes: float, trials: float, prior: float) -> float:
    return (successes + PRIOR_PSEUDOCOUNT * prior) / (trials + PRIOR_PSEUDOCOUNT)


def _logit(p: float) -> float:
    return math.log(p / (1 - p))
