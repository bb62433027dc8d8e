"""Estimate web host reputation from labelled pages with hierarchical empirical Bayes.

A host's bad-page rate has a beta prior centred on its registered domain's rate. Likewise, a domain's
prior is centred on its suffix's rate, and a suffix's on the global rate. The prior strength at each
level is estimated from the data. A host with many labels is thus scored mostly on its own data,
while one with few or none shrinks towards its parent's rate.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.operators.joins import lookup
from jobquarry.sources.scratch import materialize

# Common multi-label public suffixes. Every top-level domain is also treated as a suffix.
PUBLIC_SUFFIXES = (
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au co.nz co.za co.in co.jp ne.jp co.kr com.cn "
    "com.hk com.tw com.sg com.br com.mx com.ar com.tr blogspot.com github.io"
).split()

# Prior strength as a pseudo-count of pages: the fallback if it cannot be estimated, and its bounds.
DEFAULT_STRENGTH = 10.0
MIN_STRENGTH = 2.0
MAX_STRENGTH = 1000.0

_LEVELS = ("host", "domain", "suffix", "world")


def compute_host_reputation(
    hosts_df: DataFrame,
    labels_df: DataFrame,
    z: float = 1.645,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Return ``host, bad_rate, bad_rate_low`` for each distinct ``host``.

    ``labels_df`` has a ``host`` and a boolean ``is_bad`` per page; null means unlabelled.
    ``bad_rate`` is the posterior mean, and ``bad_rate_low`` is the Wilson approximation of the
    posterior quantile ``z`` standard deviations below it.
    """
    counts_df = (
        labels_df.dropna()
        .groupBy("host")
        .agg(F.count("*").alias("n"), F.count_if("is_bad").alias("bad"))
    )
    counts_by_level = {
        "host": materialize(_with_ancestors(counts_df, suffixes), "hosts")
    }
    prior_strength = {}
    for level, parent in pairwise(_LEVELS):
        prior_strength[level] = estimate_prior_strength(counts_by_level[level], parent)
        counts_by_level[parent] = materialize(
            _pool_by_parent(counts_by_level[level], parent, prior_strength[level]),
            parent,
        )

    n, n_bad = counts_by_level["world"].select("n", "bad").first() or (0, 0)
    mean = F.lit((n_bad + 1) / (n + 2))
    uncertainty = F.lit(1 / (n + 2))
    hierarchy_df = materialize(
        _with_ancestors(hosts_df.select("host").distinct(), suffixes), "known"
    )
    for level in ("suffix", "domain", "host"):
        level_counts_df = counts_by_level[level].select(
            level, F.struct("n", "bad").alias(f"of_{level}")
        )
        hierarchy_df = lookup(
            hierarchy_df, level_counts_df, [level], hot={} if level == "host" else None
        )
        n, n_bad = (F.coalesce(f"of_{level}.{name}", F.lit(0)) for name in ("n", "bad"))
        total = n + prior_strength[level]
        mean = (n_bad + prior_strength[level] * mean) / total
        # Uncertainty is the inverse effective sample size. Part of it propagates from the parent.
        uncertainty = 1 / total + (prior_strength[level] / total) ** 2 * uncertainty

    posterior_df = hierarchy_df.select(
        "host", mean.alias("bad_rate"), (z * z * uncertainty).alias("spread")
    )
    rate, spread = F.col("bad_rate"), F.col("spread")
    margin = F.sqrt(spread * rate * (1 - rate) + spread**2 / 4)
    lower_bound = (rate + spread / 2 - margin) / (1 + spread)
    return posterior_df.select("host", "bad_rate", lower_bound.alias("bad_rate_low"))


def estimate_prior_strength(children_df: DataFrame, parent: str) -> float:
    """Estimate the beta prior's ``a + b`` by the method of moments (Kleinman, 1973).

    The more overdispersed the sibling rates are, the weaker the prior. Weights saturate with
    sample size, so one very large sibling cannot dominate the estimate.
    """
    n = F.col("n").cast("double")
    child_rate = F.col("bad") / n
    weight = n / (n + DEFAULT_STRENGTH)
    pooled_rate = F.sum(weight * child_rate) / F.sum(weight)
    sum_of_squares = (
        F.sum(weight * child_rate * child_rate)
        - F.sum(weight) * pooled_rate * pooled_rate
    )

    def expected_sum_of_squares(variance_share: Column) -> Column:
        weighted = weight * variance_share
        return (
            pooled_rate
            * (1 - pooled_rate)
            * (F.sum(weighted) - F.sum(weight * weighted) / F.sum(weight))
        )

    parent_stats_df = children_df.groupBy(parent).agg(
        (sum_of_squares - expected_sum_of_squares(1 / n)).alias("excess"),
        expected_sum_of_squares(1 - 1 / n).alias("scale"),
    )
    excess, scale = parent_stats_df.agg(F.sum("excess"), F.sum("scale")).first()
    if (scale or 0) < 1e-6:
        return DEFAULT_STRENGTH
    correlation = max(excess / scale, 1 / (MAX_STRENGTH + 1))
    return max(1 / correlation - 1, MIN_STRENGTH)


def _pool_by_parent(
    children_df: DataFrame, parent: str, prior_strength: float
) -> DataFrame:
    """Aggregate counts by parent. Each child contributes at most ``prior_strength + 1`` pages."""
    weight = (prior_strength + 1) / (prior_strength + F.col("n"))
    return children_df.groupBy(*_LEVELS[_LEVELS.index(parent) :]).agg(
        F.sum(weight * F.col("n")).alias("n"), F.sum(weight * F.col("bad")).alias("bad")
    )


def _with_ancestors(hosts_df: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Add ``domain, suffix, world``. An IP address is its own domain and has an empty suffix."""
    hostname = F.regexp_replace(
        F.substring_index("host", "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    is_ip_address = hostname.rlike(r"^(\[|[0-9.]+\z)")
    suffix = F.when(is_ip_address, "")
    domain = F.when(is_ip_address, hostname)
    for n_labels in sorted({entry.count(".") + 1 for entry in suffixes}, reverse=True):
        candidate_suffix = F.substring_index(hostname, ".", -n_labels)
        is_public_suffix = candidate_suffix.isin(list(suffixes))
        suffix = suffix.when(is_public_suffix, candidate_suffix)
        domain = domain.when(
            is_public_suffix, F.substring_index(hostname, ".", -n_labels - 1)
        )
    return hosts_df.withColumns(
        {
            "domain": domain.otherwise(F.substring_index(hostname, ".", -2)),
            "suffix": suffix.otherwise(F.substring_index(hostname, ".", -1)),
            "world": F.lit(""),
        }
    )
