"""URL filtering based on explicit allow/block rules, with host reputation as the fallback."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import typed_lit, optimization_barrier, let
from jobquarry.functions.entities import decode_entities
from jobquarry.llm.reputation import PUBLIC_SUFFIXES, compute_host_reputation
from jobquarry.operators.joins import lookup
from jobquarry.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

_TAG_PATTERN = "<[^<>]*>"
_HIDDEN_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|title)[\s>].*?(?:</\1\s*>|\z)"
)
_ARTICLE_PATTERN = r"(?is)<article(?:\s[^<>]*)?>(.*?)(?:</article\s*>|\z)"
_HEADLINE_PATTERN = r"(?is)\A(?:\s|<(?!h1[\s>])[^<>]*>)*+<h1[\s>].*?</h1\s*>"


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.5,
    z: float = 1.645,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Assign each page an allow or block verdict based on its ``url``.

    Returns ``page_id, host, path, rule, verdict, bad_rate, bad_rate_low``.

    ``rules`` is a small mapping such as ``{"example.com/ads/": BLOCK}``. A rule matches URLs on its
    host or any subdomain by path prefix. The longest matching rule wins, with ties going to the
    longer host. If no rule matches, the page is blocked when the lower posterior bound of its
    host's bad-page rate exceeds ``max_bad_rate``. :func:`compute_host_reputation` estimates that
    rate from ``outcomes`` (``url, is_bad``). Without outcomes, only rules can block a page.

    Neither input is deduplicated: every page row produces one output row regardless of its ID, and
    duplicate outcomes are all counted. A URL that is null or has no ``://`` gets an empty host and
    path.
    """
    path = F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, 2), F.lit(""))
    parsed = pages.select("page_id", url_host("url").alias("host"), path.alias("path"))
    host_labels = outcomes.select(url_host("url").alias("host"), "is_bad")
    with_reputation = lookup(
        parsed, compute_host_reputation(parsed, host_labels, z, suffixes), ["host"]
    )
    reputation_verdict = F.when(F.col("bad_rate_low") > max_bad_rate, BLOCK).otherwise(
        ALLOW
    )
    return with_reputation.withColumn(
        "match", _longest_matching_rule(rules or {})
    ).select(
        *parsed.columns,
        F.concat("match.host", "match.path").alias("rule"),
        F.coalesce("match.verdict", reputation_verdict).alias("verdict"),
        "bad_rate",
        "bad_rate_low",
    )


def url_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and the path, query or fragment; lowercase A-Z."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW!r} or {BLOCK!r}")
    entries = []
    for rule in sorted(rules, key=lambda rule: (-len(rule), -rule.find("/"))):
        host, slash, path = rule.partition("/")
        entries.append(
            {"host": host.lower(), "path": slash + path, "verdict": rules[rule]}
        )

    def matches_url(rule: Column) -> Column:
        dot = F.lit(".")
        host_matches = F.concat(dot, "host").endswith(F.concat(dot, rule["host"]))
        return host_matches & F.col("path").startswith(rule["path"])

    sorted_rules = typed_lit(
        entries, "array<struct<host: string, path: string, verdict: string>>"
    )
    return F.get(F.filter(sorted_rules, matches_url), 0)


def label_pages(
    pages: DataFrame, docs: DataFrame, labels: DataFrame, min_chars: int = 100
) -> DataFrame:
    """Return ``url, is_bad`` for pages that match a labelled document.

    Pages and documents share no ID, so they are joined on their longest paragraph, provided it has
    at least ``min_chars`` characters. If it is shorter or has no match, the join falls back to the
    full article text, ignoring whitespace, first with the headline and then without. If a page has
    no article element, the entire page is used.

    A document is bad if its ``quality`` is 0 or it is ``toxic``. A page is bad if most of its
    matching documents are. Null labels and null or blank texts never match.
    """

    def longest_paragraph(paragraphs: Column) -> Column:
        with_lengths = F.transform(
            paragraphs, lambda text: F.struct(F.octet_length(text), text.alias("it"))
        )
        return F.array_max(with_lengths)["it"]

    def paragraph_join_key(paragraph_col: str) -> Column:
        return F.when(
            F.length(paragraph_col) >= min_chars, F.xxhash64(F.trim(paragraph_col))
        )

    is_bad = (F.col("quality") == 0) | (F.coalesce("toxic", F.lit(0)) == 1)
    label_counts = labels.groupBy("doc_id").agg(
        F.count(is_bad).alias("n"), F.count_if(is_bad).alias("bad")
    )
    n_labels, n_bad = (F.sum(F.col("count") * F.col(name)) for name in ("n", "bad"))
    verdicts = (
        docs.select(
            "doc_id",
            "text",
            optimization_barrier(longest_paragraph(F.split("text", "\n"))).alias(
                "paragraph"
            ),
        )
        .withColumn(
            "key",
            F.explode(
                F.array(
                    paragraph_join_key("paragraph"), _full_text_join_key(F.col("text"))
                )
            ),
        )
        .groupBy("doc_id", "key")
        .count()
        .join(label_counts.filter("n > 0"), "doc_id")
        .dropna()
        .groupBy("key")
        .agg((2 * n_bad > n_labels).alias("is_bad"))
    )
    page_keys = (
        pages.select(
            "url",
            "html",
            optimization_barrier(
                longest_paragraph(F.split("html", _TAG_PATTERN))
            ).alias("raw"),
        )
        .select(
            "url",
            "html",
            optimization_barrier(decode_entities(F.col("raw"))).alias("paragraph"),
        )
        .select(
            "url",
            F.array_prepend(
                _article_join_keys("html"), paragraph_join_key("paragraph")
            ).alias("keys"),
        )
    )
    verdict_lookup = materialize(verdicts, "verdicts").toDF("key", "found")
    matched = materialize(page_keys, "keys").withColumn(
        "is_bad", F.lit(None).cast("boolean")
    )
    for key_index in range(3):
        joined = lookup(
            matched.withColumn("key", F.col("keys")[key_index]), verdict_lookup, ["key"]
        )
        matched = joined.select(
            "url", "keys", F.coalesce("is_bad", "found").alias("is_bad")
        )
    return matched.filter(F.isnotnull("is_bad")).drop("keys")


def _article_join_keys(html_col: str) -> Column:
    """Return the :func:`_full_text_join_key` of a page's article with and without its headline."""

    def extract_article(page: Column) -> Column:
        return F.when(
            page.rlike(_ARTICLE_PATTERN), F.regexp_extract(page, _ARTICLE_PATTERN, 1)
        ).otherwise(page)

    def to_join_key(markup: Column) -> Column:
        return _full_text_join_key(
            decode_entities(F.regexp_replace(markup, _TAG_PATTERN, ""))
        )

    article = let(
        F.regexp_replace(html_col, _HIDDEN_CONTENT_PATTERN, ""), extract_article
    )
    return F.transform(
        let(
            article,
            lambda html: F.array(html, F.regexp_replace(html, _HEADLINE_PATTERN, "")),
        ),
        to_join_key,
    )


def _full_text_join_key(text: Column) -> Column:
    """Hash the text with whitespace removed, or return null if it is blank.

    The hash is namespaced to keep it distinct from paragraph join keys.
    """
    normalized = F.regexp_replace(text, r"\s+", "")
    return let(
        normalized, lambda value: F.when(value != "", F.xxhash64(F.lit("whole"), value))
    )
