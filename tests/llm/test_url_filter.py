"""Tests for URL rules and host reputation. All hosts are synthetic."""

import numpy as np
import pytest

from jobquarry.llm.queries import URL_RULES
from jobquarry.llm.reputation import estimate_prior_strength
from jobquarry.llm.tables import TABLE_SCHEMAS
from jobquarry.llm.url_filter import filter_urls, label_pages
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, table

PAGES = "page_id bigint, url string"
OUTCOMES = "url string, is_bad boolean"


def make_labelled_urls(host: str, n_bad: int, n_good: int) -> list[tuple[str, bool]]:
    return [(f"http://{host}/", i < n_bad) for i in range(n_bad + n_good)]


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/" + "a" * 100_000
    cases = [
        (
            1,
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
        ),
        (2, "http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/"),
        (3, "http://notexample.com/en/", "notexample.com", "/en/", "com/"),
        (4, "http://a.com?x=/en/", "a.com", "", None),
        (5, "http://É.net/ES/http://b", "É.net", "/ES/http://b", None),
        (6, "a.net/es/", "", "", None),
        (7, f"http://a.org{long_path}", "a.org", long_path, None),
        (8, "", "", "", None),
        (None, None, "", "", None),
        *[(9, "://net/fr/", "net", "/fr/", "net/fr/")] * 2,
    ]
    result = filter_urls(
        table(spark, cases, PAGES), table(spark, [], OUTCOMES), URL_RULES
    )
    expected = [
        (case[0], *case[2:], URL_RULES.get(case[-1], "allow")) for case in cases
    ]
    assert_same_rows(result.drop("bad_rate", "bad_rate_low"), expected)


def test_host_reputation_follows_domain_prior_until_enough_evidence(spark):
    outcomes = make_labelled_urls("huge.farm.co.uk", 0, 3000) + make_labelled_urls(
        "once.site0.co.uk", 1, 0
    )
    outcomes += make_labelled_urls("often.site1.co.uk", 300, 3) + [
        (None, None),
        ("http://x.org/", None),
    ]
    for i in range(40):
        outcomes += make_labelled_urls(f"h{i}.farm.co.uk", 19, 1)
        for host in "abcd":
            outcomes += make_labelled_urls(f"{host}.site{i}.co.uk", 2, 18)
    expected = {
        "h1.farm.co.uk": "block",
        "unseen.farm.co.uk:8080": "block",
        "huge.farm.co.uk": "allow",
        "once.site0.co.uk": "allow",
        "often.site1.co.uk": "block",
        "unseen.co.uk": "allow",
        "10.0.0.1": "allow",
    }
    pages = table(spark, [(1, f"http://{host}/") for host in expected], PAGES)
    result = filter_urls(pages, table(spark, outcomes, OUTCOMES)).collect()
    assert {row.host: row.verdict for row in result} == expected
    assert all(0 <= row.bad_rate_low < row.bad_rate < 1 for row in result)


@pytest.mark.parametrize("strength", [5, 40])
def test_recovers_prior_strength(spark, strength):
    rng = np.random.default_rng(0)
    domains = rng.integers(0, 100, 5000)
    n_pages = rng.integers(1, 80, 5000)
    prior_means = rng.uniform(0.2, 0.6, 100)[domains]
    n_bad = rng.binomial(
        n_pages, rng.beta(strength * prior_means, strength * (1 - prior_means))
    )
    hosts = table(
        spark, list(zip(domains, n_pages, n_bad)), "domain bigint, n bigint, bad bigint"
    )
    assert estimate_prior_strength(hosts, "domain") == pytest.approx(strength, rel=0.15)


def test_pages_inherit_labels_from_matching_documents(spark):
    docs = documents(spark, [(1, "x\nspam & more spam"), (2, "a fine text"), (3, None)])
    labels = table(spark, [(1, 0, 0), (2, 1, 0), (3, 0, 1)], TABLE_SCHEMAS["labels"])
    page_rows = [
        ("a", "<p>spam &amp; more spam<p>y"),
        ("b", "<b>a fine text</b>"),
        ("c", None),
    ]
    outcomes = label_pages(
        table(spark, page_rows, "url string, html string"), docs, labels, 5
    )
    assert_same_rows(outcomes, [("a", True), ("b", False)])


def test_falls_back_to_full_text_match_when_no_paragraph_matches(spark):
    # These texts and pages are synthetic.
    texts = [(1, "win & win\nclick  here"), (2, "News\na fine text"), (3, " \n")]
    labels = table(spark, [(1, 0, 0), (2, 1, 0), (3, 0, 1)], TABLE_SCHEMAS["labels"])
    spam = "<article><header><h1>Win</h1></header><p>win &amp; <b>w</b>in<br>click here</article>"
    page_rows = [
        (
            "short",
            f"<script>'<article>'</script><nav>home</nav>{spam}<footer>us</footer>",
        ),
        ("long advert", f"<div>{'buy ' * 40}</div>{spam}"),
        ("headline", "<ARTICLE id=a><h1>News</h1><!-- a > b --><p>a fine text"),
        ("no article", "<title>Daily</title><p>News<p>a fine text"),
        ("one line", "<article><p>win &amp; win</article>"),
        ("blank", "<article> </article>"),
    ]
    pages = table(spark, page_rows, "url string, html string")
    assert_same_rows(
        label_pages(pages, documents(spark, texts), labels),
        [
            ("short", True),
            ("long advert", True),
            ("headline", False),
            ("no article", False),
        ],
    )


def test_handles_empty_input(spark):
    outcomes = table(spark, make_labelled_urls("a.com", 1, 1), OUTCOMES)
    assert filter_urls(table(spark, [], PAGES), outcomes).collect() == []
