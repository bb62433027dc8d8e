"""Test the HTML expressions against the standard library's parser on generated pages."""

import html
import time
from html.entities import html5
from html.parser import HTMLParser

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobquarry.functions.cards import card_fields, card_markup
from jobquarry.functions.entities import decode_entities, escape_html
from jobquarry.functions.markup import (
    extract_anchor_tags,
    html_to_text,
    extract_raw_attribute,
)
from jobquarry.operators.crawl import extract_anchors
from jobquarry.operators.descriptions import extract_text_blocks
from tests.builders import evaluate, table
from tests.compare import assert_same_rows

HTML_FRAGMENTS = [
    "plain text ",
    "a < b and c > d ",
    "line\nbreak\ttab ",
    "caf&eacute; &amp;lt; &#8211; &#x1F680; & more ",
    "<p>",
    "</P >",
    "<br/>",
    "<!DOCTYPE html>",
    "<?xml version='1.0'?>",
    "<!-- <a href='/commented'>x</a> <script> -->",
    "<script>var a = '<a href=/scripted>' + \"</p> <!--\";</script>",
    "<SCRIPT type='a>b'>if (a < b) {}</SCRIPT >",
    "<style>p > a { color: red }</style>",
    "<scripture>kept</scripture>",
    '<div data-path="a > b <a href=/quoted>">',
    "<a name=top>",
    "<article href='/no-anchor'>",
    '<a href="/one?a=1&amp;b=2" title=" R&amp;D " data-tn-element="jobTitle">',
    "<A TITLE='say \"hi\" > <' HREF=/two>",
    '<a\ndata-href="/decoy" title="href=/decoy"\nhref = "/three" data-tn-element="saveJob">',
    "<a href title=''>",
    "</a>",
]

pages = st.lists(
    st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=12).map("".join),
    min_size=30,
    max_size=30,
)
hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


class ReferenceHTMLParser(HTMLParser):
    def __init__(self, page: str) -> None:
        super().__init__()
        self.text, self.anchors = "", []
        self.feed(page)
        self.close()

    def handle_data(self, data: str) -> None:
        if self.cdata_elem is None:
            self.text += data.replace("\n", " ").replace("\t", " ")

    def handle_starttag(self, tag: str, attrs: list) -> None:
        values = {name: (value or "").strip() for name, value in attrs}
        if tag == "a" and "href" in values:
            is_job = values.get("data-tn-element") == "jobTitle"
            self.anchors.append((values.get("title"), values["href"], is_job))


@hypothesis_settings
@given(pages)
def test_html_to_text_matches_stdlib_parser(spark, batch):
    assert evaluate(spark, html_to_text(F.col("x")), batch) == [
        ReferenceHTMLParser(page).text for page in batch
    ]


@hypothesis_settings
@given(pages)
def test_extract_anchors_matches_stdlib_parser(spark, batch):
    expected = [
        (page_id, pos, *anchor)
        for page_id, page in enumerate(batch)
        for pos, anchor in enumerate(ReferenceHTMLParser(page).anchors)
    ]
    result = extract_anchors(
        table(spark, "page_id bigint, html string", enumerate(batch))
    )
    assert_same_rows(result, expected)


def test_unterminated_markup_consumes_remaining_input(spark):
    # Synthetic truncated pages.
    truncated = [
        "a<!-- b",
        "a<script>b</p>",
        "a<style",
        "a<p title='b>c",
        "a<a href=/b",
    ]
    result = evaluate(spark, html_to_text(F.col("x")), [*truncated, "a<", None])
    assert result == [*"aaaaa", "a<", None]
    assert evaluate(spark, extract_anchor_tags(F.col("x")), truncated) == [[]] * 5


def test_decode_entities_matches_stdlib_unescape(spark):
    named = [f"x&{name} y" for name in html5]
    codes = [0, 9, 65, *range(128, 160), 0xD800, 0xFEFF, 0x1F680, 0x110000, 10**30]
    numeric = [
        fmt.format(code) for code in codes for fmt in ("&#{};", "&#x{:x};z", "&#000{} ")
    ]
    edge_cases = [
        "&",
        "&&amp;",
        "&;",
        "&#;",
        "&#x;",
        "&notit;",
        "&nosuchname;",
        "&amp;amp;",
        "a & b; c",
        "",
    ]
    texts = named + numeric + edge_cases
    assert evaluate(spark, decode_entities(F.col("x")), texts) == list(
        map(html.unescape, texts)
    )


def test_query_parameters_in_attributes_are_not_decoded_as_entities(spark):
    decoded = evaluate(
        spark,
        decode_entities(F.col("x"), in_attribute=True),
        ["?a&copy=1&region&amp;&copy"],
    )
    assert decoded == ["?a&copy=1&region&©"]


def test_escape_and_decode_round_trip(spark):
    texts = ['<a href="x">&amp;</a>', "it's", ""]
    assert evaluate(spark, decode_entities(escape_html(F.col("x"))), texts) == texts
    assert evaluate(spark, escape_html(F.col("x")), ["&amp;<'", None]) == [
        "&amp;amp;&lt;'",
        "",
    ]


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<p x='",
        "<!--",
        "<script>",
        "<div ",
        "<nav>",
        "&",
        " a=b",
        'data-tn-element="jobTitle"',
    ],
)
def test_pathological_pages_parse_in_linear_time(spark, piece):
    # A synthetic page that would take minutes, or overflow the stack, if a regex backtracked.
    page = '<a href=x data-tn-element="jobTitle">' + piece * 200_000
    html_col = F.col("x")
    all_extractors = F.struct(
        F.length(html_to_text(html_col)),
        F.size(
            F.transform(
                extract_anchor_tags(html_col),
                lambda tag: extract_raw_attribute(tag, "title"),
            )
        ),
        F.size(F.transform(card_markup(html_col), card_fields)),
        F.size(extract_text_blocks(html_col)),
    )
    start_time = time.monotonic()
    evaluate(
        spark,
        all_extractors,
        [page, page + '</a><span class="location">x<', f"<a {piece * 200_000}>"],
    )
    assert time.monotonic() - start_time < 30
