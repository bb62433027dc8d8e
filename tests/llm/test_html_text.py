"""Test HTML-to-text rendering against handwritten layouts and malformed markup."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobquarry.llm.html_text import render_html, render_pages
from tests.compare import assert_same_rows
from tests.llm.corpus import table

LAYOUT_CASES = {
    "<h1>A</h1><p>b\n  <b>c</b>d<br>e<p>f</p><div>g</div><div>h</div>": "A\n\nb cd\ne\n\nf\n\ng\nh",
    "<p><b>one<br><p>two</p>three</p>four": "one\n\ntwo\n\nthree\n\nfour",
    "a<br><br>b &amp; c&nbsp;&#233; 1 < 2 &lt;p&gt;": "a\n\nb & c é 1 < 2 <p>",
    "<ul><li>a<ol start=9><li>b<br>c<li>d</ol><li>e</ul>f": (
        "- a\n  9. b\n     c\n  10. d\n- e\n\nf"
    ),
    "<ul><li></li><li>a</ul>": "- a",
    "<dl><dt>a<dd>b<dt>c</dl><blockquote>d</blockquote>": "a\n  b\nc\n\n  d",
    "<pre>\nif a:\n\n    <b>b  c</b></pre>d": "if a:\n\n    b  c\n\nd",
    "<table><tr><th>Name<th>N<tr><td>a<td>1<tr><td>中文字<td>22</table>": (
        "Name    N\na       1\n中文字  22"
    ),
    "<table><caption>T<td rowspan=2>a<br>b<td>c<td>d<tr><td colspan=2>long one</table>": (
        "T\na  c  d\nb\n   long one"
    ),
    "<table><td>a<td><table><td>b<td>c<tr><td>d</table></table>": "a  b  c\n   d",
    "<td>a</td><i style='display:block'>b</i><div style='display: inline'>c</div>d": "a\nb\ncd",
    "<b><p>a</b>b</p>c": "ab\n\nc",
    "<select><option>a<option>b</select>": "a\nb",
    "<style>i{display:block}.c{white-space:pre}</style>a<i class=c>b  c</i>d": "a\nb  c\nd",
    "<style>a:hover, a::after{display:block}</style>a <a>b</a> c": "a b c",
    "<ol type=a start=26><li>x<li>y<li value=0>z</ol>": "z. x\naa. y\n0. z",
    "<ol type=I start=1994><li>x<li value=4000>y</ol>": "MCMXCIV. x\n4000. y",
    "<ol reversed><li>x<ol><li>y</ol><li>z</ol>": "2. x\n   1. y\n1. z",
    "<table><tfoot><tr><td>sum<tbody><tr><td>a<tr><td>b</table>": "a\nb\nsum",
    "<table><td align=center>a<td align=RIGHT>1<tr><td>bcdef<td>1000</table>": (
        "  a       1\nbcdef  1000"
    ),
    "<textarea>\n<b>a</b>  &amp;lt;</textarea><xmp><i>b</i> &lt;</xmp>": (
        "<b>a</b>  &lt;\n\n<i>b</i> &lt;"
    ),
    "a<xmp><i>never closed": "a\n\n<i>never closed",
    "<textarea>a &amp;lt;<p>never closed": "a &lt;\n\nnever closed",
    "<p style='white-space:pre-line'>a    b\n  co&shy;operate</p>": "a b\ncooperate",
}

HIDDEN_CONTENT_CASES = [
    "<head><title>no</title><meta charset=x><style>no</style>yes",
    "<script>var a = '</p>no';</script><!-- <p>no -->yes",
    "<p hidden>no<p>yes",
    "<title>no <!-- no</title>yes",
    "<TITLE>The <script> tag</TITLE >yes",
    "<svg><title>no</svg>yes",
    "<title>no</title><svg><title/></svg>yes",
    "<div style='color: red; DISPLAY : none'>no<div>no</div>no</div>yes",
    "<div style='visibility:hidden'>no<i style='visibility: visible'>yes</i></div>",
    "<template><p>no</template><noscript><div>no</noscript>yes",
    "<details><summary>yes</summary>no<p>no</details><dialog>no</dialog>",
    "<svg><title>no</title><path/></svg><![if no]><![no]>yes",
    "<a title='no>no'>yes</a><a href='no",
    "yes<!-- no <p>no</p>",
    "<style>.a, #b, DIV.c.d{display:none}</style><p class='x a'>no<p id=b>no<div class=c>yes",
    "<p class=a>no</p>yes<style media=all>@import 'x'; /* } */ .a {display: none}</style>",
    "<style>.a > i, .b i{display:none}</style><p class=a><i>no</i><b><i>yes</i><p class=b><b><i>no",
    "<style>.js body > p{visibility:hidden}</style><html class=js><body><p>no</p><div><p>yes",
    "<style>#a{display:block}.b{display:none}</style><p id=a class=b>yes<p class=b>no",
    "<style>p{display:none}</style><p style='display:block'>yes<p>no",
    "<style>p{display:none !important}</style><p style='display:block'>no</p>yes",
    "<style>body{display:none}@media print{p{display:none}}p:empty{display:none}</style><p>yes",
    "<style media='screen and (max-width:9px)'>p{display:none}</style><p>yes",
    "<style>p{display:none}@media (min-width:9px){.a{display:flex}}</style><p class=a>yes<p>no",
    "<style>.m{display:none}nav:hover .m{display:block}</style><p class=m>no<nav><p class=m>yes",
    "<!-- <style>p{display:none}</style> --><script>'<style>p{display:none}'</script><p>yes",
]


@pytest.mark.parametrize("html", LAYOUT_CASES)
def test_layout(html):
    assert render_html(html) == LAYOUT_CASES[html]


@pytest.mark.parametrize("html", HIDDEN_CONTENT_CASES)
def test_excludes_hidden_text(html):
    assert render_html(html) == "yes"


TAGS = "a b br caption dd div h1 h2 li ol option p pre table tbody td th tr ul".split()


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            ["x", *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/"))]
        )
    )
)
def test_preserves_visible_words_in_malformed_html(parts):
    numbered_parts = [
        f" w{i} " if part == "x" else part for i, part in enumerate(parts)
    ]
    html = "".join(numbered_parts)
    assert sorted(re.findall(r"w\d+", render_html(html))) == sorted(
        re.findall(r"w\d+", html)
    )


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from([*"{}()[],;:.#>+*@'\\ ", "/*", "*/", "p", "{display:none}"])
    )
)
def test_renders_body_text_with_arbitrary_css(parts):
    assert render_html(f"<style>{''.join(parts)}</style>yes<p>maybe").startswith("yes")


def test_handles_edge_case_rows_and_empty_input(spark):
    cases = [
        (1, None, None),
        (2, "", ""),
        (2, f"&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
        (None, "<p>a", "a"),
        *[(3, "b", "b")] * 2,
        (4, "<div>" * 20_000 + "deep", "deep"),
        (
            4,
            "<style>.a div div{display:none}</style>" + "<div>" * 20_000 + "deep",
            "deep",
        ),
        (5, "<table><td>" * 3_000 + "deep", "deep"),
        (6, "<p>word" * 50_000, "\n\n".join(["word"] * 50_000)),
    ]
    pages = table(spark, cases, "page_id bigint, html string, text string")
    assert_same_rows(render_pages(pages), pages.select("page_id", "text"))
    assert render_pages(pages.limit(0)).collect() == []
