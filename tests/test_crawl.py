"""Test extraction of sightings and job descriptions from crawled pages."""

import datetime as dt

from pyspark.sql import functions as F

from jobquarry.operators import crawl, features, joins
from jobquarry.operators.described_ranking import (
    build_postings_with_descriptions,
    rank_by_description,
)
from jobquarry.operators.descriptions import (
    extract_descriptions,
    detect_boilerplate,
    extract_page_blocks,
)
from jobquarry.sources.tables import read_table
from tests.builders import TODAY, card, detail_page, search_page, table
from tests.compare import rows

MIXED_LAYOUT_HTML = """
<a href="/job/1" title="Data Scientist" data-tn-element="jobTitle"><b>Data</b> Scientist</a>
<span class="company" itemprop="hiringOrganization">
<span itemprop="name">
Acme</span></span>
<span itemprop="addressLocality">Vela, WA 98101</span>

<a data-tn-element="jobTitle" href="/job/2" title="R&amp;D Engineer">R&amp;D Eng...</a>
<span class="company">
<a class="firm" href="/firm/beta" target="_blank">
Beta Labs</a></span>
<span class="location">Spanaway span, OR </span>
"""


def test_extracts_fields_and_links_from_both_card_layouts(spark):
    cards = crawl.extract_linked_cards(
        table(spark, "crawl_pages", [search_page(1, MIXED_LAYOUT_HTML)])
    )
    assert rows(cards.select("pos", "title", "company", "location", "href")) == [
        (0, "Data Scientist", "Acme", "Vela, WA 98101", "/job/1"),
        (1, "R&D Engineer", "Beta Labs", "Spanaway span, OR ", "/job/2"),
    ]


def test_duplicate_titles_match_links_in_order(spark):
    long_title = "x" * 50
    titles = ["A", "A", "B", None, "A", long_title + "..."]
    links = [
        (None, "/0"),
        ("B", "/1"),
        ("A", "/2"),
        ("A", "/3"),
        (long_title + " whole", "/4"),
    ]
    cards = table(
        spark,
        "page_id int, pos int, title string",
        [(1, *pair) for pair in enumerate(titles)],
    )
    anchors = table(
        spark,
        "page_id int, pos int, title string, href string",
        [(1, pos, *link) for pos, link in enumerate(links)]
        + [(2, 0, "A", "/other-page")],
    )
    hrefs = [
        row.href
        for row in crawl.match_cards_to_links(cards, anchors).orderBy("pos").collect()
    ]
    assert hrefs == ["/2", "/3", "/1", None, None, "/4"]


def test_reports_first_failure_reason_and_counts_all_cards(spark):
    unlinked = card("Clerk", "/job/1").replace('title="Clerk"', "")
    html = (
        card("", "/job/1", "")
        + card("A", "/job/1", "")
        + unlinked
        + card("B", "/none")
        + card("C", "/job/1")
    )
    pages = table(
        spark,
        "crawl_pages",
        [search_page(1, html), search_page(2, None), detail_page(3, "/job/1", "x")],
    )
    outcomes = crawl.card_outcomes(pages)
    assert rows(outcomes.select("pos", "detail_page_id", "outcome")) == [
        (0, None, "no_title"),
        (1, 3, "no_company"),
        (2, None, "no_link"),
        (3, None, "no_detail"),
        (4, 3, "ok"),
    ]
    report = crawl.page_report(crawl.filter_pages_by_kind(pages, "search"), outcomes)
    assert rows(report.select("page_id", "n_cards", "n_failed")) == [
        (1, 5, 4),
        (2, 0, 0),
    ]
    health = crawl.crawl_health(
        table(spark, "searches", [("data_science", "Vela,_WA")]), report
    )
    assert rows(health.drop("role", "location")) == [
        (dt.date(2024, 1, 28), 2, 5, 4, "broken")
    ]


def test_long_link_is_truncated_only_after_lookup(spark):
    link = "/" + "x" * 299
    pages = [
        search_page(1, card("A", link)),
        detail_page(2, link, "<p>right</p>"),
        detail_page(3, link[:250], "<p>wrong</p>"),
    ]
    sightings = crawl.ingest_pages(table(spark, "crawl_pages", pages))
    assert rows(sightings) == [
        (1, 0, "A", "Acme", "Vela, WA", link[:250], "2024-01-28", "right")
    ]


def test_skewed_join_key_does_not_duplicate_or_drop_cards(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    pages = [
        search_page(i, card("Sponsored", "/ad") + card("Own", f"/job/{i}"))
        for i in range(100)
    ]
    pages += [detail_page(100 + i, "/ad", f"fetch {i}") for i in range(100)]
    sightings = crawl.ingest_pages(table(spark, "crawl_pages", pages))
    assert rows(
        sightings.groupBy("text").agg(F.count("*"), F.count_distinct("page_id"))
    ) == [("fetch 99", 100, 100)]


def extract_page_descriptions(pages, archive=None):
    return extract_descriptions(
        extract_page_blocks(pages),
        detect_boilerplate(extract_page_blocks(archive or pages)),
    )


def build_job_page(employer: str, intro: str, extra_html: str = "") -> str:
    return (
        f"<html><head><title>Careers at {employer}</title><script>'<p>no</p>'</script></head><body>"
        "<NAV><ul><li>Home</li></ul></NAV><div data-a='1 > 0' class='top cookie-bar'>"
        "<div><div>Cookies!</div>Accept</div>or not</div><svg class='logo'/>"
        f"<div class='address'><p>{intro}</p></div>"
        "<h2>The job</h2><li>Paid <b>leave</b> &amp; lunch.</li>"
        f"{extra_html}<footer>Save this job.</footer></body></html>"
    )


def test_descriptions_exclude_layout_and_boilerplate_but_keep_shared_benefits(
    spark, monkeypatch
):
    htmls = [
        build_job_page(name, f"We are {name}.", f"<p>Listed {len(name)} days ago</p>")
        for name in ("A", "Be", "Cee")
    ]
    htmls += [build_job_page("Big", "We advertise a lot.")] * 20
    htmls += [
        "<p>Sorry, this job has been filled.</p>",
        "",
        None,
        "<p>Cut off<nav>Home",
    ]
    pages = table(
        spark,
        "crawl_pages",
        [detail_page(i, f"/job/{i}", html) for i, html in enumerate(htmls)],
    )
    benefits = "\nThe job\nPaid leave & lunch."
    expected = [(f"We are {name}.{benefits}", 1) for name in ("A", "Be", "Cee")]
    expected += [(f"We advertise a lot.{benefits}", 0)] * 20 + [
        ("", 1),
        ("", 0),
        (None, None),
        ("Cut off", 0),
    ]
    for limit in (features.MAX_INLINE_TERMS, 0):
        monkeypatch.setattr(features, "MAX_INLINE_TERMS", limit)
        actual = (
            extract_page_descriptions(pages)
            .orderBy("page_id")
            .select("description", "n_notices")
        )
        assert list(map(tuple, actual.collect())) == expected


def test_extracts_description_despite_misleading_class_names_and_deep_nesting(spark):
    job_text = "We build churn models for rail travel."
    htmls = [
        f'<div class="ad-description">{job_text}</div><div class="ad">Buy</div>',
        f'<div class="content sidebar-right"><p>{job_text}</div>',
        f'<p class="notice">Cookies<p>{job_text}',
        f'<div id="topNav">Home</div>{job_text}<div class="site-footer">Terms</div>',
        f'<div class="menu">{"<div>" * 20}Deep{"</div>" * 20}More</div><p>{job_text}',
        f'<ul><li class="share">Mail<li>{job_text}</ul>',
        f'<![odd]><a title="&#{"9" * 5000};">{job_text}',
    ]
    pages = table(
        spark, "crawl_pages", [detail_page(i, "/job", h) for i, h in enumerate(htmls)]
    )
    assert rows(extract_page_descriptions(pages).select("description")) == [
        (job_text,)
    ] * len(htmls)


def test_description_is_independent_of_batch_size(spark):
    htmls = [
        build_job_page(f"firm {i}", "x" * i, "<p>Apply today!</p>") for i in range(200)
    ]
    pages = table(
        spark, "crawl_pages", [detail_page(i, "/job", h) for i, h in enumerate(htmls)]
    )
    single_page = rows(
        extract_page_descriptions(pages.filter("page_id = 7"), archive=pages)
    )
    assert (
        single_page == rows(extract_page_descriptions(pages).filter("page_id = 7"))
        and "Apply" not in single_page[0][2]
    )


def test_crawled_descriptions_keep_job_content_and_exclude_boilerplate(
    spark, medium_dir
):
    pages = read_table(spark, medium_dir, "crawl_pages")
    actual = (
        extract_page_descriptions(pages)
        .join(pages.filter("html IS NOT NULL"), "page_id")
        .collect()
    )
    boilerplate = [
        "Careers at",
        "Sign in",
        "cookies",
        "Save this job",
        "©",
        "days ago",
        "still looking",
        "Sorry",
    ]
    assert {
        text for row in actual for text in boilerplate if text in row.description
    } == set()
    complete_pages = [
        row for row in actual if "<h2>" in row.html and "</footer>" in row.html
    ]
    assert len(complete_pages) > 500
    for row in complete_pages:
        n_blocks = 1 + row.html.count("<h2>") + row.html.count("<li>")
        assert len(row.description.split("\n")) == n_blocks


def test_ranking_by_description_ignores_shared_navigation(spark):
    def build_crawl_pages(*jobs):
        cards = "".join(card(title, f"/{title}") for title, _, _ in jobs)
        detail_pages = [
            detail_page(i, f"/{title}", f"<nav>{nav_text} </nav><p>{job_text}</p>")
            for i, (title, nav_text, job_text) in enumerate(jobs)
        ]
        return table(spark, "crawl_pages", [search_page(9, cards), *detail_pages])

    description = "build churn models"
    crawls = [
        build_crawl_pages(
            ("ML Twin", "sign up", description), ("ML Van", "find jobs", "drive vans")
        ),
        build_crawl_pages(("Ideal", "find jobs", description)),
    ]
    ideals = table(spark, "ideal_postings", [("Ideal", "Acme", "WA")])
    ranked = rank_by_description(
        build_postings_with_descriptions(crawls), ideals, TODAY
    )
    assert rows(
        ranked.select("title", "description", "rank", "score", "page_score")
    ) == [
        ("Ideal", description, None, None, None),
        ("ML Twin", description, 1, 100.0, 24.0),
        ("ML Van", "drive vans", 2, 0.0, 9.0),
    ]
