"""A complete set of input tables in which nearly every row covers an edge case.

All data is synthetic, including the corrupt lines and malformed pages.
"""

import datetime as dt
import itertools
import random

from tests.builders import BASE_URL, card, detail_page, log_line, search_page, sighting

TITLES = [
    "Data Scientist",
    "Data Scientist ",
    "data scientist",
    'ML <b>"Engineer"</b> &amp; </tr>\nco',
    "RETAIL Statistician",
    "Analytics \N{ROCKET}",
    "Analytics \N{FULLWIDTH TILDE}",
    "Data Engineer",
    "",
    None,
]
COMPANIES = ["Acme", "acme", "R&D <td>", "", None]
LOCATIONS = [
    "Vela, WA 98101",
    "\N{NO-BREAK SPACE}Vela\t,WA \N{FULLWIDTH DIGIT NINE}",
    "Arbor, WA",
    "Dune, NJ",
    ", CA",
    "Vela, WA 98101-1200",
    "Vela,",
    "Ash, Elm, OR",
    None,
]
DATES = [
    "0001-01-01",
    "2023-08-01",
    "2023-12-31",
    "2024-01-15",
    "2024-01-16",
    "2024-01-29",
    "2024-01-30",
    "2024-02-20",
    "9999-12-31",
    "2023-02-29",
    "2024-1-20",
    "2024-01-20\n",
    " 2024-01-20",
    "",
    None,
]
TEXTS = [
    "Menu Home. 3+ years of the big data pipelines and data science. Apply now",
    "Menu Home. Build churn models, big data models and Résumé parsers. Apply now",
    "Menu Home. poll weights poll weights and sample size estimates. Apply now",
    'quote " back\\slash \r\n line \N{LINE SEPARATOR} \N{KELVIN SIGN}elvin İstanbul 数据 \x00 nul',
    "the of and",
    "word",
    "!word",
    " ",
    "",
    None,
]
DELIVERIES = [
    "2023-08-30T23:59:59",
    "2024-01-15T06:00",
    "2024-01-16T00:00",
    "2024-01-29T23:59:59.999999",
    "2024-01-30T00:00",
    "2024-03-10T02:30",
]
LONG_LINK = "/ad?" + "x" * 300
LONG_TITLE = "Data Engineer " + "\N{ROCKET}" * 36


def _sightings(rng: random.Random, n: int) -> list[dict]:
    links = [None, "", '/a?b="1"&c=<2>', *(f"/job/{i}" for i in range(n))]
    choices = (TITLES, COMPANIES, LOCATIONS, links, DATES, TEXTS, DELIVERIES)
    return [sighting(*map(rng.choice, choices)) for _ in range(n)]


def _pages() -> list[tuple]:
    results_html = "".join(
        [
            '<!-- <a href="/hidden">x</a> --><script>var a = "<a href=/no>";</script>',
            "<A HREF=/plain TITLE=' a > b '>x</A><a name=top><abbr href=/no><a href>",
            '<div data-x="<a href=/inside>"><a title="href=/no" href="/after">',
            card("Data Scientist", "/job/1"),
            card("Data Scientist", "/job/2", company=" <b></b> "),
            card("Data Scientist", "/job/3", location=" Dune, NJ &amp; more "),
            card("R&amp;D ML&#32;Lead", "/job/4?a=1&amp;b=2", "Caf&eacute;&nbsp;"),
            card("AI Lead", LONG_LINK),
            card("", "/job/5"),
            card("Statistician", "/job/tomorrow"),
            card("Programmer", "/job/failed"),
            f'<a href="/job/1" title="{LONG_TITLE} whole" data-tn-element="jobTitle">',
            f"{LONG_TITLE}...</a>",
            '<span class="company" itemprop="x">\n<span>\nAcme</span></span>',
            '<span itemprop="addressLocality"></span>',
            '<a data-tn-element="jobTitle" href="/job/6" title="Swallows the next">x</a>',
            card("Swallowed", "/job/7"),
            '<a data-tn-element="jobTitle" title="No link">x</a><span class="company">Acme</span>',
            '<span class="location">Arbor, WA</span>',
            '<a href="/job/8" data-tn-element="jobTitle">Cut</a><span class="location">Vela, W',
        ]
    )
    return [
        search_page(1, results_html),
        search_page(
            2,
            card("Data Scientist", "/job/1", "Other") + '<a href="/cut',
            "2024-01-28T23:59:59.5",
        ),
        search_page(3, None, "2024-01-25T06:00"),
        search_page(4, "", "2024-01-26T06:00"),
        search_page(5, card("ML Lead", "/job/1"), role=".NET+Dev", location="Élan,_NV"),
        search_page(6, card("ML Lead", "/job/9"), "2024-03-10T02:30"),
        detail_page(20, "/job/1", "<p>early</p>", "2024-01-28T01:00"),
        detail_page(12, "/job/1", "<p>tied, lower id</p>"),
        detail_page(
            13,
            "/job/1",
            "<p>Big data\r\n&amp;lt; a < b</p><STYLE>p > a {}</STYLE >models",
        ),
        detail_page(14, "/job/1", None, "2024-01-28T22:00"),
        detail_page(15, "/job/2", "<p title='>'>churn models<!-- never closed"),
        detail_page(16, "/job/3", ""),
        detail_page(17, "/job/4?a=1&b=2", "poll weights &#x1F680;<script>never closed"),
        detail_page(18, LONG_LINK, 'sponsored big data<a href="never closed>'),
        detail_page(19, "/job/tomorrow", "too late", "2024-01-29T00:00"),
        detail_page(21, "/job/failed", None),
        detail_page(22, "/job/9", "in the hour that clocks skip", "2024-03-10T02:45"),
        detail_page(23, "_odd name: 100% [a] {b} *#", "<p>unlisted</p>"),
    ]


def _redirects() -> list[tuple]:
    older_ts = dt.datetime(2024, 1, 1)
    newer_ts = dt.datetime(2024, 1, 2)
    chain = [f"{BASE_URL}/job/{i}" for i in range(40)]
    cycle = [f"{BASE_URL}/job/{i}" for i in (*range(40, 60), 50)]
    return [
        *(
            (url, target, newer_ts)
            for path in (chain, cycle)
            for url, target in itertools.pairwise(path)
        ),
        *(
            (f"{BASE_URL}/job/{i}", "https://gone.example.com", newer_ts)
            for i in range(70, 120)
        ),
        *(
            (f"{BASE_URL}/job/{i}", f"{BASE_URL}/job/{i}", newer_ts)
            for i in range(120, 130)
        ),
        *((f"{BASE_URL}/job/{i}", None, newer_ts) for i in range(35, 70)),
        *((url, "https://outdated.example.com", older_ts) for url in chain),
        *((url, "https://a-tie.example.com", newer_ts) for url in cycle),
    ]


def build_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    ideal_sightings = [
        sighting(
            "Data Scientist", "Ideal", "Vela, WA", date="2023-09-10", text=TEXTS[0]
        ),
        sighting("Data Scientist", "Ideal", "Arbor, WA", text=TEXTS[1]),
        sighting("Clerk", "Ideal", "Far, TX", date=None, text=TEXTS[2]),
        sighting("Mute", "Ideal", "Dune, NJ", text=None),
    ]
    sightings = _sightings(rng, 400) + ideal_sightings
    sightings += rng.sample(sightings, 40)
    edge_case_lines = [
        None,
        "",
        " \t",
        "503",
        "null",
        "[{}]",
        "{}",
        '{"title": "Data Sci',
        '{"title": "ML Lead"} trailing',
        '{"title": "ML Lead"}{"title": "twice"}',
        "{'title': 'ML Lead'}",
        '  {"Title": "x", "title": "ML \\u00e9",\r"company": 7, "location": ",WA", "date": true} ',
    ]
    payloads = _sightings(rng, 120) + sightings[:20] + edge_case_lines * 2
    ideal_postings = [
        ("Data Scientist", "Ideal", "WA"),
        ("Data Scientist", "Ideal", "WA"),
        ("Clerk", "Ideal", "TX"),
        ("Mute", "Ideal", "NJ"),
        ("Mute", "Ideal", "NY"),
    ]
    locations = [
        ("Vela", "WA"),
        ("Arbor", "WA"),
        ("Dune", "NJ"),
        ("NA", "NA"),
        (None, "WA"),
    ]
    ratings = [
        (
            rating_id,
            rng.choice(TITLES),
            rng.choice(COMPANIES),
            *rng.choice(locations),
            dt.datetime.fromisoformat(rng.choice(DELIVERIES[:3])),
            rng.choice([True, False, None]),
        )
        for rating_id in range(300)
    ]
    return {
        "sightings": sightings,
        "log_lines": [
            log_line(i, line, rng.choice(DELIVERIES[1:]))
            for i, line in enumerate(payloads)
        ],
        "crawl_pages": _pages(),
        "ideal_pages": [
            search_page(
                1, card("ML Lead", "/job/1", location="Arbor, WA"), "2024-01-02T06:00"
            ),
            detail_page(
                13, "/job/1", "<nav>Menu</nav>big data models", "2024-01-02T07:00"
            ),
        ],
        "link_redirects": _redirects() * 2,
        "posting_ratings": ratings + ratings[:30],
        "searches": [("data_science", "Vela,_WA")] * 2
        + [("Big_DATA_big", "Élan,_NV"), ("%s_1", "%"), ("_7", "")],
        "ideal_postings": ideal_postings,
        "seeker_picks": [
            (1, *ideal_postings[0], None),
            (1, *ideal_postings[0], 3),
            (1, *ideal_postings[2], 2_000_000_000),
            (1, *ideal_postings[3], 2_000_000_000),
            (2, *ideal_postings[2], 0),
            (2, *ideal_postings[0], -1),
            (3, "Data Scientist", None, "WA", 1),
            (4, *ideal_postings[0], 1),
            (4, *ideal_postings[4], 5),
        ],
        "stop_words": [("the",), ("of",), ("and",), ("Big",), ("don't",)],
    }
