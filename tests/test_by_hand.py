"""Test named queries on six synthetic postings against manually calculated results.

Three postings contain the bigram "red fox", two "blue owl" and one "fox runs". The IDF is therefore
ln(7/4) for "red fox" and ln(7/2) for "fox runs", giving "red fox runs" a cosine similarity of 0.408
with the ideal posting "red fox".
"""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from jobquarry.plans.catalog import QUERIES
from tests.builders import (
    NOON,
    arrow_table,
    card,
    detail_page,
    log_line,
    search_page,
    sighting,
)
from tests.compare import assert_same_rows

LATE = "2024-01-29T08:00"
EXPECTED_COSINE = math.log(7 / 4) / math.hypot(math.log(7 / 4), math.log(7 / 2))

TABLES = {
    "sightings": [
        sighting(
            link="/old",
            date="2024-01-02",
            text="blue owl",
            delivered="2024-01-02T08:00",
        ),
        *[sighting(link="/new", date="2024-01-03", text="red fox", delivered=LATE)] * 2,
        sighting("ML Lead", text="red the fox", delivered=LATE),
        sighting(
            "ML Lead",
            "Birch",
            date="2024-01-30",
            text="red fox runs",
            delivered=str(NOON),
        ),
        sighting(
            "Statistician", None, "Dune, NJ", "/s", "2024-01-15", "blue owl", LATE
        ),
        sighting("Clerk", "Acme", "Nowhere", "/c", "someday", None, LATE),
        sighting(
            "AI Lead", "Cedar", date="2024-01-31", text="blue owl", delivered=LATE
        ),
    ],
    # Including this line lowers the IDF of "red fox" to ln(7/5) and the cosine similarity to 0.259.
    "log_lines": [
        log_line(1, sighting("AI Lead", "Cedar", date="2024-02-01", text="red fox"))
    ],
    "crawl_pages": [
        search_page(
            1,
            card("ML Lead", "/job/1", "Birch") * 2,
            "2024-01-25T06:00",
            "red_fox",
            "x",
        ),
        search_page(
            2,
            card("ML Lead", "/b", "Birch") + card("B", "/b"),
            role="owl",
            location="x",
        ),
        detail_page(3, "/job/1", "red hen", "2024-01-25T07:00"),
        detail_page(4, "/b", "text"),
    ],
    "searches": [("red_fox", "x"), ("owl", "x")],
    "ideal_postings": [("Data Scientist", "Acme", "WA")],
    "seeker_picks": [
        (1, "Data Scientist", "Acme", "WA", 3),
        (1, "AI Lead", "Cedar", "WA", None),
    ],
    "posting_ratings": [
        (1, "ML Lead", "Acme", "Vela", "WA", NOON, True),
        (2, "ML Lead", "Birch", "Vela", "WA", NOON, True),
        (3, "ML Lead", "Birch", "Vela", "WA", NOON, False),
        (4, "AI Lead", "Cedar", "Vela", "WA", NOON, True),
    ],
    "stop_words": [("the",)],
}


def january(day: int) -> dt.date:
    return dt.date(2024, 1, day)


# Query name -> (columns to check, all expected rows).
EXPECTED = {
    "log_quality_by_day": (
        "*",
        [
            (january(2), 1, 0, 0, 0, 0, 0, 0, 0),
            (january(29), 6, 1, 2, 1, 4, 1, 1, 1),
            (january(30), 1, 0, 0, 0, 0, 0, 0, 0),
        ],
    ),
    "first_seen": (
        "date",
        [(None,), *((january(day),) for day in (2, 15, 25, 30, 31))],
    ),
    "latest_sighting": (
        "link date",
        [
            ("/new", january(3)),
            ("/s", january(15)),
            ("/c", None),
            *(("/job/1", january(day)) for day in (25, 30, 31)),
        ],
    ),
    "export_postings": (
        "job_id date",
        [(1, None), *zip(range(4, 9), map(january, (2, 15, 25, 30, 31)))],
    ),
    "listing_funnel": ("n n_lost", [(8, None), (6, 2), (5, 1), (5, 0), (3, 2)]),
    "top_employers": (
        "*",
        [
            ("WA", 1, "Acme", 2, 1, 0.5),
            ("WA", 2, "Birch", 1, 1, 0.25),
            ("WA", 3, "Cedar", 1, 1, 0.25),
        ],
    ),
    "search_postings": (
        "role rank company hits n_matches",
        [
            ("red_fox", 1, "Birch", 2, 3),
            ("red_fox", 2, "Acme", 2, 3),
            ("red_fox", 3, "Acme", 2, 3),
            ("owl", 1, "Cedar", 1, 2),
            ("owl", 2, None, 1, 2),
        ],
    ),
    "search_yield": ("*", [("red_fox", "x", 2, 1, 0), ("owl", "x", 2, 2, 1)]),
    "class_phrases": (
        "*",
        [
            ("DS", 1, "red fox", 1, 2, 0.6),
            ("ML", 1, "red fox", 2, 1, 0.75),
            ("ML", 2, "fox runs", 1, 0, 0.5),
            ("STAT", 1, "blue owl", 1, 1, 0.8),
            ("AI", 1, "blue owl", 1, 1, 0.8),
        ],
    ),
    "approx_common_bigrams": ("*", [("red fox", 3), ("blue owl", 2), ("fox runs", 1)]),
    "hash_width_error": (
        "*",
        [(width, 3, 3, 1, 3, 0.0, 0.0) for width in (350, 4096, 262144)],
    ),
    "best_matches": (
        "position company score",
        [(1, "Acme", 100.0), (2, "Birch", 40.0), (3, "Cedar", 0.0)],
    ),
    "evaluate_score": (
        "*",
        [("ML", 1, 1, 1.0), ("AI", 1, 0, None), ("ALL", 2, 1, 0.5)],
    ),
    "rank_for_seekers": (
        "rank company score",
        [(1, "Cedar", 25.0), (2, "Birch", 30.0), (3, "Acme", 75.0)],
    ),
    "rank_without_page_junk": (
        "rank score old_score",
        [(1, 0.0, 0.0), (2, 0.0, 40.0), (3, 0.0, 100.0)],
    ),
    "rank_from_stored_postings": (
        "rank company score",
        [(1, "Cedar", 100.0), (2, "Birch", 25.0), (3, "Acme", 100.0)],
    ),
    "ranking_changes": (
        "company change old_rank new_rank old_score new_score",
        [
            ("Cedar", "kept", 1, 1, 0.0, 0.0),
            ("Birch", "added", None, 2, None, 40.0),
            ("Acme", "kept", 2, 3, 100.0, 100.0),
            (None, "dropped", 1, None, 0.0, None),
        ],
    ),
    "explain_scores": (
        "company n_shared shared_part collision_part top_bigrams",
        [
            ("Acme", 1, 1.0, 0.0, ["red fox"]),
            ("Birch", 1, EXPECTED_COSINE, 0.0, ["red fox"]),
            ("Cedar", 0, 0.0, 0.0, []),
        ],
    ),
    "audit_log_against_archive": (
        "status differing text_overlap",
        [("differs", ["company", "location"], 0.25), *[("unarchived", None, None)] * 6],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("by_hand")
    for name, rows in TABLES.items():
        pq.write_table(arrow_table(name, rows), input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, data_dir, query):
    columns, expected = EXPECTED[query]
    assert_same_rows(QUERIES[query](spark, data_dir).select(columns.split()), expected)


def test_posting_cube_returns_expected_aggregates(spark, data_dir):
    cells = {
        row[:3]: row[3:] for row in QUERIES["posting_cube"](spark, data_dir).collect()
    }
    assert len(cells) == 29
    assert cells["ALL", "ALL", "ALL"] == (6, 3, 8)
    assert cells["WA", "ML", "2024-01"] == (2, 2, 2)
    assert cells["NY", "ALL", "ALL"] == (1, 0, 1)
    assert cells["none", "NA", "none"] == (1, 1, 1)
