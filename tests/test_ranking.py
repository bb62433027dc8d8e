"""Tests for scoring and ranking postings."""

import math

from pyspark.sql import functions as F

from jobquarry import Settings
from jobquarry.operators import features, ranking, scoring
from jobquarry.plans.sql import render_sql
from jobquarry.schemas import VECTOR_TYPE
from tests.builders import TODAY, sighting, table
from tests.compare import rows

SAMPLE_SIGHTINGS = [
    sighting(
        "Clerk", "Ideal", "Far, TX", date="2023-01-01", text="build churn models daily"
    ),
    sighting(company="Copy", date="2024-01-29", text="Build the CHURN models, daily!"),
    sighting(company="Newer", date="2024-01-30", text="stack shelves nightly"),
    sighting(company="Mute", date="2024-01-29", text=None),
    sighting(company=None, date="2024-01-29", text="one"),
    sighting(company="Jersey", location="Dune, NJ", text="drive vans"),
]


def rank(spark, ideals, **options):
    log = table(spark, "sightings", SAMPLE_SIGHTINGS)
    ideals_df = table(spark, "ideal_postings", ideals)
    return rows(
        ranking.rank_postings(log, ideals_df, TODAY, **options).select(
            "region", "rank", "company", "score"
        )
    )


def test_ranks_by_recency_then_score_against_unfiltered_ideals(spark):
    assert rank(spark, [("Clerk", "Ideal", "TX")]) == [
        ("NY", 1, "Jersey", 0.0),
        ("WA", 1, "Newer", 0.0),
        ("WA", 2, "Copy", 100.0),
        ("WA", 3, None, 0.0),
        ("WA", 4, "Mute", 0.0),
    ]


def test_unmatched_ideals_are_logged_and_yield_null_scores(spark, caplog):
    assert rank(spark, [("Clerk", "Nobody", "TX")], top_n=1) == [
        ("NY", 1, "Jersey", None),
        ("WA", 1, "Newer", None),
    ]
    assert (
        "1 ideal posting(s) match no posting" in caplog.text and "Nobody" in caplog.text
    )


def test_settings_control_listing_filters(spark):
    settings = Settings(
        title_rules={"OFFICE": ["Clerk"]},
        regions={"South": ["TX"]},
        max_age_days=400,
        num_features=4096,
    )
    result = rank(spark, [("Data Scientist", "Copy", "WA")], settings=settings)
    assert result == [("South", 1, "Ideal", 100.0)]


def test_scores_are_truncated_before_they_are_averaged(spark):
    def build_unit_vector(cosine: float) -> dict:
        return {"buckets": [0, 5], "weights": [cosine, math.sqrt(1 - cosine**2)]}

    candidates = table(
        spark, f"id int, vector {VECTOR_TYPE}", [(1, build_unit_vector(1.0))]
    )
    ideals = table(
        spark,
        f"ideal_title string, vector {VECTOR_TYPE}",
        [("a", build_unit_vector(0.709)), ("b", build_unit_vector(0.019))],
    )
    assert rows(scoring.mean_score(scoring.score_pairs(candidates, ideals))) == [
        (1, 35.5)
    ]


def test_ideal_matching_multiple_cities_resolves_to_first_in_sort_order(spark):
    schema = "title string, company string, city string, state string"
    postings = table(
        spark, schema, [("A", "B", city, "WA") for city in ("Vela", "Zed", "arbor")]
    )
    ideals = table(spark, "ideal_postings", [("A", "B", "WA")] * 2 + [("A", "B", "OR")])
    resolved = scoring.resolve_picks(
        postings.withColumn("link", F.upper("city")), ideals, ["link"]
    )
    assert rows(resolved) == [
        ("A", "B", "OR", 0, None, None),
        ("A", "B", "WA", 3, "Vela", "VELA"),
    ]
