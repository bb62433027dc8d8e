"""Tests for deduplicating, numbering and filtering postings."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobquarry.operators import history, postings
from jobquarry.schemas import POSTING_KEY
from tests.awkward import build_edge_case_tables
from tests.builders import TODAY, sighting, table
from tests.compare import assert_same_rows, rows


@pytest.fixture(scope="module")
def awkward(spark):
    return table(spark, "sightings", build_edge_case_tables()["sightings"])


def test_dedup_keeps_earliest_date_and_latest_content(spark):
    log = [
        sighting(link="x", date="2024-01-05", text="second"),
        sighting(link="y", date="2024-01-09", text=None, location="Vela, WA 98102"),
        sighting(link="z", date="2024-01-01", text="first"),
        sighting(link="zz", date="never", text="undated"),
    ]
    result = postings.dedup_postings(table(spark, "sightings", log)).drop(*POSTING_KEY)
    assert rows(result) == [(dt.date(2024, 1, 1), dt.date(2024, 1, 9), "y", "", 4)]


def test_dedup_is_independent_of_order_partitioning_and_duplicates(awkward):
    shuffled = awkward.union(awkward).orderBy(F.xxhash64("link", "date")).repartition(5)
    assert_same_rows(
        *(
            postings.dedup_postings(log).drop("n_sightings")
            for log in (awkward, shuffled)
        )
    )


def test_merging_deduplicated_batches_matches_full_dedup(awkward):
    is_before_cutoff = F.col("delivered_at") < F.lit("2024-01-20").cast("timestamp_ntz")
    deduped_batches = postings.dedup_postings(awkward.filter(is_before_cutoff)).union(
        postings.dedup_postings(awkward.filter(~is_before_cutoff))
    )
    assert_same_rows(
        postings.merge_postings(deduped_batches), postings.dedup_postings(awkward)
    )


@pytest.mark.parametrize("content", [["link"], []])
def test_omitting_content_columns_preserves_other_columns(awkward, content):
    pruned = postings.dedup_postings(awkward, content)
    assert_same_rows(pruned, postings.dedup_postings(awkward).select(pruned.columns))


def test_dedup_supports_custom_keys(spark):
    log = table(
        spark,
        "sightings",
        [sighting(location="Vela, WA"), sighting(location="Dune, NJ")],
    )
    assert postings.dedup_postings(log).count() == 2
    assert postings.dedup_postings(log, keys=["title", "company"]).count() == 1


def test_snapshot_returns_earlier_and_current_versions(awkward):
    versions = postings.snapshot_postings(awkward, TODAY)
    earlier = awkward.filter(F.col("delivered_at").cast("date") < F.lit(TODAY))
    columns = [*POSTING_KEY, "date", "link", "text"]
    for flag, log in (("is_earlier", earlier), ("is_current", awkward)):
        assert_same_rows(
            versions.filter(flag).select(columns),
            postings.dedup_postings(log).select(columns),
        )


def test_freshness_uses_first_sighting_and_allows_future_dates(spark):
    log = [
        sighting(company=date, date=date)
        for date in ("2024-01-15", "2024-01-16", "2024-01-31", "bad")
    ]
    log += [
        sighting(company="reposted", date=date) for date in ("2023-12-01", "2024-01-29")
    ]
    listed = postings.listed_postings(
        postings.dedup_postings(table(spark, "sightings", log)), TODAY
    )
    assert rows(listed.select("company")) == [("2024-01-16",), ("2024-01-31",)]


def test_listing_spells_split_only_on_gaps_over_14_days(spark):
    dated_links = [
        ("2024-01-01", "a"),
        ("2024-01-01", "b"),
        ("2024-01-15", "a"),
        ("2024-01-30", None),
    ]
    log = table(
        spark,
        "sightings",
        [sighting(date=date, link=link) for date, link in dated_links],
    )
    result = history.listing_spells(log).select("spell", "n_days", "n_links")
    assert rows(result) == [(1, 2, 2), (2, 1, 0)]


def test_late_arriving_sighting_delists_posting_and_restates_daily_counts(spark):
    log = table(
        spark,
        "sightings",
        [
            sighting(date="2024-01-25", delivered="2024-01-25T08:00"),
            sighting(date="2024-01-02", delivered="2024-01-27T08:00"),
        ],
    )
    sizes = history.listing_sizes(log, dt.date(2024, 1, 24), dt.date(2024, 1, 27))
    listed_and_added = [row[2:] for row in rows(sizes.filter("region = 'WA'"))]
    assert listed_and_added == [(0, 0), (1, 1), (1, 0), (0, 0)]
    assert_same_rows(
        history.restate_daily_counts(log),
        [(dt.date(2024, 1, 2), "WA", 0, 1, 1), (dt.date(2024, 1, 25), "WA", 1, 0, -1)],
    )
