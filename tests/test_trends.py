"""Tests for EWMA smoothing (validated against pandas) and approximate active posting counts."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from jobquarry.operators import history, trends
from jobquarry.operators.postings import dedup_postings
from jobquarry.plans.sql import render_sql
from jobquarry.plans.trends.queries import approx_active_postings
from tests.builders import TODAY, sighting, table
from tests.compare import rows, run_sql


@pytest.mark.parametrize("span", [1, 2, 7, 28])
def test_ewma_matches_pandas_on_multi_year_series(spark, span):
    counts = np.random.default_rng(5).integers(0, 10_000, 3_000)
    series_df = table(
        spark,
        "series string, step int, n bigint",
        [("a", *pair) for pair in enumerate(counts.tolist())],
    )
    actual = [
        row.ewma
        for row in trends.ewma(series_df, ["series"], "step", "n", span)
        .orderBy("step")
        .collect()
    ]
    assert actual == pytest.approx(
        pd.Series(counts).ewm(span=span).mean().tolist(), abs=1e-9, rel=0
    )


def test_trends_skip_decay_on_empty_days_and_zero_fill_missing_series(spark):
    daily_counts = [
        ("2023-01-01", "Vela, WA", 3),
        ("2023-06-01", "Dune, NJ", 1),
        ("2024-01-01", "Vela, WA", 5),
    ]
    sightings = [
        sighting(company=f"{day} {i}", location=location, date=day)
        for day, location, n in daily_counts
        for i in range(n)
    ]
    actual = (
        trends.posting_trends(
            dedup_postings(table(spark, "sightings", sightings)), "region"
        )
        .orderBy("date")
        .collect()
    )
    assert [row.ewma for row in actual if row.series == "WA"] == pytest.approx(
        [3, 9 / 7, 107 / 37]
    )
    assert [row.n for row in actual if row.series == "NY"] == [0, 1, 0]
    assert [row.ewma for row in actual if row.series == "CA"] == [0, 0, 0]


def test_best_span_is_short_for_trend_long_for_noise_and_smallest_on_tie(spark):
    patterns = {
        "rising": range(60),
        "noisy": [5] + [0, 10] * 30,
        "flat": [0] * 60,
        "single": [4],
    }
    records = [
        (TODAY + dt.timedelta(days=i), name, n)
        for name, counts in patterns.items()
        for i, n in enumerate(counts)
    ]
    spans_df = trends.compare_spans(
        table(spark, "date date, series string, n bigint", records)
    )
    assert rows(spans_df.where("best").select("series", "span")) == [
        ("flat", 2),
        ("noisy", 28),
        ("rising", 2),
    ]


def test_constant_series_has_zero_forecast_error_for_every_span(spark):
    records = [(TODAY + dt.timedelta(days=i), "steady", 7) for i in range(40)]
    spans_df = trends.compare_spans(
        table(spark, "date date, series string, n bigint", records)
    )
    assert rows(spans_df.where("best OR mse > 0 OR forecast <> 7")) == [
        ("steady", 2, 0.0, 7.0, True)
    ]


def test_active_postings_are_estimated_within_five_percent(spark, medium_dir):
    exact = {
        row[:2]: row[2] for row in run_sql(render_sql("active_postings"), medium_dir)[1]
    }
    estimates = {
        row[:2]: row[2] for row in approx_active_postings(spark, medium_dir).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=0)


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    sightings_df = spark.range(300_000).select(
        (F.col("id") % 100_000).cast("string").alias("title"),
        F.lit("Vela, WA").alias("location"),
        F.format_string("2024-01-%d", F.col("id") % 7 + 20).alias("date"),
        *(F.lit("x").alias(name) for name in ("company", "link", "text")),
    )
    sketch_df = history.activity_sketches(sightings_df)
    assert (
        sketch_df.agg(F.max(F.length("sketch"))).first()[0]
        <= 2**history.SKETCH_PRECISION + 64
    )
    estimates = dict(
        history.estimate_active(sketch_df, TODAY, TODAY).drop("day").collect()
    )
    assert estimates == pytest.approx(
        {"WA": 100_000, "CA": 0, "NY": 0, "OR": 0}, rel=0.03, abs=0
    )
