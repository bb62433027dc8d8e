"""Summary statistics for the sightings log and the postings."""

from __future__ import annotations

import datetime as dt
import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.functions.arrays import array_digest
from jobquarry.functions.dates import parse_day
from jobquarry.functions.places import region_of
from jobquarry.functions.titles import classify_title, is_relevant
from jobquarry.operators.ordering import top_n_per_group
from jobquarry.operators.postings import (
    is_fresh,
    relevant_postings,
    with_city_and_state,
)
from jobquarry.schemas import SIGHTING_FIELDS
from jobquarry.settings import DEFAULTS, REGIONS, UNKNOWN, Regions, Settings
from jobquarry.sources.scratch import checkpoint


def summarize_locations(
    sightings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count sightings per raw location and add the city, state and region it maps to."""
    locations = with_city_and_state(
        sightings.groupBy("location").agg(F.count("*").alias("n_sightings"))
    )
    region = region_of(F.col("state"), settings.regions)
    return locations.select(
        "location", "city", "state", region.alias("region"), "n_sightings"
    )


def summarize_titles(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count sightings per title and add its class and a relevance flag."""
    titles = sightings.groupBy("title").agg(F.count("*").alias("n_sightings"))
    title_class = classify_title(F.col("title"), settings.title_rules)
    return titles.select(
        "title",
        title_class.alias("title_class"),
        (title_class != UNKNOWN).alias("relevant"),
        "n_sightings",
    )


def count_by_region(postings: DataFrame, regions: Regions = REGIONS) -> DataFrame:
    """Return posting counts as ``region, n``, including regions with no postings."""
    counts = [
        F.struct(
            F.lit(name).alias("region"), F.count_if(F.col("region") == name).alias("n")
        )
        for name in regions
    ]
    return postings.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def listing_funnel(
    postings: DataFrame, as_of: dt.date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows kept and dropped at each stage from log to pages: ``stage, name, n, n_lost``."""
    relevant = is_relevant(F.col("title"), settings.title_rules)
    in_region = relevant & region_of(F.col("state"), settings.regions).isNotNull()
    totals = postings.agg(
        F.coalesce(F.sum("n_sightings"), F.lit(0)).alias("sightings"),
        F.count("*").alias("postings"),
        F.count_if(relevant).alias("relevant"),
        F.count_if(in_region).alias("in_region"),
        F.count_if(in_region & is_fresh(as_of, settings.max_age_days)).alias("fresh"),
    )
    previous_counts = [F.lit(None).cast("long"), *map(F.col, totals.columns)]
    stages = [
        F.struct(
            F.lit(i + 1).alias("stage"),
            F.lit(name).alias("name"),
            F.col(name).alias("n"),
            (previous_counts[i] - F.col(name)).alias("n_lost"),
        )
        for i, name in enumerate(totals.columns)
    ]
    return totals.select(F.inline(F.array(*stages)))


def posting_cube(postings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count postings, employers and sightings by region, class and month; ``ALL`` marks totals."""
    dimensions = {
        "region": F.coalesce(
            region_of(F.col("state"), settings.regions), F.lit("none")
        ),
        "title_class": classify_title(F.col("title"), settings.title_rules),
        "month": F.coalesce(
            F.substring(F.col("date").cast("string"), 1, 7), F.lit("none")
        ),
    }
    cube = postings.withColumns(dimensions).cube(*dimensions)
    return cube.agg(
        F.count("*").alias("n_postings"),
        F.count_distinct("company").alias("n_companies"),
        F.sum("n_sightings").alias("n_sightings"),
    ).fillna("ALL")


def top_employers(
    postings: DataFrame, as_of: dt.date, settings: Settings = DEFAULTS, top_n: int = 10
) -> DataFrame:
    """Return each region's top employers by relevant posting count, with their regional share."""
    employers = checkpoint(
        relevant_postings(postings, settings)
        .filter(F.col("company") != "")
        .groupBy("region", "company")
        .agg(
            F.count("*").alias("n_postings"),
            F.count_if(is_fresh(as_of, settings.max_age_days)).alias("n_fresh"),
        )
    )
    region_totals = employers.groupBy("region").agg(F.sum("n_postings").alias("total"))
    ranked = top_n_per_group(
        employers, ["region"], [F.desc("n_postings"), "company"], top_n
    )
    share = F.col("n_postings") / F.col("total")
    return ranked.join(F.broadcast(region_totals), "region").select(
        "region", "rank", "company", "n_postings", "n_fresh", share.alias("share")
    )


def summarize_log_quality(
    sightings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows, duplicates and failures of each data quality check per delivery day."""
    delivery_day = F.col("day")
    crawl_day = F.col("crawl_day")
    checks = {
        "n_missing": reduce(operator.or_, map(F.isnull, SIGHTING_FIELDS)),
        "n_bad_date": F.col("date").isNotNull() & crawl_day.isNull(),
        "n_late": crawl_day < delivery_day,
        "n_ahead": crawl_day > delivery_day,
        "n_no_region": region_of(F.col("state"), settings.regions).isNull(),
        "n_no_text": F.col("text").isNull() | ~F.col("text").rlike(r"\p{Alpha}"),
    }
    # Detect duplicates by record hash to avoid shuffling the text.
    records = (
        with_city_and_state(sightings)
        .withColumn("day", F.col("delivered_at").cast("date"))
        .withColumn("crawl_day", parse_day(F.col("date")))
        .withColumns({"digest": array_digest(F.array(*SIGHTING_FIELDS)), **checks})
        .groupBy("day", "digest", *checks)
        .agg(F.count("*").alias("copies"))
    )
    return records.groupBy("day").agg(
        F.sum("copies").alias("n_rows"),
        F.sum(F.col("copies") - 1).alias("n_repeats"),
        *(
            F.sum(F.when(F.col(name), F.col("copies")).otherwise(0)).alias(name)
            for name in checks
        ),
    )
