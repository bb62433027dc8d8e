"""Track postings and published metrics over time.

Windows here run over the distinct days of one posting or region, so the date range bounds their
size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobquarry.operators.joins import lookup
from jobquarry.operators.postings import (
    assign_regions,
    clean_sightings,
    relevant_postings,
)
from jobquarry.schemas import POSTING_KEY
from jobquarry.settings import DEFAULTS, Regions, Settings
from jobquarry.sources.scratch import checkpoint

# A HyperLogLog sketch has up to 2^14 one-byte registers and a standard error of 0.8%.
SKETCH_PRECISION = 14


def _filter_dated_sightings(sightings: DataFrame) -> DataFrame:
    return clean_sightings(sightings).filter(F.col("date").isNotNull())


def _relevant_sightings_with_arrival(
    sightings: DataFrame, settings: Settings
) -> DataFrame:
    """Return the dated sightings of relevant postings, with their arrival date as ``arrived``."""
    relevant = relevant_postings(_filter_dated_sightings(sightings), settings)
    return relevant.withColumn("arrived", F.col("delivered_at").cast("date"))


def _build_date_spine(
    spark: SparkSession, start_date: dt.date, end_date: dt.date, regions: Regions
) -> DataFrame:
    days = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day"),
        F.explode(F.lit(list(regions))).alias("region"),
    )


def restate_daily_counts(
    sightings: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count new postings per day and region, as first published (``first_n``) and as restated.

    A posting was published as new on a given day if a sighting dated that day had arrived by then
    and none with an earlier date had.
    """
    posting_keys = ("region", *POSTING_KEY)
    daily_arrivals = (
        _relevant_sightings_with_arrival(sightings, settings)
        .groupBy(*posting_keys, "date")
        .agg(F.min("arrived").alias("arrived"))
    )
    prior_days_window = (
        Window.partitionBy(*posting_keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    date = F.col("date")
    older_arrived = F.col("older_arrived")
    is_new = older_arrived.isNull()
    published_as_new = (F.col("arrived") <= date) & (is_new | (older_arrived > date))
    return (
        daily_arrivals.withColumn(
            "older_arrived", F.min("arrived").over(prior_days_window)
        )
        .filter(published_as_new | is_new)
        .groupBy("date", "region")
        .agg(
            F.count_if(published_as_new).alias("first_n"),
            F.count_if(is_new).alias("final_n"),
        )
        .withColumn("revision", F.col("final_n") - F.col("first_n"))
    )


def listing_sizes(
    sightings: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return ``day, region, n_listed, n_added`` using only the data available as of each day.

    A posting is listed when its first dated sighting arrives, and permanently delisted once any
    sighting has both arrived and expired. Each posting therefore has a single listing interval, so
    sizes are running sums of additions and removals and no day needs to be replayed.
    """
    expiry_date = F.greatest("arrived", F.date_add("date", settings.max_age_days + 1))
    intervals = (
        _relevant_sightings_with_arrival(sightings, settings)
        .groupBy("region", *POSTING_KEY)
        .agg(F.min("arrived").alias("enters"), F.min(expiry_date).alias("leaves"))
        .filter(F.col("enters") < F.col("leaves"))
    )
    events = intervals.unpivot("region", ["enters", "leaves"], "event", "day")
    date_spine = _build_date_spine(
        sightings.sparkSession, start_date, end_date, settings.regions
    )
    daily_changes = (
        events.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("day", "region")
        .agg(
            F.count_if(F.col("event") == "enters").alias("n_added"),
            F.count_if(F.col("event") == "leaves").alias("n_gone"),
        )
    )
    running_window = Window.partitionBy("region").orderBy("day")
    n_listed = F.sum(F.col("n_added") - F.col("n_gone")).over(running_window)
    sizes = daily_changes.select("day", "region", n_listed.alias("n_listed"), "n_added")
    return sizes.filter(F.col("day").between(start_date, end_date))


def listing_spells(
    sightings: DataFrame, max_gap_days: int = DEFAULTS.max_age_days
) -> DataFrame:
    """Sessionize each posting's sightings into spells, splitting on gaps over ``max_gap_days``."""
    posting_day_keys = (*POSTING_KEY, "date")
    daily_links = checkpoint(
        _filter_dated_sightings(sightings).select(*posting_day_keys, "link").distinct()
    )
    date_window = Window.partitionBy(*POSTING_KEY).orderBy("date")
    gap_days = F.datediff("date", F.lag("date").over(date_window))
    spell_window = Window.partitionBy(*POSTING_KEY, "spell")
    spell_stats = {
        "first_day": F.min("date").over(spell_window),
        "last_day": F.max("date").over(spell_window),
        "n_days": F.count("*").over(spell_window),
    }
    spell_days = (
        daily_links.select(*posting_day_keys)
        .distinct()
        .withColumn("is_repost", gap_days > max_gap_days)
        .select(
            *posting_day_keys,
            (F.count_if("is_repost").over(date_window) + 1).alias("spell"),
        )
        .withColumns(spell_stats)
    )
    # Count links outside the windows, since the number of links per posting is unbounded.
    return (
        lookup(daily_links, spell_days, posting_day_keys, "inner")
        .groupBy(*POSTING_KEY, "spell", *spell_stats)
        .agg(F.count_distinct("link").alias("n_links"))
    )


def activity_sketches(sightings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` of the postings seen per ``date`` and ``region``."""
    serialized_key = F.to_json(F.array(*POSTING_KEY))
    return (
        assign_regions(_filter_dated_sightings(sightings), settings.regions)
        .groupBy("date", "region")
        .agg(F.hll_sketch_agg(serialized_key, SKETCH_PRECISION).alias("sketch"))
    )


def estimate_active(
    sketches: DataFrame,
    start_date: dt.date,
    end_date: dt.date,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the number of distinct active postings as ``day, region, n_active``.

    A posting is active if it was seen on that day or in the preceding ``max_age_days``.
    """
    active_days = F.sequence("date", F.date_add("date", settings.max_age_days))
    estimates = (
        sketches.withColumn("day", F.explode(active_days))
        .filter(F.col("day").between(start_date, end_date))
        .groupBy("day", "region")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n_active"))
    )
    date_spine = _build_date_spine(
        sketches.sparkSession, start_date, end_date, settings.regions
    )
    return date_spine.join(estimates, ["day", "region"], "left").fillna(0)
