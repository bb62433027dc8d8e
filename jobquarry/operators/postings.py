"""Deduplicate sightings into postings and filter them by title, region and age."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobquarry.functions.dates import parse_day
from jobquarry.functions.places import region_of, split_location
from jobquarry.functions.titles import is_relevant
from jobquarry.operators.joins import shuffle_partitions
from jobquarry.operators.ordering import running_total
from jobquarry.schemas import POSTING_KEY
from jobquarry.settings import (
    DEFAULTS,
    REGIONS,
    TITLE_RULES,
    Regions,
    Settings,
    TitleRules,
)

CONTENT_COLUMNS = ("link", "text")

# Records with more duplicates than this are repartitioned before being exploded.
MAX_DUPLICATES_IN_PLACE = 16


def _parsed_fields() -> dict[str, Column]:
    return {"date": parse_day(F.col("date")), "text": F.coalesce("text", F.lit(""))}


def with_city_and_state(df: DataFrame) -> DataFrame:
    """Add ``city`` and ``state`` columns parsed from ``location``."""
    city, state = split_location(F.col("location"))
    return df.withColumns({"city": city, "state": state})


def clean_sightings(sightings: DataFrame) -> DataFrame:
    """Add ``city`` and ``state``, parse ``date`` (null if invalid) and fill null text with ''."""
    return with_city_and_state(sightings).withColumns(_parsed_fields())


def merge_postings(
    postings: DataFrame,
    content_cols: Sequence[str] = CONTENT_COLUMNS,
    keys: Sequence[str] = POSTING_KEY,
) -> DataFrame:
    """Merge partial aggregates of sightings into one row per posting.

    ``date`` is the first-seen date. All ``content_cols`` come from the row with the greatest
    ``(last_seen, *content_cols)``. The merge is commutative and associative, so it works for both
    full and incremental loads, and each task pre-aggregates before the shuffle regardless of how
    many sightings a posting has.
    """
    merged = postings.groupBy(*keys).agg(
        F.min("date").alias("date"),
        F.max(
            F.struct("last_seen", *content_cols) if content_cols else "last_seen"
        ).alias("last_seen"),
        F.sum("n_sightings").alias("n_sightings"),
    )
    return merged.select(
        *keys, "date", "last_seen.*" if content_cols else "last_seen", "n_sightings"
    )


def dedup_cleaned_sightings(
    cleaned: DataFrame,
    content_cols: Sequence[str] = CONTENT_COLUMNS,
    keys: Sequence[str] = POSTING_KEY,
) -> DataFrame:
    """Like :func:`dedup_postings`, for rows already processed by :func:`clean_sightings`."""
    partial_aggregates = cleaned.withColumns(
        {"last_seen": F.col("date"), "n_sightings": F.lit(1)}
    )
    return merge_postings(partial_aggregates, content_cols, keys)


def dedup_postings(
    sightings: DataFrame,
    content_cols: Sequence[str] = CONTENT_COLUMNS,
    keys: Sequence[str] = POSTING_KEY,
) -> DataFrame:
    """Deduplicate sightings into one row per posting.

    Returns the keys, ``date``, ``last_seen``, the latest content and ``n_sightings``.

    Set ``content_cols`` to ``["link"]`` or ``[]`` to avoid reading and shuffling the text when it
    is not needed. The other columns are unaffected.
    """
    return dedup_cleaned_sightings(clean_sightings(sightings), content_cols, keys)


def first_seen(sightings: DataFrame, keys: Sequence[str] = POSTING_KEY) -> DataFrame:
    """Return the keys and the earliest valid ``date`` of each posting."""
    return dedup_postings(sightings, [], keys).select(*keys, "date")


def latest_sighting(
    sightings: DataFrame, keys: Sequence[str] = POSTING_KEY
) -> DataFrame:
    """Return the full sighting that supplies each posting's content, with ``city`` and ``state``."""
    cleaned = clean_sightings(sightings)
    other_cols = [
        name
        for name in cleaned.columns
        if name not in (*keys, "date", *CONTENT_COLUMNS)
    ]
    latest = dedup_cleaned_sightings(cleaned, [*CONTENT_COLUMNS, *other_cols], keys)
    return latest.withColumn("date", F.col("last_seen")).select(cleaned.columns)


def snapshot_postings(sightings: DataFrame, cutoff: dt.date) -> DataFrame:
    """Return snapshots of the postings before ``cutoff`` (``is_earlier``) and now (``is_current``).

    Most postings are unchanged and get a single row with both flags set, so comparing the two
    snapshots costs little more than computing one.
    """
    flagged = sightings.withColumn(
        "is_earlier", F.col("delivered_at").cast("date") < F.lit(cutoff)
    )
    before_cutoff = F.col("is_earlier")
    content = F.struct(F.col("date").alias("last_seen"), *CONTENT_COLUMNS)
    aggregated = (
        clean_sightings(flagged)
        .groupBy(*POSTING_KEY)
        .agg(
            F.min(F.when(before_cutoff, F.col("date"))).alias("date_then"),
            F.min("date").alias("date_now"),
            F.max(F.when(before_cutoff, content)).alias("before"),
            F.max(F.when(~before_cutoff, content)).alias("since"),
        )
    )

    def build_version(
        date_col: str, latest: Column, is_earlier: bool, is_current: Column
    ) -> Column:
        return F.struct(
            F.col(date_col).alias("date"),
            *(latest[name].alias(name) for name in CONTENT_COLUMNS),
            F.lit(is_earlier).alias("is_earlier"),
            is_current.alias("is_current"),
        )

    before, since = F.col("before"), F.col("since")
    versions = F.array(
        F.when(
            before.isNotNull(), build_version("date_then", before, True, since.isNull())
        ),
        F.when(
            since.isNotNull(),
            build_version("date_now", F.greatest(before, since), False, F.lit(True)),
        ),
    )
    return aggregated.select(*POSTING_KEY, F.inline(F.array_compact(versions)))


def _sort_key(date_col: str) -> Column:
    """Build a sighting's sort key from its short fields. The text is only used as a tiebreaker."""
    fields = (F.col(date_col).alias("date"), "title", "company", "location", "link")
    return F.struct(*fields).alias("heading")


def _max_ids_by_sort_key(parsed: DataFrame) -> DataFrame:
    """Return the maximum sighting ID (``last_id``) for each sort key (``heading``)."""
    counts = parsed.groupBy(_sort_key("date")).count()
    return running_total(counts, ["heading"], "count", "last_id").drop("count")


def assign_job_ids(sightings: DataFrame) -> DataFrame:
    """Assign deterministic IDs from 1 to all sightings, ordered by date and then the other fields.

    Only the sort keys are sorted globally. To avoid skew from heavily duplicated records, each
    task first aggregates its duplicates, which are later exploded across many tasks.
    """
    parsed = sightings.withColumns(_parsed_fields())
    records = (
        parsed.select(_sort_key("date"), "text", F.spark_partition_id().alias("source"))
        .groupBy("heading", "text", "source")
        .agg(F.count("*").alias("copies"))
    )
    text_desc_window = Window.partitionBy("heading").orderBy(F.desc("text"), "source")
    first_id = F.col("last_id") - F.sum("copies").over(text_desc_window) + 1
    id_ranges = records.join(_max_ids_by_sort_key(parsed), "heading").withColumn(
        "first_id", first_id
    )
    is_skewed = F.col("copies") > MAX_DUPLICATES_IN_PLACE
    skewed = id_ranges.filter(is_skewed).repartition(
        shuffle_partitions(sightings), "first_id"
    )
    ids = F.sequence("first_id", F.col("first_id") + F.col("copies") - 1)
    return (
        id_ranges.filter(~is_skewed)
        .union(skewed)
        .select(F.explode(ids).alias("job_id"), "heading.*", "text")
    )


def project_postings(sightings: DataFrame) -> DataFrame:
    """Build the eight-column postings table, using the ``job_id`` of each content's source sighting.

    That sighting has the greatest text for its sort key, so only the maximum ID per key is needed.
    """
    postings = dedup_postings(sightings, [*CONTENT_COLUMNS, "location"]).select(
        "*", _sort_key("last_seen")
    )
    return postings.join(
        _max_ids_by_sort_key(sightings.withColumns(_parsed_fields())), "heading"
    ).select(
        F.col("last_id").alias("job_id"),
        "title",
        "company",
        "state",
        "city",
        "date",
        *CONTENT_COLUMNS,
    )


def filter_titles(postings: DataFrame, rules: TitleRules = TITLE_RULES) -> DataFrame:
    """Keep postings whose title matches a title class."""
    return postings.filter(is_relevant(F.col("title"), rules))


def filter_states(postings: DataFrame, states: Sequence[str]) -> DataFrame:
    """Keep postings whose ``state`` exactly matches one of ``states``."""
    return postings.filter(F.col("state").isin(list(states)))


def assign_regions(postings: DataFrame, regions: Regions = REGIONS) -> DataFrame:
    """Keep postings in one of ``regions`` and add a ``region`` column; ``state`` is unchanged."""
    in_region = filter_states(
        postings, [state for states in regions.values() for state in states]
    )
    return in_region.withColumn("region", region_of(F.col("state"), regions))


def is_fresh(as_of: dt.date, max_age_days: int) -> Column:
    """Check whether ``date`` is at most ``max_age_days`` before ``as_of``; future dates also pass."""
    return F.col("date") >= F.lit(as_of - dt.timedelta(days=max_age_days))


def filter_recent(
    postings: DataFrame, as_of: dt.date, max_age_days: int = DEFAULTS.max_age_days
) -> DataFrame:
    """Keep postings with a recent first-seen date. Reposting a job does not reset its age."""
    return postings.filter(is_fresh(as_of, max_age_days))


def relevant_postings(postings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return postings with a relevant title in a configured region, adding ``region``."""
    return assign_regions(
        filter_titles(postings, settings.title_rules), settings.regions
    )


def listed_postings(
    postings: DataFrame, as_of: dt.date, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the postings listed on the region pages: those relevant and fresh on ``as_of``."""
    return filter_recent(
        relevant_postings(postings, settings), as_of, settings.max_age_days
    )
