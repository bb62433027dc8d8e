"""Queries for daily counts, smoothed trends and restatements caused by late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.jobs.exports import export_activity
from jobquarry.operators import history, trends
from jobquarry.plans.inputs import Inputs
from jobquarry.plans.run import DEFAULT_RUN, RunContext
from jobquarry.streaming import postings as streaming
from jobquarry.streaming.inbox import replay_table


def _as_count_columns(wide_df: DataFrame) -> DataFrame:
    return wide_df.toDF("date", *(f"n_{name.lower()}" for name in wide_df.columns[1:]))


def daily_counts_by_region(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Count new relevant postings, with one row per day and one column per region."""
    postings = Inputs(spark, data_dir).postings()
    return _as_count_columns(trends.daily_by_region(postings, run.settings))


def daily_counts_by_class(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Count new relevant postings, with one row per day and one column per title class."""
    postings = Inputs(spark, data_dir).postings()
    return _as_count_columns(trends.daily_by_class(postings, run.settings))


def region_trends(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Compute the EWMA of daily new relevant postings per region, for charting."""
    return trends.posting_trends(
        Inputs(spark, data_dir).postings(), "region", run.settings
    )


def title_class_trends(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Compute the EWMA of daily new relevant postings per title class, for charting."""
    return trends.posting_trends(
        Inputs(spark, data_dir).postings(), "title_class", run.settings
    )


def stream_region_trends(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Replay the sightings through the streaming region trends job and return the final trends."""
    root = run.folder(spark, "trend_stream")
    for sightings in replay_table(
        spark, data_dir, "sightings", f"{root}/inbox", "delivered_at"
    ):
        current_trends = streaming.stream_region_trends(sightings, root, run.settings)
    return current_trends


def fit_smoothing_span(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Compare EWMA spans 2 to 28 by one-step forecast error per region and identify the best."""
    counts = trends.daily_by_region(Inputs(spark, data_dir).postings(), run.settings)
    return trends.compare_spans(
        trends.unpivot_series(counts.filter(F.col("date") <= F.lit(run.day)))
    )


def restate_daily_counts(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Report how late-arriving data changed each day's new posting count after publication."""
    return history.restate_daily_counts(Inputs(spark, data_dir).sightings, run.settings)


def backfill_listing_sizes(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Backfill the number of listed postings per region for each day in the history window."""
    sightings = Inputs(spark, data_dir).sightings
    return history.listing_sizes(sightings, run.first_day, run.day, run.settings)


def approx_active_postings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Estimate active postings per region over a rolling 14-day window from stored sketches."""
    sightings = Inputs(spark, data_dir).sightings
    sketches = export_activity(sightings, run.folder(spark, "activity"), run.settings)
    return history.estimate_active(sketches, run.first_day, run.day, run.settings)
