"""Queries that write, read, validate and compact the sighting log."""

from pyspark.sql import DataFrame, SparkSession

from jobquarry.jobs.exports import compact_log
from jobquarry.jobs.folders import StoragePaths
from jobquarry.operators import summaries
from jobquarry.operators.postings import assign_job_ids
from jobquarry.plans.inputs import Inputs
from jobquarry.plans.run import DEFAULT_RUN, RunContext
from jobquarry.sources import sighting_log
from jobquarry.sources.commits import CommitLog
from jobquarry.sources.tables import split_by_time, spread
from jobquarry.streaming.inbox import replay_table
from jobquarry.streaming.landing import scan_landed, stream_sightings


def read_sighting_log(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Parse raw log lines, quarantine the corrupt ones and return both valid and corrupt rows."""
    lines = spread(Inputs(spark, data_dir).lines, "line_id")
    parsed = sighting_log.parse_lines(lines.drop("delivered_at"))
    with CommitLog(spark, run.folder(spark, "quarantine")).commit(
        "log_lines"
    ) as commit_dir:
        sighting_log.filter_corrupt_lines(parsed).write.parquet(f"{commit_dir}/lines")
    return parsed


def append_sighting_log(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Append the sightings to a JSON Lines log, earlier deliveries first, and read it back."""
    log_dir = run.folder(spark, "log")
    for batch in split_by_time(Inputs(spark, data_dir).sightings, "delivered_at", 2):
        sighting_log.write_sightings(batch, log_dir, compress=True)
    return sighting_log.scan_daily_log(spark, log_dir)


def land_sighting_stream(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Replay raw log lines through the landing job and return the hourly partitioned log."""
    root = run.folder(spark, "landing")
    paths = StoragePaths.under(root)
    for lines in replay_table(
        spark, data_dir, "log_lines", f"{root}/inbox", "delivered_at"
    ):
        stream_sightings(lines, paths)
    return scan_landed(spark, paths.log)


def compact_sighting_log(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Compact the log into Parquet partitioned by crawl day, deduplicating redelivered records."""
    return compact_log(
        Inputs(spark, data_dir).sightings, run.folder(spark, "compact_log")
    )


def log_quality_by_day(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Report data quality metrics per delivery day.

    Covers duplicates, missing fields, invalid or late dates, and unusable locations and text.
    """
    return summaries.summarize_log_quality(
        Inputs(spark, data_dir).sightings, run.settings
    )


def number_sightings(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Assign consecutive IDs to the sightings in date order."""
    return assign_job_ids(Inputs(spark, data_dir).sightings)


def normalize_locations(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return each distinct raw location with its city, state, region and sighting count."""
    return summaries.summarize_locations(
        Inputs(spark, data_dir).sightings, run.settings
    )


def classify_titles(
    spark: SparkSession, data_dir: str, run: RunContext = DEFAULT_RUN
) -> DataFrame:
    """Return each job title with its class, relevance and sighting count."""
    return summaries.summarize_titles(Inputs(spark, data_dir).sightings, run.settings)
