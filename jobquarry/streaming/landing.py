"""Ingest the delivery stream into the sighting log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.dates import HOUR_PARTITION_COLUMNS, hour_partition_values
from jobquarry.jobs.folders import StoragePaths
from jobquarry.jobs.ledger import CrawlLedger
from jobquarry.schemas import HOURLY_PARTITION_SCHEMA, SIGHTING_SCHEMA, SIGHTING_FIELDS
from jobquarry.sources.scratch import materialize
from jobquarry.sources.sighting_log import (
    GZIP_WRITE_OPTIONS,
    filter_corrupt_lines,
    filter_valid_lines,
    parse_lines,
    get_writer_dir,
)
from jobquarry.sources.tables import read_or_empty, compacting_writer
from jobquarry.streaming.inbox import process_available


def stream_sightings(lines: DataFrame, paths: StoragePaths) -> None:
    """Append valid lines to the log's hourly partitions and quarantine corrupt lines.

    The query is stateless and has no watermark, so late data is never dropped. Each batch is parsed
    once and committed through the log's journal, which gives exactly-once semantics and lets the
    crawl and recovery jobs write to the same log.
    """
    journal = CrawlLedger(lines.sparkSession, paths).journal

    def ingest_batch(batch_name: str, batch_df: DataFrame) -> None:
        if journal.has(f"landing-{batch_name}"):
            return
        parsed_df = materialize(parse_lines(batch_df), "parsed")
        valid_df = filter_valid_lines(parsed_df).withColumns(
            hour_partition_values(F.col("delivered_at"))
        )
        with journal.append(f"landing-{batch_name}") as staging_paths:
            writer = compacting_writer(
                valid_df.drop("delivered_at"), *HOUR_PARTITION_COLUMNS
            ).options(**GZIP_WRITE_OPTIONS)
            writer.json(staging_paths["stream"], ignoreNullFields=False)
            filter_corrupt_lines(parsed_df).write.parquet(staging_paths["quarantine"])

    process_available(lines, paths.landing, ingest_batch)


def scan_landed(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read ingested records with their ``line_id``, hourly ``folder`` and six sighting fields."""
    schema = f"line_id bigint, {SIGHTING_SCHEMA}, {HOURLY_PARTITION_SCHEMA}"
    landed_df = read_or_empty(spark, get_writer_dir(log_dir, "stream"), schema, "json")
    return landed_df.select(
        "line_id",
        F.concat_ws("/", *HOUR_PARTITION_COLUMNS).alias("folder"),
        *SIGHTING_FIELDS,
    )
