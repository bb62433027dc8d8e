"""The raw page archive: a Parquet table partitioned by hour, used to replay crawls."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.addresses import archive_key
from jobquarry.functions.dates import (
    HOUR_PARTITION_COLUMNS,
    hour_folder,
    hour_partition_values,
)
from jobquarry.schemas import HOURLY_PARTITION_SCHEMA, TABLE_SCHEMAS
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.commits import Journal
from jobquarry.sources.tables import (
    partitioned_writer,
    read_or_empty,
    compacting_writer,
)

_SCHEMA = (
    f"{TABLE_SCHEMAS['crawl_pages']}, archive_key string, {HOURLY_PARTITION_SCHEMA}"
)


def with_archive_keys(pages: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each page's ``archive_key``."""
    key_columns = map(F.col, ("kind", "role", "location", "url", "fetched_at"))
    return pages.withColumn("archive_key", archive_key(*key_columns, settings))


def archive_pages(pages: DataFrame, path: str, settings: Settings = DEFAULTS) -> None:
    """Append the pages whose ``page_id`` is not yet archived, so that retries are idempotent.

    Existing IDs are read only from the hourly partitions that the new pages span. If there are
    none, as on a first attempt, pages that are already clustered by hour are not shuffled.
    """
    fetched_at = F.col("fetched_at")
    min_hour, max_hour = pages.agg(
        hour_folder(F.min(fetched_at)), hour_folder(F.max(fetched_at))
    ).first()
    in_hour_range = F.concat_ws("/", *HOUR_PARTITION_COLUMNS).between(
        min_hour, max_hour
    )
    journal = Journal(pages.sparkSession, f"{path}/_journal", {"pages": path})
    with journal.append("pages") as staging_paths:
        existing_ids = (
            scan_pages(pages.sparkSession, path).filter(in_hour_range).select("page_id")
        )
        records = with_archive_keys(pages, settings).withColumns(
            hour_partition_values(fetched_at)
        )
        if existing_ids.isEmpty():
            writer = compacting_writer(records, *HOUR_PARTITION_COLUMNS)
        else:
            writer = partitioned_writer(
                records.join(existing_ids, "page_id", "left_anti"),
                *HOUR_PARTITION_COLUMNS,
            )
        writer.parquet(staging_paths["pages"], compression="zstd")


def scan_pages(
    spark: SparkSession, path: str, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Read archived pages with their ``archive_key``, pruning partitions to ``days`` if given."""
    pages = read_or_empty(spark, path, _SCHEMA)
    if days is None:
        return pages
    return pages.filter(
        F.concat_ws("-", *HOUR_PARTITION_COLUMNS[:3]).isin(
            [day.isoformat() for day in days]
        )
    )
