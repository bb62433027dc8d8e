"""Exactly-once ingestion of crawled pages and external records into the sighting log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.jobs.folders import StoragePaths
from jobquarry.jobs.ledger import CrawlLedger, collect_distinct_days
from jobquarry.jobs.parallel import run_concurrently
from jobquarry.operators import crawl
from jobquarry.operators.joins import broadcast_if_small
from jobquarry.schemas import ACCEPTED_CARD_SCHEMA, SEARCH_KEY
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.commits import Journal
from jobquarry.sources.page_archive import archive_pages, scan_pages
from jobquarry.sources.scratch import checkpoint, materialize
from jobquarry.sources.sighting_log import (
    scan_sightings,
    write_hourly_lines,
    write_sightings,
)
from jobquarry.sources.tables import empty_table, read_or_empty


def ingest_crawl(
    pages: DataFrame,
    storage: StoragePaths,
    settings: Settings = DEFAULTS,
    searches: DataFrame | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """Archive the pages, append the sightings from new pages to the log and return them.

    Only days with new pages are processed. Detail pages are read from the archive, so a card and
    its detail page may arrive in different runs, in either order; a card uses the latest fetch
    available when it is first accepted. If ``searches`` is given, search pages are filtered to
    those roles and locations; their detail pages may come from any search. If ``day`` is given,
    pages from other days are archived but not processed.
    """
    spark = pages.sparkSession
    ledger = CrawlLedger(pages.sparkSession, storage)
    metadata, is_search = crawl.select_page_metadata(pages), F.col("kind") == "search"
    if day is not None:
        metadata = metadata.filter(F.col("day") == day)
    if searches is not None:
        matched = metadata.join(
            broadcast_if_small(searches), list(SEARCH_KEY), "left_semi"
        )
        metadata = metadata.filter(~is_search).unionByName(matched.filter(is_search))

    def parse_new_pages() -> tuple[DataFrame, list, DataFrame]:
        pending = checkpoint(ledger.pending(metadata, collect_distinct_days(metadata)))
        days = collect_distinct_days(pending)
        search_pages = crawl.filter_pages_by_kind(pages, "search").filter(
            F.col("day").isin(days)
        )
        new_pages = search_pages.join(pending.filter(is_search), "page_id", "left_semi")
        return (
            pending,
            days,
            materialize(crawl.extract_linked_cards(new_pages, settings), "cards"),
        )

    (pending, days, cards), _ = run_concurrently(
        spark, parse_new_pages, lambda: archive_pages(pages, storage.archive, settings)
    )
    if not days:
        return empty_table(spark, ACCEPTED_CARD_SCHEMA)
    details = crawl.extract_detail_texts(scan_pages(spark, storage.archive, days))
    return ledger.settle(pending, days, cards, details, settings)


def recover_log(
    spark: SparkSession, storage: StoragePaths, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild sightings from the archive, then backfill and return those missing from the log."""
    ledger = CrawlLedger(spark, storage)
    rebuilt = crawl.ingest_pages(scan_pages(spark, storage.archive), settings)
    existing = scan_sightings(spark, storage.log)
    missing = materialize(crawl.find_missing_sightings(rebuilt, existing), "missing")
    with ledger.journal.append("recovery") as paths:
        write_sightings(missing, paths["recovery"], compress=True)
    return missing


def import_sightings(sightings: DataFrame, storage: StoragePaths, name: str) -> None:
    """Append sightings from an external source, such as an older log. Idempotent per ``name``."""
    journal = CrawlLedger(sightings.sparkSession, storage).journal
    if not journal.has(f"import-{name}"):
        with journal.append(f"import-{name}") as paths:
            write_sightings(sightings, paths["import"], compress=True)


def append_raw_lines(lines: DataFrame, log_dir: str) -> None:
    """Append raw lines unchanged to the log's hourly partitions, skipping already written ids."""
    spark = lines.sparkSession
    ids_path = f"{log_dir}/_filed/ids"
    journal = Journal(
        spark, f"{log_dir}/_filed/journal", {"lines": log_dir, "ids": ids_path}
    )
    with journal.append("lines") as paths:
        new_lines = lines.join(
            read_or_empty(spark, ids_path, "line_id bigint"), "line_id", "left_anti"
        )
        run_concurrently(
            spark,
            lambda: write_hourly_lines(new_lines, paths["lines"]),
            lambda: new_lines.select("line_id").write.parquet(paths["ids"]),
        )
