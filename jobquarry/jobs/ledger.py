"""Manage the shared sighting log and track which pages and cards have been ingested."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.jobs.folders import StoragePaths
from jobquarry.jobs.parallel import run_concurrently
from jobquarry.operators import crawl
from jobquarry.schemas import (
    ACCEPTED_CARD_SCHEMA,
    PAGE_REPORT_SCHEMA,
    REJECTED_CARD_SCHEMA,
    SEARCH_KEY,
)
from jobquarry.settings import Settings
from jobquarry.sources.commits import Journal
from jobquarry.sources.files import Files
from jobquarry.sources.scratch import materialize
from jobquarry.sources.sighting_log import write_sightings, get_writer_dir
from jobquarry.sources.tables import (
    partitioned_writer,
    read_or_empty,
    compacting_writer,
)

logger = logging.getLogger(__name__)

# Log writers. They may run in any order, but not concurrently, because they share one journal.
WRITERS = ("import", "stream", "crawl", "recovery")

Days = Sequence[dt.date] | None

_CARD_KEY = ["page_id", "pos"]


def collect_distinct_days(df: DataFrame) -> list[dt.date]:
    """Collect the distinct ``day`` values. Dates have low cardinality, so the result is small."""
    return [row.day for row in df.select("day").distinct().collect()]


class CrawlLedger:
    """Ingestion state of pages and cards. Construction completes any writer's interrupted append.

    The tables are append-only. A card accepted on a retry is excluded from the rejects and
    failure counts at read time. Each read method takes an optional ``days`` filter.
    """

    def __init__(self, spark: SparkSession, storage: StoragePaths) -> None:
        self._spark = spark
        self._folders = storage
        targets = {writer: get_writer_dir(storage.log, writer) for writer in WRITERS}
        for name in ("accepted", "rejects", "report", "quarantine"):
            targets[name] = getattr(storage, name)
        Files(spark, storage.log).make_folder(storage.log)
        self.journal = Journal(spark, storage.journal, targets)
        self.journal.recover()

    def accepted(self, days: Days = None) -> DataFrame:
        """Return the sightings produced from cards, with ``page_id`` and ``pos``."""
        return self._read(
            self._folders.accepted, f"{ACCEPTED_CARD_SCHEMA}, day date", days
        ).drop("day")

    def rejects(self, days: Days = None) -> DataFrame:
        """Return the rejected cards that have not since been accepted, with their ``reason``."""
        rejected = self._read(self._folders.rejects, REJECTED_CARD_SCHEMA, days)
        return rejected.join(self.accepted(days), _CARD_KEY, "left_anti")

    def report(self, days: Days = None) -> DataFrame:
        """Return ``page_id, role, location, day, n_cards, n_failed`` for each search page."""
        pages = self._read(self._folders.report, PAGE_REPORT_SCHEMA, days).filter(
            "kind = 'search'"
        )
        failure_counts = (
            self.rejects(days).groupBy("page_id").agg(F.count("*").alias("n_failed"))
        )
        card_counts = pages.select("page_id", *SEARCH_KEY, "day", "n_cards")
        return card_counts.join(failure_counts, "page_id", "left").fillna(
            {"n_failed": 0}
        )

    def pending(self, metadata: DataFrame, days: Days = None) -> DataFrame:
        """Filter the output of ``select_page_metadata`` to pages that have not been ingested."""
        ingested = self._read(self._folders.report, PAGE_REPORT_SCHEMA, days)
        return metadata.join(ingested.select("page_id"), "page_id", "left_anti")

    def settle(
        self,
        metadata: DataFrame,
        days: Days,
        cards: DataFrame,
        details: DataFrame,
        settings: Settings,
    ) -> DataFrame:
        """Ingest the pages in ``metadata`` in one transaction and return the new sightings.

        ``cards`` holds the cards from those pages, and ``details`` all detail pages for ``days``.
        Cards from those days that were rejected only for a missing detail page are retried.
        """
        retryable = (
            self.rejects(days)
            .filter(F.col("reason") == "no_detail")
            .drop("detail_page_id")
        )
        cards = cards.unionByName(retryable, allowMissingColumns=True)
        details = crawl.prefilter_detail_pages(details, cards, settings.base_url)
        enriched = crawl.attach_details(cards, details, settings.base_url)
        # Rebalance by day once to avoid reshuffling the texts for the log and the accepted cards.
        outcomes = materialize(enriched.hint("rebalance", "day"), "outcomes")
        first_attempts = outcomes.filter(F.isnull("reason")).drop("reason")
        sightings = crawl.assemble_sightings(outcomes, settings.link_len, keep=["day"])
        writers = {
            "accepted": compacting_writer(sightings, "day"),
            "rejects": partitioned_writer(
                crawl.filter_rejected_cards(first_attempts), "day"
            ),
            "report": partitioned_writer(
                crawl.page_report(metadata, first_attempts), "day"
            ),
        }
        with self.journal.append("ingest") as paths:
            outcome_counts, *_ = run_concurrently(
                self._spark,
                outcomes.groupBy("outcome").count().collect,
                partial(write_sightings, sightings, paths["crawl"], compress=True),
                *(
                    partial(writer.parquet, paths[name], compression="zstd")
                    for name, writer in writers.items()
                ),
            )
        logger.info("outcomes of the cards: %s", dict(outcome_counts))
        return sightings.drop("day")

    def _read(self, path: str, schema: str, days: Days) -> DataFrame:
        df = read_or_empty(self._spark, path, schema)
        return df if days is None else df.filter(F.col("day").isin(list(days)))
