"""Extract sightings incrementally from a stream of crawled pages.

A card is joined to the latest same-day fetch of its detail page, so it is not final until that day
ends. Pages are parsed on arrival, and their cards and texts are staged in tables partitioned by
day. The stream is ordered by fetch time, so a day is finalized once the stream has moved past it.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.jobs.folders import StoragePaths
from jobquarry.jobs.ledger import CrawlLedger, collect_distinct_days
from jobquarry.jobs.parallel import run_concurrently
from jobquarry.operators.crawl import (
    extract_detail_texts,
    extract_linked_cards,
    select_page_metadata,
)
from jobquarry.schemas import (
    ACCEPTED_CARD_SCHEMA,
    DETAIL_TEXT_SCHEMA,
    LINKED_CARD_SCHEMA,
    PAGE_METADATA_SCHEMA,
)
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.commits import Journal
from jobquarry.sources.scratch import checkpoint
from jobquarry.sources.tables import empty_table, partitioned_writer, read_or_empty
from jobquarry.streaming.inbox import process_available

_PENDING_STATE_SCHEMAS = {
    "entries": PAGE_METADATA_SCHEMA,
    "cards": LINKED_CARD_SCHEMA,
    "details": DETAIL_TEXT_SCHEMA,
}


class CrawlStream:
    """Loads a page stream into the sighting log, staging pending data in ``state_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        paths: StoragePaths,
        state_dir: str,
        settings: Settings = DEFAULTS,
    ) -> None:
        self._spark = spark
        self._folders = paths
        self._state_dir = state_dir
        self._settings = settings
        target_dirs = {name: f"{state_dir}/{name}" for name in _PENDING_STATE_SCHEMAS}
        self._journal = Journal(spark, f"{state_dir}/journal", target_dirs)

    def process(self, pages: DataFrame) -> DataFrame:
        """Stage all available pages, then finalize completed days with :meth:`settle`."""
        self._journal.recover()
        process_available(pages, f"{self._state_dir}/checkpoint", self._hold)
        return self.settle(before=self._waiting("entries").agg(F.max("day")).first()[0])

    def settle(self, before: dt.date | None = None) -> DataFrame:
        """Commit pending cards dated earlier than ``before`` to the log and return their sightings.

        Omit ``before`` once the crawler has finished to finalize the last day as well.
        """
        self._journal.recover()
        ledger = CrawlLedger(self._spark, self._folders)
        is_before_cutoff = F.col("day") < F.lit(before) if before else F.lit(True)
        entries = checkpoint(
            ledger.pending(self._waiting("entries").filter(is_before_cutoff))
        )
        days = collect_distinct_days(entries)
        if not days:
            return empty_table(self._spark, ACCEPTED_CARD_SCHEMA)
        partition_filter = F.col("day").isin(days)
        cards = (
            self._waiting("cards")
            .filter(partition_filter)
            .join(entries, "page_id", "left_semi")
        )
        details = self._waiting("details").filter(partition_filter)
        return ledger.settle(entries, days, cards, details, self._settings)

    def _hold(self, batch_name: str, pages: DataFrame) -> None:
        if self._journal.has(batch_name):
            return
        parsed_tables = {
            "entries": select_page_metadata(pages),
            "cards": extract_linked_cards(pages, self._settings),
            "details": extract_detail_texts(pages),
        }
        with self._journal.append(batch_name) as staging_paths:
            write_tasks = (
                partial(partitioned_writer(df, "day").parquet, staging_paths[name])
                for name, df in parsed_tables.items()
            )
            run_concurrently(self._spark, *write_tasks)

    def _waiting(self, name: str) -> DataFrame:
        return read_or_empty(
            self._spark, f"{self._state_dir}/{name}", _PENDING_STATE_SCHEMAS[name]
        )
