"""The daily job: ingest crawled pages, then refresh the site."""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

from jobquarry.jobs.folders import StoragePaths
from jobquarry.jobs.ingest import ingest_crawl
from jobquarry.jobs.site import Release, refresh_site
from jobquarry.settings import DEFAULTS, Settings

logger = logging.getLogger(__name__)

Result = TypeVar("Result")


def run_daily(
    pages: DataFrame,
    searches: DataFrame,
    paths: StoragePaths,
    run_time: dt.datetime,
    ideal_postings: DataFrame,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    retry_delay: dt.timedelta = dt.timedelta(0),
    redirects: DataFrame | None = None,
) -> Release:
    """Ingest the pages of all configured searches, then analyse the full log.

    All searches are ingested by one Spark job. A failed stage is retried once after
    ``retry_delay``; a second failure is raised. Both stages are idempotent, so an interrupted run
    can be completed by rerunning it. If ``redirects`` is given, the published pages link to the
    postings' final URLs.
    """

    def run_with_retry(stage_name: str, stage: Callable[[], Result]) -> Result:
        try:
            return stage()
        except Exception:
            logger.exception(
                "the %s stage failed and will be tried once more", stage_name
            )
        time.sleep(retry_delay.total_seconds())
        return stage()

    run_with_retry("crawl", lambda: ingest_crawl(pages, paths, settings, searches))
    refresh_args = (run_time, ideal_postings, stop_words, settings, redirects)
    return run_with_retry(
        "analysis",
        lambda: refresh_site(pages.sparkSession, paths.log, paths.site, *refresh_args),
    )
