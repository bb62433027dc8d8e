"""Run the nightly analysis and publish the site.

Each run commits a complete release under the site directory, then moves its pages to the fixed
path ``<site>/pages``. The whole directory is swapped, so it never contains stale pages or output
from two runs. The replaced pages are kept in the new release as ``previous_pages``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.jobs.parallel import run_concurrently
from jobquarry.operators.features import featurize
from jobquarry.operators.links import with_lasting_urls
from jobquarry.operators.postings import dedup_postings, listed_postings
from jobquarry.operators.ranking import rank_in_region
from jobquarry.operators.trends import Breakdown, posting_trends
from jobquarry.schemas import POSTING_KEY, RANKING_SCHEMA, TREND_SCHEMA
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.commits import CommitLog
from jobquarry.sources.region_pages import write_reports
from jobquarry.sources.scoring_model import ScoringModel
from jobquarry.sources.sighting_log import parse_lines, scan_lines
from jobquarry.sources.tables import write_and_reload

_STAGING_DIR = "new_pages"


@dataclass(frozen=True)
class Release:
    """The artifacts published by a single run."""

    spark: SparkSession
    site_dir: str
    folder: str

    @classmethod
    def current(cls, spark: SparkSession, site_dir: str) -> Release:
        return cls(spark, site_dir, CommitLog(spark, site_dir).current())

    @property
    def pages(self) -> str:
        """The directory to serve. It is shared by all releases and holds the latest pages."""
        return f"{self.site_dir}/pages"

    @property
    def model(self) -> str:
        """The directory of the run's ``ScoringModel``."""
        return f"{self.folder}/model"

    def ranking(self, with_urls: bool = False) -> DataFrame:
        """Read the ranking of listed postings. ``url`` is set if the run was given redirects."""
        schema = f"{RANKING_SCHEMA}, url string" if with_urls else RANKING_SCHEMA
        return self.spark.read.schema(schema).parquet(f"{self.folder}/ranking")

    def trends(self, by: Breakdown) -> DataFrame:
        return self.spark.read.schema(TREND_SCHEMA).parquet(
            f"{self.folder}/{by}_trends"
        )

    def quarantine(self) -> DataFrame:
        """Read the corrupt log lines, each with its source file and its count in that file."""
        schema = "file string, raw string, n_lines bigint"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/quarantine")


@contextmanager
def _release_transaction(
    spark: SparkSession, site_dir: str, run_time: dt.datetime
) -> Iterator[Release]:
    """Yield a new release, then commit it and publish the pages written to ``_STAGING_DIR``."""
    commits = CommitLog(spark, site_dir)
    with commits.commit(f"{run_time:%Y-%m-%d}") as release_dir:
        release = Release(spark, site_dir, release_dir)
        yield release
    if commits.files.exists(release.pages):
        commits.files.move(release.pages, f"{release_dir}/previous_pages")
    commits.files.move(f"{release_dir}/{_STAGING_DIR}", release.pages)


def publish_pages(
    ranked: DataFrame,
    site_dir: str,
    run_time: dt.datetime,
    settings: Settings = DEFAULTS,
) -> Release:
    """Publish a release containing only the region pages for a ranking."""
    with _release_transaction(ranked.sparkSession, site_dir, run_time) as release:
        write_reports(
            ranked, f"{release.folder}/{_STAGING_DIR}", run_time, settings.base_url
        )
    return release


def refresh_site(
    spark: SparkSession,
    log_dir: str,
    site_dir: str,
    run_time: dt.datetime,
    ideals: DataFrame,
    stop_words: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    redirects: DataFrame | None = None,
) -> Release:
    """Analyse the full log and publish postings, weights, both trend tables and the region pages.

    To scan the log only once, corrupt lines go through deduplication, keyed by file and raw text,
    and are quarantined afterwards. If ``redirects`` is given, titles link to their resolved URLs.
    """
    is_corrupt = F.col("raw").isNotNull()
    lines = parse_lines(scan_lines(spark, log_dir))
    keyed_lines = lines.withColumn("file", F.when(is_corrupt, F.col("file")))
    deduplicated = dedup_postings(keyed_lines, keys=[*POSTING_KEY, "file", "raw"])
    featurized = featurize(deduplicated, stop_words, settings)
    corrupt = featurized.filter(is_corrupt).select(
        "file", "raw", F.col("n_sightings").alias("n_lines")
    )
    features = featurized.filter(~is_corrupt).select(
        *POSTING_KEY, "date", "link", "hashed"
    )

    def write_trends(release_dir: str, by: Breakdown) -> None:
        posting_trends(features, by, settings).write.parquet(
            f"{release_dir}/{by}_trends"
        )

    def write_ranking(release: Release) -> None:
        model = ScoringModel.fit(features, ideals, release.model, settings)
        ranked = rank_in_region(
            model.score(listed_postings(features, run_time.date(), settings))
        )
        if redirects is not None:
            ranked = with_lasting_urls(ranked, redirects, settings.base_url)
        saved_ranking = write_and_reload(ranked, f"{release.folder}/ranking")
        write_reports(
            saved_ranking,
            f"{release.folder}/{_STAGING_DIR}",
            run_time,
            settings.base_url,
        )

    with _release_transaction(spark, site_dir, run_time) as release:
        run_concurrently(
            spark,
            partial(write_ranking, release),
            partial(write_trends, release.folder, "region"),
            partial(write_trends, release.folder, "title_class"),
            partial(corrupt.write.parquet, f"{release.folder}/quarantine"),
        )
    return release
