"""Input tables and preprocessing steps shared across queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from jobquarry.jobs.increments import merge_deliveries, revise_weights, update_idf
from jobquarry.operators.features import featurize
from jobquarry.operators.postings import CONTENT_COLUMNS, dedup_postings
from jobquarry.settings import Settings
from jobquarry.sources.posting_store import PostingStore
from jobquarry.sources.tables import read_table, spread


@dataclass(frozen=True)
class Inputs:
    """Lazy access to the tables in ``data_dir``. Only the tables that are used need to exist."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def sightings(self) -> DataFrame:
        return self.table("sightings")

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("log_lines")

    @cached_property
    def pages(self) -> DataFrame:
        """The crawled pages, partitioned for parallel parsing on all cores."""
        return spread(self.table("crawl_pages"), "page_id")

    @cached_property
    def searches(self) -> DataFrame:
        return self.table("searches")

    @cached_property
    def ideals(self) -> DataFrame:
        return self.table("ideal_postings")

    @cached_property
    def stop_words(self) -> DataFrame:
        return self.table("stop_words")

    def postings(self, content_columns: Sequence[str] = ()) -> DataFrame:
        """Deduplicate sightings into postings, keeping only the requested content columns."""
        return dedup_postings(self.sightings, content_columns)

    def texts(self) -> DataFrame:
        """Return postings with their first-seen date and latest link and text."""
        return self.postings(CONTENT_COLUMNS).drop("last_seen", "n_sightings")

    def features(self, settings: Settings) -> DataFrame:
        """Return postings with their hashed bigrams, materialized for reuse."""
        return featurize(self.texts(), self.stop_words, settings)

    def weighted_store(self, store_dir: str, settings: Settings) -> PostingStore:
        """Build a store of postings and IDF weights from sightings, then merge in raw log lines."""
        store = PostingStore(self.spark, store_dir)
        update_idf(self.sightings, store, self.stop_words, settings, "sightings")
        update_weights = partial(revise_weights, store, self.stop_words, settings)
        merge_deliveries(self.lines, store, None, update_weights)
        return store
