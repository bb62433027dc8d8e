"""A persistent postings table, updated incrementally by upserting batches of sightings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobquarry.operators.joins import join_null_safe, bloom_semi_join
from jobquarry.operators.postings import CONTENT_COLUMNS, dedup_postings, merge_postings
from jobquarry.schemas import POSTING_KEY, POSTING_KEY_SCHEMA
from jobquarry.sources.commits import CommitLog
from jobquarry.sources.scratch import checkpoint
from jobquarry.sources.tables import empty_table, write_and_reload
from jobquarry.sources.text_files import TEXT_ADDRESS_TYPE, fetch_texts, store_texts


class PendingMerge(NamedTuple):
    """An uncommitted merge, with the affected index entries before and after it."""

    before: DataFrame
    after: DataFrame
    folder: str


class PostingStore:
    """A merge-on-read table equivalent to ``dedup_postings`` over all sightings merged so far.

    Texts stay in the files of the batch that ingested them. Merges operate on a narrow index of
    each posting's dates, link and text ``address``. They shuffle little more than the affected
    entries, and read a stored text only to break a tie.

    A merge writes only the changed entries as a delta, which readers apply to the latest snapshot.
    After ``max_changes`` merges the deltas are compacted into one, or into a new snapshot once they
    reach half its size. Each merge is a single commit, so a failure leaves the previous version
    readable. With ``with_content=False``, only dates and counts are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        with_content: bool = True,
        max_changes: int = 8,
    ) -> None:
        self.commits = CommitLog(spark, root)
        self._spark = spark
        self._root = root
        self._with_content = with_content
        self._max_changes = max_changes
        content_ddl = (
            f"link string, address {TEXT_ADDRESS_TYPE}, " if with_content else ""
        )
        self._schema = f"{POSTING_KEY_SCHEMA}, date date, last_seen date, {content_ddl}n_sightings bigint"

    def index(self) -> DataFrame:
        """Return the current postings without their texts."""
        return self._overlay(self._layers())

    def with_texts(self, entries: DataFrame) -> DataFrame:
        """Replace the ``address`` of the given index entries with their ``text``."""
        return fetch_texts(entries, self._root).drop("address")

    def read(self) -> DataFrame:
        """Return the current postings."""
        if not self._with_content:
            return self.index()
        postings = self.with_texts(self.index())
        return postings.select(
            *POSTING_KEY, "date", "last_seen", *CONTENT_COLUMNS, "n_sightings"
        )

    def merge(self, batch_id: str, sightings: DataFrame) -> None:
        """Upsert the sightings, unless ``batch_id`` has already been committed."""
        if not self.commits.has(batch_id):
            with self.merging(batch_id, sightings):
                pass

    @contextmanager
    def merging(self, batch_id: str, sightings: DataFrame) -> Iterator[PendingMerge]:
        """Upsert the sightings. Tables written to the yielded ``folder`` join the same commit."""
        layers = self._layers()
        with self.commits.commit(batch_id) as commit_dir:
            incoming = self._entries(sightings, commit_dir)
            if not layers:
                yield PendingMerge(
                    self._scan([]),
                    write_and_reload(incoming, f"{commit_dir}/full"),
                    commit_dir,
                )
                return
            incoming = checkpoint(incoming)
            before = checkpoint(
                _get_latest_versions(
                    bloom_semi_join(self._scan(layers), incoming, POSTING_KEY)
                )
            )
            after = write_and_reload(
                self._combine(before.unionByName(incoming)), f"{commit_dir}/changes"
            )
            if len(layers) > self._max_changes:
                self._compact([*layers, f"{commit_dir}/changes"], commit_dir)
            yield PendingMerge(before, after, commit_dir)

    def _entries(self, sightings: DataFrame, commit_dir: str) -> DataFrame:
        if not self._with_content:
            return dedup_postings(sightings, [])
        texts_dir = f"{commit_dir}/texts".removeprefix(f"{self._root}/")
        return store_texts(dedup_postings(sightings), self._root, texts_dir)

    def _combine(self, versions: DataFrame) -> DataFrame:
        """Merge each posting's incoming version with its existing version, if any."""
        if not self._with_content:
            return merge_postings(versions, [])
        tie_window = Window.partitionBy(*POSTING_KEY, "last_seen", "link")
        digest_col = "address.digest"
        is_tied = F.min(digest_col).over(tie_window) != F.max(digest_col).over(
            tie_window
        )
        flagged = versions.withColumn("is_tied", is_tied)
        candidates = fetch_texts(flagged.filter("is_tied"), self._root).unionByName(
            flagged.filter("NOT is_tied"), allowMissingColumns=True
        )
        return merge_postings(candidates, [*CONTENT_COLUMNS, "address"]).drop("text")

    def _compact(self, layers: Sequence[str], commit_dir: str) -> None:
        compacted = write_and_reload(
            _get_latest_versions(self._scan(layers[1:])), f"{commit_dir}/all_changes"
        )
        if 2 * compacted.count() >= self._scan(layers[:1]).count():
            self._overlay([layers[0], f"{commit_dir}/all_changes"]).write.parquet(
                f"{commit_dir}/full"
            )

    def _layers(self) -> list[str]:
        """Return the paths of the latest snapshot and its subsequent deltas, oldest first."""
        delta_paths, found_compacted = [], False
        for commit in self.commits.newest_first():
            tables = self.commits.files.names(commit.path)
            if "full" in tables:
                return [f"{commit.path}/full", *delta_paths]
            if not found_compacted:
                found_compacted = "all_changes" in tables
                delta_paths.insert(
                    0,
                    f"{commit.path}/{'all_changes' if found_compacted else 'changes'}",
                )
        return delta_paths

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _overlay(self, layers: Sequence[str]) -> DataFrame:
        snapshot = self._scan(layers[:1])
        deltas = self._scan(layers[1:])
        unchanged = join_null_safe(
            snapshot, deltas.select(*POSTING_KEY), POSTING_KEY, "left_anti"
        )
        return unchanged.unionByName(_get_latest_versions(deltas))


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each posting, i.e. the one with the highest ``n_sightings``."""
    values = F.struct(*(name for name in versions.columns if name not in POSTING_KEY))
    latest = versions.groupBy(*POSTING_KEY).agg(
        F.max_by(values, "n_sightings").alias("last")
    )
    return latest.select(*POSTING_KEY, "last.*")
