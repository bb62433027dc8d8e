"""Atomic writes, so that a job can be interrupted at any point and safely rerun.

Each directory supports a single writer at a time. This module never deletes data: a result is
replaced by committing a newer one, and cleaning up superseded commits is left to the storage owner.
"""

from __future__ import annotations

import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from jobquarry.sources.files import Files
from jobquarry.sources.tables import empty_table


class Commit(NamedTuple):
    number: int
    label: str
    path: str


class CommitLog:
    """A log of numbered subdirectories of ``root``, each visible only once it is committed.

    An empty marker file, ``_commits/<number>/<subdirectory>.<label>``, is created after everything
    else has been written. This needs no atomic rename, so it also works on object stores.

    Commit numbers are contiguous, so the latest is found by binary search, and ``_labels`` indexes
    the commit numbers attempted for each label. Neither lookup lists all commits. Superseded
    subdirectories may be deleted, but ``_commits`` and ``_labels`` must be retained.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = Files(spark, root)
        self._root = root

    def newest_first(self) -> Iterator[Commit]:
        """Iterate lazily over the completed commits, newest first."""
        return map(self._commit, range(self._count(), 0, -1))

    def newest(self) -> Commit | None:
        return next(self.newest_first(), None)

    def history(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return list(self.newest_first())[::-1]

    def labels(self) -> list[str]:
        """Return all commit labels, including any whose commit failed just before its marker."""
        names = self.files.names(f"{self._root}/_labels")
        return [unquote(name.removeprefix("label=")) for name in names]

    def find(self, label: str) -> Commit | None:
        """Return the latest commit with this label, if any."""
        candidates = (
            self._commit(int(n))
            for n in reversed(self.files.names(self._attempts(label)))
        )
        return next(
            (commit for commit in candidates if commit and commit.label == label), None
        )

    def has(self, label: str) -> bool:
        return self.find(label) is not None

    def current(self) -> str:
        """Return the directory of the latest commit."""
        latest = self.newest()
        if not latest:
            raise FileNotFoundError(f"nothing has been committed to {self._root}")
        return latest.path

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a Parquet table from the latest commit; empty if nothing has been committed."""
        latest = self.newest()
        if not latest:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{latest.path}/{table}")

    @contextmanager
    def commit(self, label: str) -> Iterator[str]:
        """Yield a new output directory and commit it unless the block raises."""
        number = self._count() + 1
        dir_name = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        self.files.make_folder(f"{self._root}/{dir_name}")
        yield f"{self._root}/{dir_name}"
        self.files.make_folder(f"{self._attempts(label)}/{number:08d}")
        self.files.write_text(
            f"{self._markers(number)}/{dir_name}.{quote(label, safe='')}", ""
        )

    def _markers(self, number: int) -> str:
        return f"{self._root}/_commits/{number:08d}"

    def _attempts(self, label: str) -> str:
        return f"{self._root}/_labels/label={quote(label, safe='')}"

    def _commit(self, number: int) -> Commit | None:
        for marker in self.files.names(self._markers(number)):
            dir_name, label = marker.split(".", 1)
            return Commit(number, unquote(label), f"{self._root}/{dir_name}")
        return None

    def _count(self) -> int:
        upper = 1
        while self._commit(upper):
            upper *= 2
        if upper == 1 and any(
            "." in name for name in self.files.names(f"{self._root}/_commits")
        ):
            raise OSError(
                f"{self._root}/_commits has markers that lie in no numbered folder"
            )
        return (
            bisect_left(
                range(upper), True, upper // 2 + 1, key=lambda n: not self._commit(n)
            )
            - 1
        )


class Journal:
    """A write-ahead log for appending files to several plain directories in one transaction.

    New files are first committed to the journal and then moved into ``targets``, which must be on
    the same file system. After a failure, either nothing was committed and the work is redone,
    or :meth:`recover` moves the remaining files; no record is appended twice.
    """

    def __init__(
        self, spark: SparkSession, root: str, targets: Mapping[str, str]
    ) -> None:
        self._commits = CommitLog(spark, root)
        self._targets = targets

    def has(self, label: str) -> bool:
        return self._commits.has(label)

    def recover(self) -> None:
        """Complete the last append. Call this before reading the targets to detect new records."""
        if commit := self._commits.newest():
            for name in self._commits.files.names(commit.path):
                self._commits.files.move_table(
                    f"{commit.path}/{name}", self._targets[name]
                )

    @contextmanager
    def append(self, label: str) -> Iterator[dict[str, str]]:
        """Yield the staging path for each target's new files, keyed by target name."""
        self.recover()
        with self._commits.commit(label) as staging_dir:
            yield {name: f"{staging_dir}/{name}" for name in self._targets}
        self.recover()
