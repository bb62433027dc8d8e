"""File and directory operations on any storage accessible through the session's Hadoop config."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Renames are slow on object stores, so run several concurrently.
_PARALLEL_MOVES = 16


class Files:
    """A wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._path = getattr(self._gateway.jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, so that the path resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toUri().toASCIIString()

    def arrow_uri(self, path: str) -> str:
        """Convert a Spark path to a URI that PyArrow can open on an executor."""
        return re.sub("^s3a:", "s3:", self.uri(path))

    def names(self, directory: str) -> list[str]:
        """List sorted entry names, except those Spark ignores; empty for a missing directory."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def table_files(self, table_dir: str) -> Iterator[str]:
        """Yield the relative paths of a table's data files, sorted by name."""
        for name in self.names(table_dir):
            if "=" in name:
                yield from (
                    f"{name}/{subpath}"
                    for subpath in self.table_files(f"{table_dir}/{name}")
                )
            else:
                yield name

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def new_folder(self, parent: str, prefix: str, temporary: bool = False) -> str:
        """Create a unique directory in ``parent``, deleted on application exit if ``temporary``."""
        directory = f"{parent}/{prefix}{uuid.uuid4().hex}"
        self.make_folder(directory)
        if temporary:
            self._fs.deleteOnExit(self._path(directory))
        return directory

    @contextmanager
    def working_folder(self, parent: str) -> Iterator[str]:
        """Yield a hidden temporary directory in ``parent`` and delete it when the block exits."""
        temp_dir = f"{parent}/_{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. ``target`` must not exist, but its parent must."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not move {source} to {target}")

    def move_table(self, source: str, target: str) -> None:
        """Move the files of one table into another, partition by partition.

        Safe to resume: Spark's file names are unique, so any found in the target were already moved.
        """
        self.make_folder(target)
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            futures = [
                pool.submit(self.move, *paths)
                for paths in self._unmoved(source, target)
            ]
        for future in futures:
            future.result()

    def _unmoved(self, source: str, target: str) -> Iterator[tuple[str, str]]:
        for name in self.names(source):
            if not self.exists(f"{target}/{name}"):
                yield f"{source}/{name}", f"{target}/{name}"
            elif "=" in name:
                yield from self._unmoved(f"{source}/{name}", f"{target}/{name}")

    def concatenate(self, parts: Sequence[str], target: str) -> bool:
        """Concatenate ``parts`` into ``target``, consuming them, if possible without copying.

        Any file system supports a single part, and HDFS supports many. Returns True on success.
        """
        target_path = self._path(target)
        if len(parts) == 1:
            self.move(parts[0], target)
        elif self._fs.hasPathCapability(target_path, "fs.capability.paths.concat"):
            source_paths = self._gateway.new_array(self._path, len(parts))
            for index, part in enumerate(parts):
                self.move(part, f"{target}.{index}")
                source_paths[index] = self._path(f"{target}.{index}")
            self.write_text(target, "")
            self._fs.concat(target_path, source_paths)
        return self.exists(target)
