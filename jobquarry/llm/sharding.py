"""Shard rows with jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the number of shards, so no hash ring is needed. Going
from ``n`` to ``n + 1`` shards moves about one row in ``n + 1``, and only into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.operators.ordering import number_rows
from jobquarry.sources.commits import CommitLog
from jobquarry.sources.tables import literal_table, partitioned_writer

# The multiplier of the algorithm's linear congruential generator.
_LCG_MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard of each 64-bit key, in about ``ln(n_shards)`` vectorized passes."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.astype(np.uint64)
    while len(active_indices):
        state = state * _LCG_MULTIPLIER + np.uint64(1)
        next_shard = (shards[active_indices] + 1.0) * (
            float(1 << 31) / ((state >> 33) + 1.0)
        )
        in_range = next_shard < n_shards
        active_indices = active_indices[in_range]
        state = state[in_range]
        shards[active_indices] = next_shard[in_range]
    return shards


def shard_for_key(key: Column | str, n_shards: int) -> Column:
    """Return the zero-based shard for a stable key of any type. Null is a valid key."""
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), n_shards))

    return jump(F.xxhash64(key))


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position within its shard in key order.

    All columns are shuffled, so drop the text if it is not needed. No shard is sorted in a single
    task. Rows with duplicate or null keys share a shard and take consecutive slots, nulls first.
    Existing ``shard`` and ``slot`` columns are replaced.
    """
    input_df = df.drop("shard", "slot")
    sharded_df = input_df.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        shard_for_key(key, n_shards).alias("shard"),
    )
    numbered_df = number_rows(sharded_df, ["shard"], ["key"], "slot")
    return numbered_df.select("row.*", "shard", (F.col("slot") - 1).alias("slot"))


def find_moved_rows(
    df: DataFrame, n_shards: int, new_n_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding from ``n_shards`` to ``new_n_shards``."""
    return df.where(shard_for_key(key, n_shards) != shard_for_key(key, new_n_shards))


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write the rows as Parquet to a new ``path``, partitioned into ``shard=<n>`` directories."""
    partitioned_writer(
        df.withColumn("shard", shard_for_key(key, n_shards)), "shard"
    ).parquet(path)


class ShardStore:
    """A sharded Parquet store under ``root`` that supports appending rows and adding shards.

    Resharding writes only the rows that move, and only to the new shards. Files are never
    rewritten: a moved row leaves a stale copy in its old file, which :meth:`read` filters out
    because its key no longer maps to that shard. Every change is one atomic commit, so an
    interrupted write leaves the store unchanged.

    Rows with duplicate or null keys are all kept, and an existing ``shard`` column is replaced.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._commits = CommitLog(spark, root)

    @classmethod
    def create(
        cls, df: DataFrame, root: str, n_shards: int, key: str = "doc_id"
    ) -> ShardStore:
        """Create a store from ``df``, which defines the schema and may be empty."""
        store = cls(df.sparkSession, root)
        if store._commits.newest():
            raise FileExistsError(f"{root} already holds shards")
        store._write("created", df.drop("shard"), n_shards, key)
        return store

    def layout(self) -> tuple[int, str]:
        """Return the number of shards and the name of the shard key column."""
        return tuple(
            self._spark.read.parquet(f"{self._commits.current()}/layout").first()
        )

    def add(self, batch_id: str, df: DataFrame) -> None:
        """Append rows idempotently: a ``batch_id`` that is already committed is skipped."""
        if not self._commits.has(f"added {batch_id}"):
            # A key's hash depends on its type, so cast the rows to the store's schema first.
            self._write(
                f"added {batch_id}", df.to(self._columns().schema), *self.layout()
            )

    def grow(self, new_n_shards: int) -> None:
        """Increase the number of shards to ``new_n_shards``."""
        n_shards, key = self.layout()
        if new_n_shards < n_shards:
            raise ValueError(f"there are already {n_shards} shards")
        if new_n_shards > n_shards:
            moved_df = find_moved_rows(
                self.read().drop("shard"), n_shards, new_n_shards, key
            )
            self._write(f"grown to {new_n_shards}", moved_df, new_n_shards, key)

    def read(self, shard: int | None = None) -> DataFrame:
        """Read all rows with their ``shard``, or read one shard by scanning only its files."""
        subdir = "rows" if shard is None else f"rows/shard={shard}"
        paths = (f"{commit.path}/{subdir}" for commit in self._commits.history())
        reader = self._spark.read.schema(self._columns().schema).option(
            "recursiveFileLookup", True
        )
        stored_df = reader.parquet(*filter(self._commits.files.exists, paths))
        path_suffix = F.substring_index(
            stored_df.metadataColumn("_metadata")["file_path"], "/shard=", -1
        )
        n_shards, key = self.layout()
        current_shard = shard_for_key(key, n_shards)
        is_current = current_shard == F.substring_index(path_suffix, "/", 1).cast("int")
        return stored_df.where(is_current).select("*", current_shard.alias("shard"))

    def _columns(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._commits.current()}/columns")

    def _write(self, label: str, df: DataFrame, n_shards: int, key: str) -> None:
        layout_df = literal_table(
            self._spark, [{"n": n_shards, "key": key}], "n int, key string"
        )
        with self._commits.commit(label) as commit_dir:
            write_shards(df, f"{commit_dir}/rows", n_shards, key)
            df.limit(0).write.parquet(f"{commit_dir}/columns")
            layout_df.write.parquet(f"{commit_dir}/layout")
