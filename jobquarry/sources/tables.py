"""Helpers for Parquet tables, which are always read with an explicit schema."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.arrays import typed_lit
from jobquarry.schemas import TABLE_SCHEMAS
from jobquarry.sources.files import Files

# Compacting files that already average this many rows is not worth a shuffle.
TARGET_ROWS_PER_FILE = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Inline a few rows in the query plan; ``createDataFrame`` would start Python workers."""
    records = typed_lit(rows, f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(records))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return literal_table(spark, [], schema).limit(0)


def read_or_empty(
    spark: SparkSession, path: str, schema: str, kind: str = "parquet"
) -> DataFrame:
    """Read the table at ``path``, or return an empty DataFrame if it does not exist yet."""
    if Files(spark, path).exists(path):
        return spark.read.load(path, kind, schema)
    return empty_table(spark, schema)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new path as Parquet and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    Text compresses so well that a file too small to split can take seconds to parse. A scan
    that already has enough partitions is returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > n_cores:
        return df
    return df.repartition(n_cores, key)


def split_by_time(df: DataFrame, time_column: str, n: int) -> list[DataFrame]:
    """Split a DataFrame into at most ``n`` consecutive time ranges with similar row counts."""
    epoch_seconds = F.timestamp_diff(
        "second", F.lit("1970-01-01").cast("timestamp_ntz"), time_column
    )
    probabilities = [i / n for i in range(1, n)]
    quantiles = df.select(epoch_seconds.alias("seconds")).approxQuantile(
        "seconds", probabilities, 0.01
    )
    bounds = [-math.inf, *sorted(set(quantiles)), math.inf]
    return [
        df.filter((epoch_seconds > start) & (epoch_seconds <= end))
        for start, end in pairwise(bounds)
    ]


def partitioned_writer(df: DataFrame, *folders: str) -> DataFrameWriter:
    """Return a writer that partitions by the ``folders`` columns into few, evenly sized files.

    Rebalancing coalesces a small partition into one task and splits a large one across many.
    """
    return df.hint("rebalance", *folders).write.partitionBy(*folders)


def compacting_writer(df: DataFrame, *folders: str) -> DataFrameWriter:
    """Like :func:`partitioned_writer` for materialized data, but shuffle only to avoid small files.

    A first pass over the partition columns counts the files an unshuffled write would produce.
    The limit is two files per output partition, plus one per ``TARGET_ROWS_PER_FILE`` rows.
    """
    rows_per_file = df.groupBy(
        F.spark_partition_id(), F.struct(*folders).alias("folder")
    ).count()
    max_files = 2 * F.count_distinct("folder") + F.sum("count") / TARGET_ROWS_PER_FILE
    (needs_shuffle,) = rows_per_file.agg(F.count("*") > max_files).first()
    return (
        partitioned_writer(df, *folders)
        if needs_shuffle
        else df.write.partitionBy(*folders)
    )
