"""Streaming helpers for inboxes: directories that receive Parquet files for one input table."""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.dates import hour_folder
from jobquarry.schemas import TABLE_SCHEMAS
from jobquarry.sources.files import Files
from jobquarry.sources.scratch import scratch_scope
from jobquarry.sources.tables import read_table, spread


def read_inbox(
    spark: SparkSession,
    inbox: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read ``inbox`` as a streaming DataFrame with the declared schema of ``table_name``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(inbox)


def process_available(
    stream: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[str, DataFrame], None],
) -> None:
    """Call ``batch_handler(batch_name, batch_df)`` for each new micro-batch, then stop.

    On restart, Spark retries an unfinished batch under the same name. A handler gets exactly-once
    semantics by committing its output under that name and skipping names already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            batch_handler(f"batch-{batch_id}", batch_df)

    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    inbox: str,
    time_column: str,
    n_deliveries: int = 3,
) -> Iterator[DataFrame]:
    """Replay a stored table into an inbox in time order, yielding the stream after each delivery.

    This backfills a streaming job through the same code path as live data. Rows are copied
    unchanged, and each delivery is atomic. Progress is inferred from the inbox itself: only hours
    with fewer rows than the source table are reprocessed. A replay can therefore be resumed on any
    cluster, or rerun after rows are appended.
    """
    filesystem = Files(spark, inbox)
    filesystem.make_folder(inbox)
    hour_col = hour_folder(F.col(time_column))
    source_df = read_table(spark, data_dir, table_name)
    inbox_df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        inbox, recursiveFileLookup=True
    )
    source_counts, inbox_counts = (
        Counter(dict(df.groupBy(hour_col).count().collect()))
        for df in (source_df, inbox_df)
    )

    hour_ranges = _split_hour_ranges(source_counts - inbox_counts, n_deliveries)
    for hours in hour_ranges:
        is_partial_hour = hour_col.isin(
            [hour for hour in hours if hour in inbox_counts]
        )
        is_new_hour = hour_col.isin(
            [hour for hour in hours if hour not in inbox_counts]
        )
        remaining_df = source_df.filter(is_partial_hour).exceptAll(
            inbox_df.filter(is_partial_hour)
        )
        delivery_id = uuid.uuid4().hex
        delivery_df = spread(source_df.filter(is_new_hour), hour_col).union(
            remaining_df
        )
        delivery_df.write.parquet(f"{inbox}/_{delivery_id}")
        range_label = "-".join(
            bound.replace("/", "") for bound in (hours[0], hours[-1])
        )
        filesystem.move(
            f"{inbox}/_{delivery_id}", f"{inbox}/{range_label}-{delivery_id}"
        )
        yield read_inbox(spark, inbox, table_name)
    if not hour_ranges:
        yield read_inbox(spark, inbox, table_name)


def _split_hour_ranges(row_counts: Counter[str], max_ranges: int) -> list[list[str]]:
    """Split hours into at most ``max_ranges`` consecutive ranges with similar row counts."""
    ranges = defaultdict(list)
    cumulative_rows = 0
    total_rows = row_counts.total()
    for hour in sorted(row_counts):
        ranges[cumulative_rows * max_ranges // total_rows].append(hour)
        cumulative_rows += row_counts[hour]
    return list(ranges.values())
