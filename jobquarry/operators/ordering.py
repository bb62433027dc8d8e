"""Row numbering, running totals and top-N selection without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobquarry.functions.arrays import typed_lit
from jobquarry.operators.joins import broadcast_if_small, join_null_safe
from jobquarry.sources.scratch import checkpoint

SortOrder = Sequence[Column | str]


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, name: str
) -> DataFrame:
    """Add the column ``name`` with the 1-based row number in each group, sorted by ``order_by``.

    A ``row_number`` window would sort each group in one task. Instead, rows are range-partitioned,
    sorted and numbered within each partition, then offset by their group's row count in preceding
    partitions. The partitions are checkpointed because their boundaries come from sampling and
    would change on recomputation. The sample is collected in one place, so ``order_by`` must not
    include long text columns.
    """
    partitioned = checkpoint(
        # Break ties by source partition ID so that heavily duplicated sort keys are split too.
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(*group_by, *order_by, "_source")
        .sortWithinPartitions(*group_by, *order_by)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_slice"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    group_stats = partitioned.groupBy(*group_by, "_slice").agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    n_preceding = F.sum("_size").over(
        Window.partitionBy(*group_by).orderBy("_slice")
    ) - F.col("_size")
    offsets = group_stats.select(
        *group_by, "_slice", (n_preceding + 1 - F.col("_first")).alias("_shift")
    )
    return join_null_safe(
        partitioned, broadcast_if_small(offsets), [*group_by, "_slice"]
    ).select(*df.columns, (F.col("_serial") + F.col("_shift")).alias(name))


def running_total(
    df: DataFrame, order_by: SortOrder, value: str, name: str
) -> DataFrame:
    """Add the cumulative sum of ``value`` as the column ``name``. ``order_by`` must have no ties."""
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_slice").sum(value).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    offset = typed_lit(list(offsets), "array<bigint>")[F.col("_slice")]
    local_sum = F.sum(value).over(Window.partitionBy("_slice").orderBy(*order_by))
    return partitioned.select(*df.columns, (offset + local_sum).alias(name))


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    n: int | None,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1, or all rows if ``n`` is None.

    For small ``n``, Spark limits each task's output to ``n`` rows per group before the shuffle.
    Above ``windowGroupLimitThreshold`` it no longer does, so :func:`number_rows` is used instead.
    """
    limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n is None or n > limit_threshold:
        numbered = number_rows(df, group_by, order_by, name)
        return numbered if n is None else numbered.filter(F.col(name) <= n)
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top_rows = df.withColumn(name, row_number).filter(F.col(name) <= n)
    return top_rows.withColumn(name, F.col(name).cast("long"))
