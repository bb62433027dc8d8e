"""Write-once text storage with lookup by address, which keeps large texts out of join shuffles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.sources.files import Files

TEXT_ADDRESS_TYPE = "struct<digest: string, file: string, row: bigint>"

# Keep row groups small because each lookup reads an entire row group.
ROW_GROUP_BYTES = 4 << 20


def store_texts(df: DataFrame, root: str, subdir: str) -> DataFrame:
    """Write ``df`` to a new ``root/subdir`` and return it with ``address`` replacing ``text``."""
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(f"{root}/{subdir}")
    stored_df = df.sparkSession.read.schema(df.schema).parquet(f"{root}/{subdir}")
    address = F.struct(
        F.md5("text").alias("digest"),
        F.concat(F.lit(f"{subdir}/"), "_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )
    return stored_df.withColumn("address", address).drop("text")


def fetch_texts(df: DataFrame, root: str) -> DataFrame:
    """Add a ``text`` column by looking up each row's ``address``.

    Rows are repartitioned by file, and only the referenced row groups are read. A join would scan
    every stored text, and shuffle them all once ``df`` is too large to broadcast.
    """
    uri = Files(df.sparkSession, root).arrow_uri(root)

    def fetch_from_file(
        file: pq.ParquetFile, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        row_indices = batch["address"].field("row").to_numpy()
        group_sizes = [
            file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)
        ]
        group_offsets = np.cumsum([0, *group_sizes])
        row_groups = np.searchsorted(group_offsets, row_indices, "right") - 1
        for group in np.unique(row_groups):
            group_texts = file.read_row_group(group, ["text"])["text"]
            texts = group_texts.take(
                row_indices[row_groups == group] - group_offsets[group]
            )
            yield batch.filter(row_groups == group).append_column(
                "text", texts.combine_chunks()
            )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            file_names = batch["address"].field("file")
            for file_name in pc.unique(file_names).to_pylist():
                with pq.ParquetFile(
                    f"{base_path}/{file_name}", filesystem=arrow_fs
                ) as file:
                    yield from fetch_from_file(
                        file, batch.filter(pc.equal(file_names, file_name))
                    )

    sorted_df = df.repartition("address.file").sortWithinPartitions(
        "address.file", "address.row"
    )
    return sorted_df.mapInArrow(
        fetch_partition, df.withColumn("text", F.lit(None).cast("string")).schema
    )
