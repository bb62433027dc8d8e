"""Read and write the published reports: one HTML file per region."""

from __future__ import annotations

import datetime as dt
import shutil
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.operators.reports import render_region_reports
from jobquarry.settings import DEFAULTS
from jobquarry.sources.files import Files
from jobquarry.sources.tables import literal_table

ROWS_PER_PART = 20_000


def write_reports(
    ranked: DataFrame,
    folder: str,
    updated_at: dt.datetime,
    base_url: str = DEFAULTS.base_url,
) -> None:
    """Write ``<region>.html`` to a new directory for every region that has postings.

    Rows are rendered and sorted in fixed-size part files, so no task holds a whole region. The file
    system concatenates the parts natively if it can; otherwise one task per report does so.
    """
    spark = ranked.sparkSession
    filesystem = Files(spark, folder)
    with filesystem.working_folder(folder) as staging_dir:
        _write_parts(
            render_region_reports(ranked, updated_at, base_url), f"{staging_dir}/rows"
        )
        parts_by_report = defaultdict(list)
        for part_file in filesystem.table_files(f"{staging_dir}/rows"):
            region = unquote(part_file.split("/")[0].removeprefix("region="))
            parts_by_report[f"{folder}/{region}.html"].append(
                f"{staging_dir}/rows/{part_file}"
            )
        pending_reports = [
            {
                "paths": [
                    path.removeprefix(folder) for path in (report_path, *part_paths)
                ]
            }
            for report_path, part_paths in parts_by_report.items()
            if not filesystem.concatenate(part_paths, report_path)
        ]
        if pending_reports:
            manifest = literal_table(spark, pending_reports, "paths array<string>")
            _concat_files_on_executors(
                manifest.repartition(len(pending_reports)), filesystem.arrow_uri(folder)
            )


def _concat_files_on_executors(manifest: DataFrame, base_uri: str) -> None:
    """Concatenate each row's ``paths[1:]`` into ``paths[0]``. Task retries are idempotent."""

    def concat_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, base_path = fs.FileSystem.from_uri(base_uri)
        for batch in batches:
            for report_path, *part_paths in batch["paths"].to_pylist():
                with arrow_fs.open_output_stream(base_path + report_path) as output:
                    for part_path in part_paths:
                        with arrow_fs.open_input_stream(
                            base_path + part_path
                        ) as source:
                            shutil.copyfileobj(source, output)
            yield batch

    manifest.mapInArrow(concat_parts, manifest.schema).count()


def _write_parts(rows: DataFrame, path: str) -> None:
    """Write one file per region and rank range, in partitions whose names sort in rank order."""
    part_id = F.format_string("%012d", F.floor(F.col("rank") / ROWS_PER_PART))
    partitioned_rows = rows.withColumn("part", part_id).repartition("region", "part")
    sorted_rows = partitioned_rows.sortWithinPartitions("region", "part", "rank").drop(
        "rank"
    )
    sorted_rows.write.partitionBy("region", "part").text(path, compression="none")


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the published reports into rows with their rendered cells and the report's footer."""
    file_name = F.url_decode(F.regexp_replace("_metadata.file_name", r"\+", "%2B"))
    rows = spark.read.text(folder, lineSep="</tr>", pathGlobFilter="*.html").select(
        F.regexp_replace(file_name, r"\.html$", "").alias("region"), "value"
    )
    footers = rows.filter(F.col("value").contains("<footer>")).select(
        "region", F.regexp_extract("value", "<footer>(.*)</footer>", 1).alias("footer")
    )
    cells = F.regexp_extract_all("value", F.lit("(?s)<td>(.*?)</td>"), 1)
    postings = rows.filter(F.col("value").contains("<td>")).select(
        "region",
        cells[0].cast("long").alias("rank"),
        cells[1].alias("title_cell"),
        cells[2].alias("company_cell"),
        cells[3].try_cast("date").alias("date"),
        cells[4].alias("city_cell"),
        cells[5].alias("state"),
        cells[6].try_cast("double").alias("score"),
    )
    return postings.join(F.broadcast(footers), "region")
