"""Archives that store one HTML file per page, named by its archive key.

Spark's built-in file sources hold the full listing on the driver and skip names that start with
``.`` or ``_``, such as the directory of a ``.net`` search. These archives have a directory per job,
so both listing and reading run on the executors, using PyArrow's file systems.
"""

import math
import posixpath
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.addresses import ARCHIVE_KEY_PATTERN, parse_archive_key
from jobquarry.functions.strings import replace
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.files import Files
from jobquarry.sources.page_archive import with_archive_keys
from jobquarry.sources.tables import literal_table

# Directory depth from the root to an hour, and from an hour to a search page or job directory.
_LEVELS_TO_HOUR = 5
_LEVELS_TO_JOB = 3

_FILES_PER_BATCH = 256

# Keys are derived from crawled URLs. Those that are unsafe as paths are hex-encoded under here.
_ENCODED_FOLDER = "encoded/"
_MAX_NAME_BYTES = 255

Batches = Iterator[pa.RecordBatch]


def write_page_files(pages: DataFrame, root: str, settings: Settings = DEFAULTS) -> int:
    """Write each non-empty page to ``root/<archive key>`` and return the number of files.

    Pages are deduplicated by key, keeping the highest ``page_id``. Task retries are idempotent:
    they write the same bytes to the same paths.
    """
    Files(pages.sparkSession, root).make_folder(root)
    uri = Files(pages.sparkSession, root).arrow_uri(root)

    def write_partition(batches: Batches) -> Batches:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, html in zip(*batch.to_pydict().values()):
                arrow_fs.create_dir(posixpath.dirname(f"{base_path}/{path}"))
                with arrow_fs.open_output_stream(f"{base_path}/{path}") as file:
                    file.write(html.encode())
            yield pa.record_batch({"n": [batch.num_rows]})

    files = (
        with_archive_keys(pages.filter(F.col("html") != ""), settings)
        .groupBy("archive_key")
        .agg(F.max_by("html", "page_id").alias("html"))
        .select(_key_to_path(F.col("archive_key")).alias("path"), "html")
    )
    return files.mapInArrow(write_partition, "n bigint").agg(F.sum("n")).first()[0] or 0


def scan_page_files(spark: SparkSession, root: str) -> DataFrame:
    """Read page files as ``archive_key, kind, role, location, link_folder, fetched_at, html``."""
    uri = Files(spark, root).arrow_uri(root)

    def read_partition(batches: Batches) -> Batches:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)

        def read_html(path: str) -> str:
            with arrow_fs.open_input_stream(f"{base_path}/{path}") as file:
                return file.read().decode(errors="replace")

        for batch in batches:
            for start in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(start, _FILES_PER_BATCH)
                html = [read_html(path) for path in chunk["path"].to_pylist()]
                yield pa.record_batch(
                    {"archive_key": chunk["archive_key"], "html": html}
                )

    n_cores = spark.sparkContext.defaultParallelism
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    root_entry = literal_table(
        spark, [{"path": "", "is_folder": True}], "path string, is_folder boolean"
    )
    hour_entries = _expand_directories(root_entry, uri, _LEVELS_TO_HOUR).repartition(
        n_cores, "path"
    )
    job_entries = _expand_directories(hour_entries, uri, _LEVELS_TO_JOB).repartition(
        n_partitions, "path"
    )
    key = F.col("archive_key")
    files = _expand_directories(job_entries, uri, math.inf).withColumn(
        "archive_key", _path_to_key(F.col("path"))
    )
    pages = files.filter(key.rlike(ARCHIVE_KEY_PATTERN)).mapInArrow(
        read_partition, "archive_key string, html string"
    )
    fields = parse_archive_key(key)
    return pages.withColumns(fields).select(key, *fields, "html")


def _expand_directories(entries: DataFrame, uri: str, max_depth: float) -> DataFrame:
    """Expand each directory in ``path, is_folder`` by ``max_depth`` levels; files pass through."""

    def list_entries(batches: Batches) -> Batches:
        arrow_fs, base_path = fs.FileSystem.from_uri(uri)

        def walk(path: str, is_dir: bool, depth: float) -> Iterator[dict]:
            if depth == 0 or not is_dir:
                yield {"path": path, "is_folder": is_dir}
                return
            for entry in arrow_fs.get_file_info(
                fs.FileSelector(posixpath.join(base_path, path))
            ):
                yield from walk(
                    posixpath.join(path, entry.base_name), not entry.is_file, depth - 1
                )

        listing = (
            entry
            for batch in batches
            for path, is_dir in zip(*batch.to_pydict().values())
            for entry in walk(path, is_dir, max_depth)
        )
        while chunk := list(islice(listing, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    return entries.mapInArrow(list_entries, entries.schema)


def _key_to_path(key: Column) -> Column:
    def is_unsafe(segment: Column) -> Column:
        is_too_long = F.octet_length(segment) > _MAX_NAME_BYTES
        return is_too_long | segment.isin("", ".", "..") | segment.contains("\0")

    hex_segments = F.regexp_extract_all(
        F.hex(key), F.lit(f".{{1,{_MAX_NAME_BYTES}}}"), 0
    )
    encoded_path = F.concat(F.lit(_ENCODED_FOLDER), F.array_join(hex_segments, "/"))
    return F.when(F.exists(F.split(key, "/"), is_unsafe), encoded_path).otherwise(key)


def _path_to_key(path: Column) -> Column:
    hex_key = replace(F.substr(path, F.lit(len(_ENCODED_FOLDER) + 1)), "/", "")
    return F.when(
        path.startswith(_ENCODED_FOLDER), F.unhex(hex_key).cast("string")
    ).otherwise(path)
