"""The sighting log: append-only JSON Lines, with six string fields per record.

A log may mix uncompressed and gzipped files. All readers support both.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.arrays import optimization_barrier
from jobquarry.functions.dates import (
    HOUR_PARTITION_COLUMNS,
    hour_partition_values,
    parse_day,
)
from jobquarry.schemas import SIGHTING_SCHEMA, SIGHTING_FIELDS
from jobquarry.sources.tables import partitioned_writer, compacting_writer

# Gzip files are not splittable, so cap the records per file at what a single task can read.
# Higher compression levels cost much more time for little space saved.
GZIP_WRITE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "THREE",
    "maxRecordsPerFile": 20_000,
}

_ENVELOPE_SCHEMA = f"records array<struct<{SIGHTING_SCHEMA}>>, error string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_NORMALIZED_NUMBER_PATTERN = r'^(?:0|-?[0-9]+\.[0-9E-]+|"?-?Infinity"?)\z'


def parse_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``status``, the six parsed fields and ``raw``, dropping blank lines.

    A line that is exactly one valid JSON object is ``ok``. Any other is ``corrupt``: all its fields
    are null, even those that could be parsed, and ``raw`` holds the original text.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the line
    is parsed in an array between two sentinel records, whose checksums must be parsed intact.
    """
    line = F.col("line")
    checksum = F.xxhash64(line).cast("string")
    sentinel = F.concat(F.lit('{"title":"'), checksum, F.lit('"}'))
    envelope = F.concat(
        F.lit('{"records":['), F.concat_ws(",", sentinel, line, sentinel), F.lit("]}")
    )
    parsed = lines.filter(line.rlike(r"[^ \t]")).withColumn(
        "_parsed",
        optimization_barrier(
            F.from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
        ),
    )
    header, record, trailer = (
        F.get("_parsed.records", position) for position in range(3)
    )
    checksums_match = header["title"].eqNullSafe(checksum) & trailer[
        "title"
    ].eqNullSafe(checksum)
    is_valid = F.isnull("_parsed.error") & record.isNotNull() & checksums_match
    fields = {
        name: _restore_number_literal(record[name], name, line)
        for name in SIGHTING_FIELDS
    }
    return parsed.withColumn("_ok", optimization_barrier(is_valid)).select(
        *(name for name in lines.columns if name != "line"),
        F.when(F.col("_ok"), "ok").otherwise("corrupt").alias("status"),
        *(F.when(F.col("_ok"), value).alias(name) for name, value in fields.items()),
        F.when(~F.col("_ok"), line).alias("raw"),
    )


def _restore_number_literal(value: Column, field_name: str, line: Column) -> Column:
    """Undo the parser's normalization of numeric literals, which turns ``1.50`` into ``1.5``."""
    number = F.btrim(value, F.lit('"')).try_cast("double")
    literals = F.regexp_extract_all(
        line, F.lit(rf'"{field_name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), 1
    )
    matches = F.filter(literals, lambda literal: literal.try_cast("double") == number)
    is_normalized = (F.octet_length(value) < 32) & value.rlike(
        _NORMALIZED_NUMBER_PATTERN
    )
    return F.coalesce(
        F.when(is_normalized, F.try_element_at(matches, F.lit(-1))), value
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the valid sightings from the output of :func:`parse_lines`."""
    return parsed.filter(F.col("status") == "ok").drop("status", "raw")


def filter_corrupt_lines(parsed: DataFrame) -> DataFrame:
    """Return the corrupt lines to quarantine from the output of :func:`parse_lines`."""
    return parsed.filter(F.col("status") == "corrupt").drop("status", *SIGHTING_FIELDS)


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all files under ``path`` as ``file, line``, regardless of partitioning."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def scan_sightings(spark: SparkSession, path: str) -> DataFrame:
    """Read the six sighting fields from every valid line under ``path``."""
    return filter_valid_lines(parse_lines(scan_lines(spark, path))).drop("file")


def get_writer_dir(path: str, writer: str) -> str:
    """Return the partition directory of a shared log that this writer type appends to."""
    return f"{path}/writer={writer}"


def scan_by_writer(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`scan_sightings`, plus ``writer``, which is '' outside :func:`get_writer_dir`."""
    writer = F.regexp_extract("file", r".*/writer=(\w+)/", 1)
    return filter_valid_lines(
        parse_lines(scan_lines(spark, path).select(writer.alias("writer"), "line"))
    )


def write_sightings(sightings: DataFrame, path: str, compress: bool = False) -> None:
    """Append the six sighting fields as UTF-8 JSON Lines, partitioned by crawl ``day``.

    Records without a valid date go to the null partition. The dates are scanned twice, so
    ``sightings`` should be materialized or cheap to recompute. ``compress`` gzips the files.
    """
    records = sightings.select(*SIGHTING_FIELDS, parse_day(F.col("date")).alias("day"))
    writer = compacting_writer(records, "day").options(
        **(GZIP_WRITE_OPTIONS if compress else {})
    )
    writer.json(path, mode="append", ignoreNullFields=False)


def scan_daily_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a log written by :func:`write_sightings`, including ``day`` for partition pruning."""
    return spark.read.schema(f"{SIGHTING_SCHEMA}, day date").json(path, mode="FAILFAST")


def write_hourly_lines(lines: DataFrame, path: str) -> None:
    """Append each ``line`` unchanged to the hourly partition for its ``delivered_at``."""
    records = lines.withColumns(hour_partition_values(F.col("delivered_at"))).select(
        "line", *HOUR_PARTITION_COLUMNS
    )
    partitioned_writer(records, *HOUR_PARTITION_COLUMNS).mode("append").text(
        path, lineSep="\n"
    )
