"""Export tables derived from the log for downstream consumers. Each is replaced atomically."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.dates import parse_day
from jobquarry.operators.history import activity_sketches
from jobquarry.operators.joins import plan_skew_salts, lookup
from jobquarry.operators.postings import project_postings
from jobquarry.schemas import (
    EXPORTED_POSTING_SCHEMA,
    POSTING_KEY,
    SIGHTING_SCHEMA,
    SIGHTING_FIELDS,
)
from jobquarry.settings import DEFAULTS, Settings
from jobquarry.sources.commits import CommitLog
from jobquarry.sources.scratch import materialize
from jobquarry.sources.tables import partitioned_writer, write_and_reload

COMPACT_LOG_SCHEMA = (
    f"{SIGHTING_SCHEMA}, n_copies bigint, first_delivered_at timestamp_ntz, day date"
)

# Dimension tables of the normalised postings: (table name, surrogate key, natural key columns).
DIMENSIONS = (
    ("companies", "company_id", ("company",)),
    ("titles", "title_id", ("title",)),
    ("places", "place_id", ("city", "state")),
)
_DIMENSION_ID_COLUMNS = tuple(id_column for _, id_column, _ in DIMENSIONS)
_FACT_SCHEMA = "company_id bigint, title_id bigint, place_id bigint, date date, link string, text string"


class IntegrityError(RuntimeError):
    """A new table failed its integrity checks and was not published."""


def export_postings(sightings: DataFrame, path: str) -> DataFrame:
    """Publish the eight-column postings table and return it."""
    commits = CommitLog(sightings.sparkSession, path)
    with commits.commit("export") as commit_dir:
        project_postings(sightings).write.parquet(f"{commit_dir}/postings")
    return commits.read("postings", EXPORTED_POSTING_SCHEMA)


def export_activity(
    sightings: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish and return sketches of the postings seen per day and region."""
    with CommitLog(sightings.sparkSession, path).commit("activity") as commit_dir:
        return write_and_reload(
            activity_sketches(sightings, settings), f"{commit_dir}/sketches"
        )


def compact_log(sightings: DataFrame, path: str) -> DataFrame:
    """Publish deduplicated records and their counts as Parquet, partitioned by crawl day."""
    spark = sightings.sparkSession
    deduplicated = (
        sightings.groupBy(*SIGHTING_FIELDS)
        .agg(
            F.count("*").alias("n_copies"),
            F.min("delivered_at").alias("first_delivered_at"),
        )
        .withColumn("day", parse_day(F.col("date")))
    )
    with CommitLog(spark, path).commit("compaction") as commit_dir:
        partitioned_writer(deduplicated, "day").parquet(f"{commit_dir}/sightings")
        compacted = spark.read.schema(COMPACT_LOG_SCHEMA).parquet(
            f"{commit_dir}/sightings"
        )
        n_actual = compacted.agg(F.sum("n_copies")).first()[0] or 0
        n_expected = sightings.count()
        if n_actual != n_expected:
            raise IntegrityError(
                f"the compacted log accounts for {n_actual} of {n_expected} records"
            )
    return compacted.select(*SIGHTING_FIELDS, "day", "n_copies", "first_delivered_at")


def split_posting_tables(postings: DataFrame, path: str, seed: int = 0) -> None:
    """Publish the postings in third normal form: companies, titles, places and postings.

    Surrogate keys are hashes of the natural keys, so they are deterministic and need no join,
    which avoids skew from large employers. A hash collision fails the integrity check and
    nothing is published; rerun with a different ``seed`` to generate new keys.
    """

    def build_surrogate_key(columns: tuple[str, ...]) -> Column:
        return F.when(F.isnotnull(columns[0]), F.xxhash64(F.lit(seed), *columns))

    surrogate_keys = {
        id_column: build_surrogate_key(columns) for _, id_column, columns in DIMENSIONS
    }
    keyed = materialize(postings.withColumns(surrogate_keys), "postings")
    with CommitLog(postings.sparkSession, path).commit("split") as commit_dir:
        facts = write_and_reload(
            keyed.select(*_DIMENSION_ID_COLUMNS, "date", "link", "text"),
            f"{commit_dir}/postings",
        )
        for name, id_column, columns in DIMENSIONS:
            dimension = keyed.select(id_column, *columns).dropna().distinct()
            _check_referential_integrity(
                facts, write_and_reload(dimension, f"{commit_dir}/{name}"), id_column
            )


def read_posting_tables(spark: SparkSession, path: str) -> DataFrame:
    """Join the tables written by :func:`split_posting_tables` back into one row per posting."""
    commit_dir = CommitLog(spark, path).current()
    facts = spark.read.schema(_FACT_SCHEMA).parquet(f"{commit_dir}/postings")
    joined = facts
    for name, id_column, columns in DIMENSIONS:
        schema = ", ".join(
            [f"{id_column} bigint", *(f"{column} string" for column in columns)]
        )
        dimension = spark.read.schema(schema).parquet(f"{commit_dir}/{name}")
        joined = lookup(
            joined, dimension, [id_column], hot=plan_skew_salts(facts, [id_column])
        )
    return joined.select(*POSTING_KEY, "date", "link", "text", *_DIMENSION_ID_COLUMNS)


def _check_referential_integrity(
    facts: DataFrame, dimension: DataFrame, id_column: str
) -> None:
    """Check that every id in either table has exactly one row in the dimension."""
    foreign_keys = facts.select(id_column, F.lit(0).alias("n_rows")).dropna()
    rows_per_id = (
        foreign_keys.union(dimension.select(id_column, F.lit(1)))
        .groupBy(id_column)
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    violation = rows_per_id.filter(F.col("n_rows") != 1).first()
    if violation is not None:
        raise IntegrityError(
            f"{id_column} {violation[id_column]} has {violation.n_rows} rows instead of one"
        )
