"""Corpus table schemas and helpers for joining results back to documents."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.operators.joins import plan_skew_salts, lookup
from jobquarry.sources.scratch import keeps_only_result

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_FIELDS = "doc_id bigint, text_hash bigint"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which has at least the columns in ``TABLE_SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column, replacing null with '' and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def doc_key() -> list[Column]:
    """Return the expressions that compute the ``DOC_KEY`` columns from a document row."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text_hash, text``, replacing null text with the empty string."""
    return docs.select(*doc_key(), text_or_empty().alias("text"))


def left_join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join results to documents as structs ``key``, ``doc`` and ``result`` (null if unmatched).

    Each side's full row is nested in a struct, so column names cannot collide. Heavily duplicated
    rows share one join key, which is salted. A hot join key implies a hot ``doc_id``, so the texts
    are only scanned for skew if a scan of the ids finds some first.
    """
    keyed_docs_df = docs.select(
        F.struct(*doc_key()).alias("key"), F.struct("*").alias("doc")
    )
    keyed_results_df = results.dropDuplicates(DOC_KEY).select(
        F.struct(*DOC_KEY).alias("key"), F.struct("*").alias("result")
    )
    skew_salts = plan_skew_salts(docs, ["doc_id"]) and plan_skew_salts(
        keyed_docs_df, ["key"]
    )
    return lookup(keyed_docs_df, keyed_results_df, ["key"], hot=skew_salts)


def anti_join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with no match in ``results``, preserving all columns."""
    return (
        left_join_results(docs, results.select(DOC_KEY))
        .filter(F.isnull("result"))
        .select("doc.*")
    )


def runs_in_steps(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Limit the disk usage of an operator that materializes each of its steps.

    Materialized steps are never recomputed, so Spark is configured to delete their shuffle files
    immediately instead of at a later garbage collection. Intermediate outputs are deleted once
    the result is materialized.
    """
    operator_with_cleanup = keeps_only_result(operator)

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return operator_with_cleanup(df, *args, **kwargs)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    return wrapper
