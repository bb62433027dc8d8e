"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the corpus tables, and processes
the full output of the previous stage. All stages but the last preserve their input columns,
regardless of column names. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.functions.arrays import optimization_barrier
from jobquarry.llm.decontamination import find_contamination
from jobquarry.llm.jaccard import jaccard_join
from jobquarry.llm.line_dedup import (
    drop_lines,
    group_repeats_by_document,
    repeated_lines,
)
from jobquarry.llm.quality import score_quality
from jobquarry.llm.queries import pack_documents
from jobquarry.llm.tables import (
    DOC_KEY,
    left_join_results,
    read_corpus,
    anti_join_results,
)
from jobquarry.sources.scratch import keeps_only_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text.

    Duplicate rows are kept or dropped together. Nulls in other columns do not affect the result.
    """
    return anti_join_results(docs, score_quality(docs).filter(~F.col("kept")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left with no words.

    ``n_chars`` is recomputed when the text changes. Null and empty texts pass through unchanged.
    Duplicate rows count as one document and are all kept. Null ids sort first.
    """
    line_nos = F.col("result.line_nos")
    text = F.col("text")
    updated_doc = F.col("doc").withField("text", text)
    if "n_chars" in docs.columns:
        n_chars = F.length(text).cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    return (
        left_join_results(docs, group_repeats_by_document(repeated_lines(docs)))
        .withColumn(
            "text", optimization_barrier(drop_lines(F.col("doc.text"), line_nos))
        )
        .filter(line_nos.isNull() | text.rlike(r"\S"))
        .select(
            F.when(line_nos.isNull(), F.col("doc")).otherwise(updated_doc).alias("doc")
        )
        .select("doc.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id (nulls last) in each cluster of near-duplicates.

    Rows are deduplicated by id and text. Texts with no words belong to no cluster and are kept.
    """
    clusters = jaccard_join(docs, count_links=False)
    canonical_docs = left_join_results(
        docs, clusters.filter("NOT is_first").select(DOC_KEY)
    ).filter("result IS NULL")
    # Deduplicating rows costs another shuffle of all texts, so skip it if there are no duplicates.
    duplicate_keys = (
        clusters.filter("is_first").groupBy(DOC_KEY).count().filter("count > 1")
    )
    return (
        canonical_docs
        if duplicate_keys.isEmpty()
        else canonical_docs.dropDuplicates(["key"])
    ).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and ids may be null.
    """
    contamination = find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    return anti_join_results(docs, contamination.filter("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence.

    A null or empty text yields one row with no bin. A null source is treated as a separate source,
    and duplicate rows go to different bins.
    """
    return pack_documents(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet and reading it back."""
    return _apply(read_corpus(spark, sf_dir, "documents"), len(STAGES), sf_dir)


@keeps_only_result
def _apply(documents: DataFrame, n_stages: int, sf_dir: str) -> DataFrame:
    """Run the first ``n_stages`` stages, deleting each output once the next is written."""
    docs = _apply(documents, n_stages - 1, sf_dir) if n_stages > 1 else documents
    _, stage = STAGES[n_stages - 1]
    return stage(documents.sparkSession, docs, sf_dir)
