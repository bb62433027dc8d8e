"""Operators with their production parameters, each exposed as a ``(spark, data_dir)`` function.

Where a result, or its rule-based part, is expressible in SQL, a DuckDB query is in this directory.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobquarry.llm.decontamination import find_contamination
from jobquarry.llm.html_text import render_pages
from jobquarry.llm.jaccard import jaccard_join
from jobquarry.llm.line_dedup import dedup_lines
from jobquarry.llm.packing import pack_sequences
from jobquarry.llm.pii import find_pii, train_tagger
from jobquarry.llm.pii_patterns import PATTERNS
from jobquarry.llm.quality import score_quality
from jobquarry.llm.sharding import assign_shards, shard_for_key
from jobquarry.llm.tables import read_corpus, text_or_empty
from jobquarry.llm.token_counts import count_tokens
from jobquarry.llm.url_filter import ALLOW, BLOCK, filter_urls, label_pages
from jobquarry.llm.vocabulary import load_pieces
from jobquarry.operators.joins import lookup
from jobquarry.sources.scratch import materialize
from jobquarry.sources.tables import spread

SEQUENCE_TOKENS = 2048
SOURCES_PER_SEQUENCE = 2

N_SHARDS = 40
RECORD_HEADER_BYTES = 16

URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def load_sql(name: str) -> str:
    """Load the DuckDB query ``<name>.sql``, which reads views named after the corpus tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents")


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return the unigram token count and log probability of each document."""
    docs = spread(_read_documents(spark, data_dir), "doc_id")
    return count_tokens(docs, load_pieces(vocabulary))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarise the matching items."""
    contamination_df = find_contamination(
        _read_documents(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and its number of direct matches."""
    return jaccard_join(_read_documents(spark, data_dir)).drop("text_hash", "is_first")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line exactly or differ from it by one word."""
    return dedup_lines(_read_documents(spark, data_dir))


def personal_data(
    spark: SparkSession, data_dir: str, labelled_df: DataFrame
) -> DataFrame:
    """Return PII counts and spans for each document, using a tagger trained on ``labelled_df``."""

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_pattern_spans(kind: str) -> Column:
        return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")

    pii_df = find_pii(
        spread(_read_documents(spark, data_dir), "doc_id"), train_tagger(labelled_df)
    )
    return pii_df.withColumn(
        "base", F.filter("spans", lambda span: span["by_pattern"])
    ).select(
        "doc_id",
        *(count_pattern_spans(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def _find_near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``text_hash, group`` for near-duplicate texts other than each group's representative.

    Text hashes replace document ids, which may be null or duplicated and so cannot identify a group.
    """
    texts_df = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    duplicates_df = jaccard_join(texts_df, count_links=False).filter("NOT is_first")
    return duplicates_df.select(
        "text_hash", F.col("component_id").alias("group")
    ).distinct()


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, groups: DataFrame | None = None
) -> DataFrame:
    """Pack documents into training sequences, each with at most two sources and no duplicate text.

    If ``groups`` (``text_hash, group``) is given, texts from the same group never share a sequence.
    It is not needed once near-duplicates have been removed.
    """
    clustered_df = docs.select(
        "doc_id", "text", "source", F.xxhash64("text").alias("cluster")
    )
    items_df = count_tokens(
        clustered_df, load_pieces(vocabulary), keep=["source", "cluster"]
    )
    if groups is not None:
        group_lookup_df = groups.select(F.col("text_hash").alias("cluster"), "group")
        joined_df = lookup(materialize(items_df, "items"), group_lookup_df, ["cluster"])
        items_df = joined_df.withColumn("cluster", F.coalesce("group", "cluster"))
    return pack_sequences(items_df, SEQUENCE_TOKENS, SOURCES_PER_SEQUENCE)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position, with near-duplicates packed in separate sequences."""
    docs = _read_documents(spark, data_dir)
    return pack_documents(
        spread(docs, "doc_id"), groups=_find_near_duplicate_groups(docs)
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shard manifest, including each document's assignment if one shard were added."""
    text_bytes = text_or_empty().cast("binary")
    manifest_df = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded_df = assign_shards(materialize(manifest_df, "manifest"), N_SHARDS)
    return sharded_df.withColumn("grown_shard", shard_for_key("doc_id", N_SHARDS + 1))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the quality filter and which rules voted it bad."""
    return score_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
        F.array_join("objections", ",").alias("objections"),
    )


def visible_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each HTML page."""
    return render_pages(spread(read_corpus(spark, data_dir, "pages"), "page_id"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to keep each page using the URL rules, falling back to host reputation."""
    pages, labels = (read_corpus(spark, data_dir, name) for name in ("pages", "labels"))
    return filter_urls(
        pages, label_pages(pages, _read_documents(spark, data_dir), labels), URL_RULES
    )
