"""A heavily duplicated row produces correct results without causing task skew."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobquarry.llm import incidence, packing
from jobquarry.llm.decontamination import find_contamination
from jobquarry.llm.jaccard import jaccard_join
from jobquarry.llm.tables import (
    left_join_results,
    select_keyed_texts,
    anti_join_results,
)
from jobquarry.llm.url_filter import label_pages
from jobquarry.operators import joins
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, random_prose, table

REPEATED_TEXT = random_prose(random.Random(1))


def max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def docs(spark, monkeypatch) -> DataFrame:
    """Return skewed documents where 90% of rows have a null doc_id and identical text."""
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    doc_id = F.when(F.col("id") % 10 == 0, F.col("id"))
    text = F.coalesce(F.hex(doc_id), F.lit(REPEATED_TEXT))
    return spark.range(1000, numPartitions=32).select(
        doc_id.alias("doc_id"), text.alias("text")
    )


def test_result_join_spreads_hot_key_across_partitions(docs, like_a_cluster):
    results = select_keyed_texts(docs).filter("doc_id IS NULL")
    assert (
        max_partition_fraction(
            left_join_results(docs, results).filter("result IS NOT NULL")
        )
        < 0.4
    )
    assert_same_rows(
        anti_join_results(docs, results), docs.filter("doc_id IS NOT NULL")
    )


def test_detects_contamination_in_every_duplicate(spark, docs):
    benchmark = table(
        spark,
        [(7, " ".join(REPEATED_TEXT.split()[:12]))],
        "item_id bigint, text string",
    )
    hit_counts = find_contamination(docs, benchmark).groupBy("n_hit").count()
    assert_same_rows(hit_counts, [(0, 100), (12, 900)])


def test_jaccard_join_shingles_at_most_two_copies_per_row(spark, docs, monkeypatch):
    shingled_row_counts = []
    original_rows_by_block = incidence._rows_by_block

    def count_shingled_rows(texts, *args):
        shingled_row_counts.append(texts.count())
        return original_rows_by_block(texts, *args)

    monkeypatch.setattr(incidence, "ROW_BLOCK_BYTES", 10_000)
    monkeypatch.setattr(incidence, "_rows_by_block", count_shingled_rows)
    extra_rows = [
        (1, f"{REPEATED_TEXT} more"),
        *[(2, "all alone")] * 3,
        *[(3, None)] * 3,
    ]
    joined = jaccard_join(docs.union(documents(spark, extra_rows).select(docs.columns)))
    assert shingled_row_counts == [100 + 2 + 1 + 2 + 2]
    assert_same_rows(
        joined.groupBy("doc_id", "component_id", "n_links").count(),
        [(None, 1, 900, 900), (1, 1, 900, 1), (2, 2, 2, 3), (3, 3, 0, 3)]
        + [(doc_id, doc_id, 0, 1) for doc_id in range(0, 1000, 10)],
    )


def test_packing_numbers_duplicates_without_partition_skew(docs, monkeypatch):
    monkeypatch.setattr(packing, "LANE_PIECES", 7)
    columns = {
        "n_tokens": F.lit(5),
        "source": F.lit("web"),
        "cluster": F.xxhash64("text"),
    }
    pieces = packing._split_into_pieces(
        docs.filter("doc_id IS NULL").withColumns(columns), 10
    )
    assert_same_rows(pieces.select("copy"), [(copy,) for copy in range(1, 901)])
    assert max_partition_fraction(pieces) < 0.3


def test_duplicate_documents_and_labels_do_not_cause_join_explosion(spark):
    duplicates = spark.range(100_000).withColumn("doc_id", F.col("id") % 1)
    docs = duplicates.withColumn("text", F.lit("x" * 100))
    labels = duplicates.withColumns(
        {"quality": (F.col("id") % 3 == 0).cast("int"), "toxic": F.lit(0)}
    )
    pages = table(
        spark, [("http://a.example/", f"<p>{'x' * 100}")], "url string, html string"
    )
    assert_same_rows(label_pages(pages, docs, labels), [("http://a.example/", True)])
