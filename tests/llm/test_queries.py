"""Corpus queries match their reference SQL and the ground-truth labels."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from jobquarry.llm import queries
from jobquarry.llm.tables import read_corpus
from tests.compare import assert_same_rows
from tests.llm.corpus import random_prose, run_sql, table

QUERIES_BY_SQL_NAME = {
    "benchmark_overlap": queries.benchmark_overlap,
    "near_duplicates": queries.near_duplicates,
    "base_quality_measures": queries.document_quality,
    "url_rule_matches": queries.url_verdicts,
}


@pytest.mark.parametrize("name", QUERIES_BY_SQL_NAME)
def test_query_matches_reference_sql(spark, medium_dir, name):
    columns, expected = run_sql(queries.load_sql(name), medium_dir)
    assert_same_rows(
        QUERIES_BY_SQL_NAME[name](spark, medium_dir).select(columns), expected
    )


def test_quality_predictions_match_held_out_labels(spark, medium_dir):
    scored = queries.document_quality(spark, medium_dir).filter(~F.col("base_failed"))
    labelled = scored.join(read_corpus(spark, medium_dir, "labels"), "doc_id")
    assert labelled.filter("kept = (quality = 1)").count() > 0.95 * labelled.count()


def test_shard_manifest_covers_every_document(spark, small_dir):
    docs = read_corpus(spark, small_dir, "documents").collect()
    expected = [
        (d.doc_id, len(d.text.encode()) + 16, zlib.crc32(d.text.encode())) for d in docs
    ]
    manifest = queries.document_shards(spark, small_dir).collect()
    assert_same_rows((row[:3] for row in manifest), expected)
    assert all(row.grown_shard in (row.shard, 40) for row in manifest)


def test_every_token_is_packed(spark, small_dir):
    packed = (
        queries.packed_sequences(spark, small_dir).groupBy("doc_id").sum("n_tokens")
    )
    assert_same_rows(packed, queries.token_counts(spark, small_dir).drop("log_prob"))


def test_near_duplicates_are_packed_separately_regardless_of_doc_id(spark, tmp_path):
    rng = random.Random(1)
    a, b, c = (random_prose(rng) for _ in range(3))
    texts = [(1, a), (2, a), (3, f"{a} end"), (None, b), (None, f"{b} end"), (1, c)]
    rows = [(doc_id, text, "web") for doc_id, text in texts]
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = queries.packed_sequences(spark, str(tmp_path))
    bins = [
        row[1]
        for row in packed.groupBy("cluster").agg(F.collect_list("bin_id")).collect()
    ]
    assert (
        sorted(map(len, bins))
        == sorted(len(set(bin_ids)) for bin_ids in bins)
        == [1, 2, 3]
    )
    assert len(set().union(*bins)) == 3
