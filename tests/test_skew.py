"""Test that joins and row numbering stay correct and balanced across tasks under key skew."""

import re

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobquarry.operators import joins, ordering
from jobquarry.operators.postings import assign_job_ids
from tests.compare import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where half the rows have key 0 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 4 == 1, F.col("id") % 1000)
    return spark.range(8000, numPartitions=8).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_lookup_matches_null_safe_join(spark, skewed, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    lookup_df = spark.range(-1, 500).select(
        F.nullif("id", F.lit(-1)).alias("key"), F.hex("id").alias("name")
    )
    assert_same_rows(
        joins.lookup(skewed, lookup_df, ["key"], how),
        joins.join_null_safe(skewed, lookup_df, ["key"], how),
    )


def test_lookup_distributes_hot_key_across_partitions(spark, skewed, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert (
        get_max_partition_fraction(
            joins.join_null_safe(skewed, lookup_df, ["key"], "left")
        )
        >= 0.5
    )
    assert get_max_partition_fraction(joins.lookup(skewed, lookup_df, ["key"])) < 0.25


def test_lookup_distributes_duplicate_rows_across_partitions(spark):
    duplicates = spark.range(100_000, numPartitions=32).select(
        (F.col("id") % 1).alias("key")
    )
    lookup_df = spark.range(500).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    assert (
        get_max_partition_fraction(joins.lookup(duplicates, lookup_df, ["key"])) < 0.35
    )


def test_wide_rows_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    assert joins.materialize_and_check_size(spark.range(3))[1]
    assert not joins.materialize_and_check_size(
        spark.range(3).withColumn("text", F.repeat(F.lit("x"), 400))
    )[1]


@pytest.mark.parametrize(
    "n_rows, strategy", [(10, "BroadcastHashJoin"), (11, "SortMergeJoin")]
)
def test_table_is_broadcast_only_within_row_limit(
    spark, monkeypatch, capsys, n_rows, strategy
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    joined = spark.range(100).join(joins.broadcast_if_small(spark.range(n_rows)), "id")
    joined.explain()
    assert strategy in capsys.readouterr().out and joined.count() == n_rows


@pytest.mark.parametrize(
    "limit", [("MAX_INLINE_ROWS", 256), ("MAX_INLINE_ROWS", 3), ("MAX_INLINE_BYTES", 0)]
)
def test_cross_apply_returns_same_rows_inlined_or_in_blocks(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, *limit)
    factors = spark.range(10).toDF("factor")

    def multiply(parameter):
        return F.struct((F.col("id") * parameter["factor"]).alias("product"))

    expected = [(i, i * factor) for i in range(30) for factor in range(10)]
    assert_same_rows(joins.cross_apply(spark.range(30), factors, multiply), expected)
    result = joins.cross_apply(spark.range(2), factors.limit(0), multiply)
    assert rows(result) == [(0, None), (1, None)]


def test_numbering_matches_row_number_window(skewed):
    order = [F.xxhash64("id").desc()]
    expected = skewed.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy(*order))
    )
    assert_same_rows(ordering.number_rows(skewed, ["key"], order, "n"), expected)
    for n in (3, 1500):
        assert_same_rows(
            ordering.top_n_per_group(skewed, ["key"], order, n),
            expected.filter(F.col("n") <= n),
        )


def test_numbering_distributes_duplicate_rows_across_partitions(skewed, monkeypatch):
    checkpointed, checkpoint = [], ordering.checkpoint
    monkeypatch.setattr(
        ordering, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    numbered = (
        ordering.number_rows(skewed.select("key"), [], ["key"], "n")
        .orderBy("n")
        .collect()
    )
    assert [row.n for row in numbered] == list(range(1, 8001))
    assert [row.key for row in numbered] == [
        row.key for row in skewed.orderBy("key").collect()
    ]
    assert get_max_partition_fraction(checkpointed[0]) < 0.25


def test_assign_job_ids_distributes_duplicates_without_checkpointing_text(
    spark, monkeypatch
):
    checkpointed, checkpoint = [], ordering.checkpoint
    monkeypatch.setattr(
        ordering, "checkpoint", lambda df: checkpointed.append(df) or checkpoint(df)
    )
    fields = [
        F.lit("x").alias(name)
        for name in ("title", "company", "location", "link", "date")
    ]
    text = F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("text")
    numbered = assign_job_ids(
        spark.range(20_000, numPartitions=32).select(*fields, text)
    )
    id_ranges = numbered.groupBy("text").agg(
        *(f("job_id") for f in (F.min, F.max, F.count_distinct))
    )
    assert rows(id_ranges) == [
        ("common", 1, 19_800, 19_800),
        ("rare", 19_801, 20_000, 200),
    ]
    assert get_max_partition_fraction(numbered) < 0.35
    assert checkpointed and not any(
        "text" in df.schema.simpleString() for df in checkpointed
    )


@pytest.mark.parametrize("n_words", [1, joins.BLOOM_WORDS])
def test_bloom_semi_join_is_exact_and_filters_before_shuffle(
    spark, monkeypatch, capsys, n_words
):
    monkeypatch.setattr(joins, "BLOOM_WORDS", n_words)
    stored = spark.range(5000).selectExpr(
        "nullif(id % 7, 0) AS a", "string(id DIV 2) AS b", "id"
    )
    subset = stored.filter("id % 10 = 0")
    result = joins.bloom_semi_join(stored, subset.union(subset), ["a", "b"])
    result.explain()
    nodes = re.findall(
        r"SortMergeJoin|Exchange hash|BroadcastHashJoin", capsys.readouterr().out
    )
    assert nodes[:3] == ["SortMergeJoin", "Exchange hash", "BroadcastHashJoin"]
    assert_same_rows(result, subset)
