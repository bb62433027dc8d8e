"""Jump hash sharding is balanced, minimizes data movement, and round-trips through Parquet."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobquarry.llm.sharding import (
    ShardStore,
    assign_shards,
    jump_hash,
    find_moved_rows,
    shard_for_key,
    write_shards,
)
from jobquarry.sources.files import Files
from tests.compare import assert_same_rows
from tests.faults import InjectedFailure, stop_at
from tests.llm.corpus import documents, edge_case_rows

KEYS = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 40_000)


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 2, 40, 100_000])
def test_vectorized_jump_hash_matches_reference(n_shards):
    keys = KEYS[:500]
    assert jump_hash(keys, n_shards).tolist() == [
        reference_jump_hash(int(key), n_shards) for key in keys
    ]


def test_shards_are_balanced_and_keys_move_only_to_new_shard():
    before = jump_hash(KEYS, 40)
    after = jump_hash(KEYS, 41)
    assert np.bincount(before) == pytest.approx([1000] * 40, rel=0.12)
    assert set(after[before != after]) == {40}
    assert (before != after).mean() == pytest.approx(1 / 41, rel=0.12)


def test_assigns_contiguous_slots_and_preserves_rows(spark):
    docs = documents(spark, [*((i, "text") for i in range(300)), *edge_case_rows()])
    sharded = assign_shards(docs, 7)
    expected = docs.drop("shard", "slot").select("*", shard_for_key("doc_id", 7))
    assert_same_rows(sharded.drop("slot"), expected)
    for (slots,) in (
        sharded.groupBy("shard").agg(F.collect_list("slot")).drop("shard").collect()
    ):
        assert sorted(slots) == list(range(len(slots)))
    target_shards = find_moved_rows(docs, 7, 9).select(shard_for_key("doc_id", 9))
    assert_same_rows(target_shards.distinct(), [(7,), (8,)])


def test_write_shards_round_trip(spark, tmp_path):
    docs = documents(spark, edge_case_rows())
    write_shards(docs, str(tmp_path / "shards"), 3)
    stored = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard"
    )
    assert_same_rows(stored, docs.select("doc_id", "text", shard_for_key("doc_id", 3)))


def test_resharding_writes_only_moved_rows(spark, tmp_path):
    docs = documents(spark, [*((i, "text") for i in range(300)), *edge_case_rows()])
    store = ShardStore.create(docs, str(tmp_path), 3)

    def build_expected(n_shards):
        return docs.drop("shard").withColumn("shard", shard_for_key("doc_id", n_shards))

    with stop_at(Files, "write_text"), pytest.raises(InjectedFailure):
        store.grow(9)
    assert_same_rows(store.read(), build_expected(3))

    store.grow(4)
    old_files = set(tmp_path.glob("*/rows/*/*.parquet"))
    store.grow(6)
    new_files = set(tmp_path.glob("*/rows/*/*.parquet")) - old_files
    assert {file.parent.name for file in new_files} == {"shard=4", "shard=5"}
    assert (
        spark.read.parquet(*map(str, new_files)).count()
        == find_moved_rows(docs, 4, 6).count()
    )
    assert_same_rows(ShardStore(spark, str(tmp_path)).read(), build_expected(6))
    assert_same_rows(store.read(3), build_expected(6).filter("shard = 3"))
    with pytest.raises(ValueError):
        store.grow(5)


def test_store_can_start_empty_and_add_is_idempotent(spark, tmp_path):
    empty_docs = documents(spark, []).select("doc_id", "text")
    store = ShardStore.create(empty_docs, str(tmp_path), 5)
    assert store.read().collect() == store.read(2).collect() == []
    int_id_docs = spark.range(20).selectExpr("int(id) AS doc_id", "'a' AS text")
    store.add("first", int_id_docs)
    store.add("first", int_id_docs)
    assert_same_rows(
        store.read(), spark.range(20).select("id", F.lit("a"), shard_for_key("id", 5))
    )
    with pytest.raises(FileExistsError):
        ShardStore.create(empty_docs, str(tmp_path), 5)


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 40).collect() == []
