"""Tests for jump consistent hashing against the published algorithm and its guarantees."""

import zlib
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from matchlake.llm import queries
from matchlake.llm.rows import number_rows_per_key
from matchlake.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.corpus import row_multiset, documents, edge_case_rows
from tests.support.checks import table


def reference_shard(key, num_shards):
    shard = next_shard = 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    slots = row_multiset(sharded_df, "shard", "slot")
    shard_sizes = Counter(shard for shard, _ in slots.elements())
    assert slots == Counter(
        (shard, slot) for shard, size in shard_sizes.items() for slot in range(size)
    )


@given(st.lists(st.integers(0, 2**64 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, num_shards):
    expected = [reference_shard(key, num_shards) for key in keys]
    assert jump_hash(np.array(keys, np.uint64), num_shards).tolist() == expected


def test_shards_are_balanced_and_keys_move_only_to_the_new_shard():
    keys = np.random.default_rng(0).integers(2**64, size=250_000, dtype=np.uint64)
    before = jump_hash(keys, 24)
    after = jump_hash(keys, 25)
    assert set(after[before != after]) == {24}
    assert np.allclose(np.bincount(after), 10_000, rtol=0.04)


def test_edge_case_rows_get_slots_and_round_trip_through_parquet(spark, tmp_path):
    rows = [*edge_case_rows(), *[(7, "copy")] * 200, *((i, str(i)) for i in range(300))]
    sharded_df = assign_shards(documents(spark, rows), 5)
    assert row_multiset(sharded_df, "doc_id", "text", "row") == Counter(
        (*row, "mine") for row in rows
    )
    assert_contiguous_slots(sharded_df)
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 5)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert row_multiset(written_df, "doc_id", "text", "shard") == row_multiset(
        sharded_df, "doc_id", "text", "shard"
    )


def test_identical_rows_are_numbered_across_multiple_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df = number_rows_per_key(
        spark.range(4000).selectExpr("1 AS same"), "same", []
    )
    assert row_multiset(numbered_df, "number") == Counter(
        (number,) for number in range(4000)
    )
    assert numbered_df.selectExpr("spark_partition_id()").distinct().count() == 4


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()


def test_document_shards_on_sample_data(spark, samples):
    sharded_df = queries.document_shards(spark, f"{samples}/sf0.01")
    rows = table(f"{samples}/sf0.01", "documents")[["doc_id", "text"]].values.tolist()
    expected = Counter(
        (i, len(text.encode()) + 8, zlib.crc32(text.encode())) for i, text in rows
    )
    assert row_multiset(sharded_df, "doc_id", "size", "text_crc32") == expected
    assert_contiguous_slots(sharded_df)
    assert sharded_df.filter(
        "grown_shard NOT IN (shard, 24) OR shard NOT BETWEEN 0 AND 23"
    ).isEmpty()
