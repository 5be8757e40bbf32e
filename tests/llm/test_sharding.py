"""Tests for jump consistent hashing against the published algorithm, and for shard and slot invariants."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_rows, to_records
from triagelake.llm import sharding


def reference_jump_hash(key: int, n_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_matches_reference(frame):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(300)),
    ]
    shard_counts = [1, 2, 8, 1000, 2**31 - 1]
    shard_cols = [sharding.jump_hash(col("key"), n) for n in shard_counts]
    actual_df = frame([(key,) for key in keys], "key bigint").select("key", *shard_cols)
    assert_rows(
        actual_df,
        [(key, *(reference_jump_hash(key, n) for n in shard_counts)) for key in keys],
    )


def test_adding_shard_moves_proportional_share_to_new_shard_only(spark):
    moved_rows = to_records(sharding.rows_to_move(spark.range(18000), 8, 9, key="id"))
    assert {new_shard for _, _, new_shard in moved_rows} == {8}
    assert len(moved_rows) == pytest.approx(2000, rel=0.1)


def test_slots_are_contiguous_and_each_key_maps_to_one_shard(corpus, either_join):
    hot_key_rows = [(7, f"text {i}") for i in range(300)]
    rows = [
        *((i, "same") for i in range(600)),
        *hot_key_rows,
        *EDGE_CASE_ROWS,
        (8000, "long " * 200_000),
    ]
    sharded_df = sharding.assign_shards(corpus(rows), 8)
    assert_rows(sharded_df.select("doc_id", "text"), rows)

    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for doc_id, shard, slot in to_records(sharded_df.select("doc_id", "shard", "slot")):
        slots_by_shard[shard].append(slot)
        shards_by_doc_id[doc_id].add(shard)
    assert set(slots_by_shard) == set(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_doc_id.values())


def test_slots_do_not_depend_on_partitioning(corpus):
    docs = corpus([(i, f"text {i % 5}") for i in range(200)])
    assert_rows(
        sharding.assign_shards(docs.repartition(7), 3),
        to_records(sharding.assign_shards(docs, 3)),
    )


def test_empty_table_and_invalid_shard_count(corpus):
    assert sharding.assign_shards(corpus([]), 8).isEmpty()
    with pytest.raises(ValueError):
        sharding.shard_for_key("doc_id", 0)
