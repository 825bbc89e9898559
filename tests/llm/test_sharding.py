"""Tests for shard assignment with a Maglev consistent hashing lookup table."""

import hashlib
import re
from collections import Counter
from itertools import cycle

import pytest
import xxhash

from tests.comparing import assert_tables_equal
from tests.llm import corpus
from tidemark.llm import queries
from tidemark.llm.sharding import (
    assign_shards,
    assign_slots,
    make_shard_names,
    write_shards,
)


def test_slots_are_assigned_round_robin_in_preference_order():
    def get_preference_list(name: str) -> list[int]:
        digest = hashlib.sha256(name.encode()).hexdigest()
        offset = int(digest[:16], 16)
        stride = int(digest[16:32], 16) % 100 + 1
        return [(offset + step * stride) % 101 for step in range(101)]

    owners = [None] * 101
    for _, name in zip(range(101), cycle("abcde")):
        owners[
            next(slot for slot in get_preference_list(name) if owners[slot] is None)
        ] = name
    assert assign_slots(list("edcba"), 101) == owners


def test_slots_are_balanced_and_removing_a_shard_reassigns_few():
    shards = make_shard_names(50)
    before = assign_slots(shards)
    after = assign_slots(shards[1:])
    assert set(Counter(before).values()) == {1310, 1311}
    assert sum(
        old not in (new, shards[0]) for old, new in zip(before, after)
    ) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [(["a"], 100), (["a", "a"], 7), ([], 7), (["a"], 2**31 - 1)]
)
def test_rejects_invalid_shards_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        assign_slots(shards, slots)


def test_edge_case_rows_are_sharded_by_key_and_round_trip(frame, tmp_path):
    docs_df = corpus.with_conflicting_columns(
        frame(corpus.DOCUMENTS_SCHEMA, corpus.make_edge_case_documents())
    )
    docs_df = docs_df.selectExpr(
        "*", "1 as shard", "2 as shard_slot", "3 as SHARD_OWNER"
    )
    shards = ["007", "b c", "d/e"]
    sharded_df = assign_shards(docs_df, shards, slots=11)
    lookup_table = assign_slots(shards, 11)
    assert sharded_df.columns == docs_df.columns
    for row in sharded_df.collect():
        digest = xxhash.xxh64_digest(
            b"" if row.doc_id is None else b"%d" % row.doc_id, seed=42
        )
        assert (
            row.shard == lookup_table[int.from_bytes(digest, "big", signed=True) % 11]
        )
    written_df = write_shards(sharded_df, str(tmp_path / "all"))
    assert_tables_equal(written_df.drop("a.b"), sharded_df.drop("a.b"))
    assert written_df.count() == len(corpus.make_edge_case_documents())
    assert not write_shards(sharded_df.limit(0), str(tmp_path / "none")).collect()


def test_shard_assignment_avoids_python_udfs_and_shuffles(spark, given_data):
    docs_df = spark.read.parquet(f"{given_data}/documents.parquet")
    plan = corpus.get_physical_plan(assign_shards(docs_df, make_shard_names(8)))
    assert "BroadcastHashJoin" in plan
    assert not re.search("Python|Arrow|Pandas|RDD|hashpartitioning", plan)
    assert_tables_equal(
        queries.sharded_documents(spark, given_data).drop("shard"), docs_df
    )
