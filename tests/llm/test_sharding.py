"""Tests for shard assignment: balance, stability and the physical query plan."""

from collections import Counter

import pytest
import xxhash

from scrollgauge.llm import queries
from scrollgauge.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.made_up import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan


@pytest.mark.parametrize(
    ("shards", "slots"), [(1, 2), (7, 7), (10, 101), (64, DEFAULT_SLOTS)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_lookup_table(range(shards), slots))
    assert (
        set(slot_counts) == set(range(shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


@pytest.mark.parametrize("changed", [range(65), [*range(20), *range(21, 64)]])
def test_adding_or_removing_shard_reassigns_few_slots(changed):
    reassigned = sum(
        old != new
        for old, new in zip(build_lookup_table(range(64)), build_lookup_table(changed))
    )
    assert reassigned / DEFAULT_SLOTS < 2 / 64


def test_lookup_table_is_independent_of_shard_order():
    assert build_lookup_table([5, 1, 3, 1], 101) == build_lookup_table([1, 3, 5], 101)


@pytest.mark.parametrize(("shards", "slots"), [(0, 7), (8, 7), (2, 49), (2, 2**31 - 1)])
def test_rejects_invalid_shard_or_slot_count(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_assigns_shards_by_key_with_edge_case_rows_and_conflicting_columns(spark):
    def compute_slot(doc_id):
        digest = xxhash.xxh64_digest(str(doc_id), seed=42)
        return (42 if doc_id is None else int.from_bytes(digest, signed=True)) % 101

    docs = with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    shard_by_slot = build_lookup_table(range(5), 101)
    expected = [
        (row[0], compute_slot(row[0]), shard_by_slot[compute_slot(row[0])])
        for row in make_edge_case_rows()
    ]
    assert_same_rows(
        assign_shards(docs, range(5), 101).select("doc_id", "slot", "shard"), expected
    )


def test_writes_assigned_rows_to_one_file_per_shard(spark, tmp_path):
    sharded = assign_shards(make_documents(spark, make_edge_case_rows()), range(3))
    write_shards(sharded, str(tmp_path / "shards"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), sharded)
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 3


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), range(3)).collect() == []


def test_query_uses_broadcast_join_without_python_udfs_or_shuffle(spark, supplied_dir):
    sharded = queries.document_shards(spark, supplied_dir)
    plan = get_physical_plan(sharded)
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "RDD", "hashpartitioning")
    )
    sizes = [row["count"] for row in sharded.groupBy("shard").count().collect()]
    assert len(sizes) == 64 and max(sizes) < 2.5 * sum(sizes) / 64
