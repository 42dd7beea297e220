"""Tests for append-based tables: writes, compaction, failure recovery and access across sessions."""

import random

import pytest

from scrollgauge.sources import files, folding
from scrollgauge.sources.folders import SchemaChangeError
from scrollgauge.sources.folding import Folding
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.warehouse import Warehouse
from tests.support import assert_same_rows, count_parquet_rows

TABLE_NAME = "gold_things"


def create_key_value_df(spark, *rows):
    return create_df(spark, rows, "key int, value int")


def open_table(warehouse, merge_strategy=Folding.latest(["key"], ["value"])):
    return warehouse.folding(
        TABLE_NAME, create_key_value_df(warehouse.spark).schema, merge_strategy
    )


def open_sum_table(warehouse):
    return open_table(warehouse, Folding.sums(["key"], ["key", "value"], ["value"]))


def simulate_new_session(warehouse):
    """Reopen the warehouse in another namespace so state must be recovered from storage."""
    return Warehouse.open(
        warehouse.spark, warehouse.root, f"{warehouse.namespace}_again"
    )


@pytest.fixture(autouse=True)
def fold_early(monkeypatch):
    monkeypatch.setattr(folding, "FOLD_PARTS", 3)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_upserts_keep_latest_value_per_key_across_compactions(spark, tmp_path, fmt):
    warehouse = Warehouse.open(spark, str(tmp_path / "it's a root"), fmt=fmt)
    rng, expected = random.Random(0), {}
    for batch_id, batch_size in enumerate([0, 4, 2, 0, 3, 1, 2, 5]):
        updates = dict.fromkeys(rng.sample([None, *range(6)], batch_size), batch_id)
        open_table(warehouse).append(
            create_key_value_df(spark, *updates.items()), str(batch_id)
        )
        expected |= updates
        assert_same_rows(
            spark.sql(f"SELECT * FROM {warehouse.qualified(TABLE_NAME)}"),
            expected.items(),
        )
    assert warehouse.detail(TABLE_NAME)["row_count"] == len(expected)


def test_large_part_is_compacted_only_after_appends_reach_its_size(spark, warehouse):
    table = open_table(warehouse)
    table.append(create_key_value_df(spark, *((key, 0) for key in range(1000))), "load")
    [large_part_path] = table.locations()
    for batch_id in range(12):
        table.append(create_key_value_df(spark, (batch_id, 1)), str(batch_id))
        assert table.locations()[0] == large_part_path and len(table.locations()) <= 5
    assert count_parquet_rows(warehouse.root) <= 1000 + 4 * 12

    table.append(
        create_key_value_df(spark, *((key, 2) for key in range(1000))), "reload"
    )
    assert len(
        table.locations()
    ) == 1 and large_part_path in warehouse.superseded_folders(TABLE_NAME)
    assert count_parquet_rows(*table.locations()) == 1000


def test_reader_sees_each_row_exactly_once_during_compaction(
    spark, warehouse, monkeypatch
):
    table = open_sum_table(warehouse)
    original_sql = spark.sql
    observed_totals = []

    def run_sql_and_record_total(*args, **kwargs):
        result = original_sql(*args, **kwargs)
        observed_totals.append(
            sum(row.value for row in spark.table(table.view).collect())
        )
        return result

    monkeypatch.setattr(spark, "sql", run_sql_and_record_total)
    for key in range(3):
        table.append(create_key_value_df(spark, (key, 1)), str(key))
    assert len(table.locations()) == 1
    assert observed_totals == sorted(observed_totals) and observed_totals[-1] == 3


def test_append_does_not_list_directories(spark, warehouse, monkeypatch):
    table = open_sum_table(warehouse)
    monkeypatch.delattr(files, "list_descending")
    assert [
        table.append(create_key_value_df(spark, (1, 1)), tag) for tag in "abca"
    ] == [True] * 3 + [False]


def test_append_is_idempotent_per_tag_across_sessions(spark, warehouse):
    for tag in ("first", "second"):
        open_sum_table(warehouse).append(create_key_value_df(spark, (None, 1)), tag)
    reopened_warehouse = simulate_new_session(warehouse)
    for tag in ("first", "second", "third", "fourth"):
        open_sum_table(reopened_warehouse).append(
            create_key_value_df(spark, (None, 1)), tag
        )
    assert_same_rows(reopened_warehouse.read(TABLE_NAME), [(None, 4)])
    assert_same_rows(
        Warehouse.open(spark, warehouse.root).read(TABLE_NAME), [(None, 4)]
    )


@pytest.mark.parametrize("step", ["files.publish_text", "catalog.point_view"])
def test_interrupted_append_is_applied_exactly_once_on_retry(
    spark, warehouse, monkeypatch, step
):
    table = open_sum_table(warehouse)
    table.append(create_key_value_df(spark, (1, 1)), "first")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(f"scrollgauge.sources.{step}")
        table.append(create_key_value_df(spark, (1, 10)), "second")
    assert_same_rows(warehouse.read(TABLE_NAME), [(1, 1)])
    open_sum_table(warehouse).append(create_key_value_df(spark, (1, 10)), "second")
    assert_same_rows(warehouse.read(TABLE_NAME), [(1, 11)])


def test_rejects_conflicting_or_incompatible_writes(spark, warehouse):
    table = open_table(warehouse)
    concurrent_writer = open_table(warehouse)
    table.append(create_key_value_df(spark, (1, 1)), "first")
    with pytest.raises(FileExistsError):
        concurrent_writer.append(create_key_value_df(spark, (2, 2)), "second")
    with pytest.raises(SchemaChangeError):
        table.append(spark.range(1), "second")
    with pytest.raises(ValueError, match="another kind of job"):
        warehouse.append(TABLE_NAME, create_key_value_df(spark))
    with pytest.raises(ValueError, match="another kind of job"):
        warehouse.stream_target(TABLE_NAME, create_key_value_df(spark).schema)
    with pytest.raises(ValueError, match="another kind of job"):
        warehouse.replace(TABLE_NAME, create_key_value_df(spark))
    assert_same_rows(warehouse.read(TABLE_NAME), [(1, 1)])


def test_does_not_overwrite_regular_table_with_same_name(spark, warehouse):
    open_table(warehouse)
    warehouse.drop(TABLE_NAME)
    warehouse.replace(TABLE_NAME, create_key_value_df(spark, (1, 1)))
    with pytest.raises(ValueError, match="another kind of job"):
        open_table(warehouse)
    assert_same_rows(warehouse.read(TABLE_NAME), [(1, 1)])
