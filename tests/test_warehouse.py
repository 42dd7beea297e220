"""Test overwriting, appending to and recovering warehouse tables."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

from scrollgauge.queries.inputs import read_input
from scrollgauge.queries.storage import table_detail
from scrollgauge.sources import catalog
from scrollgauge.sources.folders import SchemaChangeError, read_folder, replace_folder
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import materialize, materialized, get_checkpoint_folder
from scrollgauge.sources.warehouse import Warehouse
from tests.support import assert_same_rows, to_local_path

TABLE_NAME = "gold_things"


def create_key_value_df(spark, *rows):
    return create_df(spark, rows, "key int, value string, part int")


def simulate_empty_catalog(warehouse):
    """Drop the warehouse's catalog entries and reopen it to simulate a new session."""
    for table_name in warehouse.table_names():
        catalog.drop_table(warehouse.spark, warehouse.qualified(table_name))
    return Warehouse.open(warehouse.spark, warehouse.root)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_replace_can_read_from_target_table(spark, tmp_path, fmt):
    warehouse = Warehouse.open(spark, str(tmp_path / "it's a root"), fmt=fmt)
    warehouse.replace(TABLE_NAME, spark.range(3))
    warehouse.replace(
        TABLE_NAME, warehouse.read(TABLE_NAME).withColumn("id", col("id") * 2)
    )
    warehouse.replace(
        TABLE_NAME,
        warehouse.read(TABLE_NAME).withColumn("one", lit(1)),
        overwrite_schema=True,
    )
    stored_df = spark.sql(f"SELECT * FROM {warehouse.qualified(TABLE_NAME)}")
    assert_same_rows(stored_df, [(0, 1), (2, 1), (4, 1)])
    assert warehouse.detail(TABLE_NAME)["format"] == fmt


def test_replace_rejects_schema_changes_by_default(spark, warehouse):
    df = create_key_value_df(spark, (1, "a", 1))
    warehouse.replace(TABLE_NAME, df)
    changed_type_df = df.withColumn("key", df.value)
    extra_column_df = df.withColumn("new", df.key)
    for changed_df in (df.drop("value"), changed_type_df, extra_column_df):
        with pytest.raises(SchemaChangeError):
            warehouse.replace(TABLE_NAME, changed_df)
    assert_same_rows(warehouse.read(TABLE_NAME), df)
    assert_same_rows(
        warehouse.replace(TABLE_NAME, df.select("part", "value", "key")), df
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace(TABLE_NAME, spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace(
            TABLE_NAME, spark.range(9).filter(assert_true(col("id") < 8).isNull())
        )
    assert_same_rows(simulate_empty_catalog(warehouse).read(TABLE_NAME), spark.range(2))
    assert_same_rows(warehouse.replace(TABLE_NAME, spark.range(5)), spark.range(5))


def test_replace_and_drop_do_not_delete_files(spark, warehouse):
    original_df = warehouse.replace(TABLE_NAME, spark.range(2))
    warehouse.replace(TABLE_NAME, spark.range(5))
    assert len(warehouse.superseded_folders(TABLE_NAME)) == 1
    paths_before = set(to_local_path(warehouse.root).rglob("*"))
    warehouse.drop(TABLE_NAME)
    assert paths_before <= set(to_local_path(warehouse.root).rglob("*"))
    assert original_df.count() == 2
    assert not simulate_empty_catalog(warehouse).exists(TABLE_NAME)


def test_append_preserves_existing_rows_and_enforces_schema(spark, warehouse):
    warehouse.append(TABLE_NAME, create_key_value_df(spark, (1, "a", 1)))
    warehouse.append(
        TABLE_NAME,
        create_key_value_df(spark, (2, "b", 3)).select("part", "key", "value"),
    )
    with pytest.raises(SchemaChangeError):
        warehouse.append(TABLE_NAME, spark.range(1))
    assert_same_rows(
        simulate_empty_catalog(warehouse).read(TABLE_NAME), [(1, "a", 1), (2, "b", 3)]
    )


def test_tables_and_folders_not_owned_by_warehouse_are_not_modified(
    spark, warehouse, tmp_path
):
    spark.range(3).write.saveAsTable(warehouse.qualified(TABLE_NAME))
    for operation in (
        lambda: warehouse.drop(TABLE_NAME),
        lambda: warehouse.replace(TABLE_NAME, spark.range(1)),
    ):
        with pytest.raises(ValueError, match="not this warehouse's"):
            operation()
    assert spark.table(warehouse.qualified(TABLE_NAME)).count() == 3

    parquet_dir = str(tmp_path / "plain")
    spark.range(3).write.parquet(parquet_dir)
    with pytest.raises(FileExistsError):
        replace_folder(spark.range(1), parquet_dir)
    assert read_folder(spark, parquet_dir).count() == 3


@pytest.mark.parametrize(
    ("name", "tag"), [("things", "a"), ("gold_../x", "a"), (TABLE_NAME, "a/*")]
)
def test_replace_rejects_invalid_table_names_and_tags(spark, warehouse, name, tag):
    with pytest.raises(ValueError):
        warehouse.replace(name, spark.range(1), tag=tag)


def test_table_detail_matches_stored_files(spark, data_dir):
    usage_df = read_input(spark, data_dir)
    bronze_detail, silver_detail = table_detail(spark, data_dir).collect()
    assert (bronze_detail.table_name, silver_detail.table_name) == (
        "bronze_usage",
        "silver_usage",
    )
    for detail in (bronze_detail, silver_detail):
        file_sizes = [
            path.stat().st_size
            for path in to_local_path(detail.location).glob("*.parquet")
        ]
        assert detail[1:4] == (usage_df.count(), len(usage_df.columns), "parquet")
        assert (detail.num_files, detail.size_bytes) == (
            len(file_sizes),
            sum(file_sizes),
        )


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    checkpoint_dir = to_local_path(spark.conf.get("spark.checkpoint.dir"))
    assert (
        checkpoint_dir
        in to_local_path(materialize(spark.range(1)).inputFiles()[0]).parents
    )
    with materialized(spark.range(3), spark) as df:
        temp_dir = to_local_path(df.inputFiles()[0]).parent
        assert df.count() == 3
    assert (
        temp_dir.parent == checkpoint_dir
        and checkpoint_dir.exists()
        and not temp_dir.exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
