"""Catalog helpers for managing external tables, views and their storage locations."""

import json

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from scrollgauge.sources import files

# Table property that records the folder a view reads from.
_FOLDER_PROPERTY = "scrollgauge.folder"


def _quote_literal(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {_quote_literal(location)}"
    )


def _describe(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def get_location(spark: SparkSession, name: str) -> str:
    """Return the storage location of a table, or of a view created by this module."""
    metadata = _describe(spark, name)
    location = metadata.get("location") or metadata.get("table_properties", {}).get(
        _FOLDER_PROPERTY
    )
    if not location:
        raise ValueError(f"{name} is a view and has no files of its own")
    return files.qualify_path(spark, location)


def create_table(
    spark: SparkSession, table: str, schema: StructType, fmt: str, location: str
) -> None:
    """Register an external table at ``location``. Dropping the table does not delete its files."""
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE {table} ({columns_ddl}) USING {fmt} LOCATION {_quote_literal(location)}"
    )


def set_table_location(spark: SparkSession, table: str, location: str) -> None:
    """Atomically point a table at a new location, whose files must have the same schema."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}")
    spark.catalog.refreshTable(table)


def point_view(spark: SparkSession, view: str, location: str, query: str) -> None:
    """Create a view over the files under ``location``, or atomically replace its query."""
    if spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        spark.sql(
            f"CREATE VIEW {view} TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_quote_literal(location)}) AS {query}"
        )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table or view from the catalog if it exists."""
    if spark.catalog.tableExists(name):
        spark.sql(
            f"DROP {'VIEW' if _describe(spark, name)['type'] == 'VIEW' else 'TABLE'} {name}"
        )
