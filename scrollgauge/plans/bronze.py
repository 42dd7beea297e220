"""Bronze layer: raw records with types and an ingestion timestamp, but no cleaning."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from scrollgauge import tables
from scrollgauge.figures import log_metrics, count_rows_by_class
from scrollgauge.operators.cleaning import with_ingestion_timestamp
from scrollgauge.schema import USAGE_SCHEMA
from scrollgauge.sources.csv_files import read_csv
from scrollgauge.sources.csv_layouts import read_csv_by_name
from scrollgauge.sources.csv_lines import LINE_COLUMNS, validate_lines, read_lines
from scrollgauge.sources.folders import DEFAULT_TAG
from scrollgauge.sources.scratch import materialized, scratch_scope
from scrollgauge.sources.warehouse import Warehouse


def write_bronze(
    warehouse: Warehouse, records: DataFrame, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Overwrite bronze with ``records``, log its storage details and return the stored rows.

    Bronze mirrors its source, so each load also overwrites the schema.
    """
    timestamped = with_ingestion_timestamp(records)
    stored = warehouse.replace(
        tables.BRONZE, timestamped, overwrite_schema=True, tag=tag
    )
    log_metrics(
        "bronze", schema=stored.schema.toDDL(), **warehouse.detail(tables.BRONZE)
    )
    return stored


def ingest_csv(
    warehouse: Warehouse,
    path: str,
    schema: StructType | None = USAGE_SCHEMA,
    tag: str = DEFAULT_TAG,
) -> DataFrame:
    """Load CSV files, matching fields to ``schema`` by position. Infer the schema if it is None."""
    return write_bronze(warehouse, read_csv(warehouse.spark, path, schema), tag)


def ingest_csv_by_name(
    warehouse: Warehouse,
    path: str,
    schema: StructType = USAGE_SCHEMA,
    tag: str = DEFAULT_TAG,
) -> DataFrame:
    """Load CSV files with different layouts by header name, keeping each record's source file."""
    with scratch_scope(warehouse.spark):
        return write_bronze(
            warehouse, read_csv_by_name(warehouse.spark, path, schema), tag
        )


def ingest_checked_csv(
    warehouse: Warehouse,
    path: str,
    schema: StructType = USAGE_SCHEMA,
    tag: str = DEFAULT_TAG,
) -> DataFrame:
    """Like :func:`ingest_csv`, but quarantine invalid lines instead of parsing permissively."""
    with scratch_scope(warehouse.spark):
        ingest_validated_lines(
            warehouse, read_lines(warehouse.spark, path), schema, tag
        )
    return warehouse.read(tables.BRONZE)


def ingest_validated_lines(
    warehouse: Warehouse,
    lines: DataFrame,
    schema: StructType = USAGE_SCHEMA,
    tag: str = DEFAULT_TAG,
) -> DataFrame:
    """Load valid lines into bronze, quarantine invalid ones and return the quarantine table.

    Each line is parsed and validated once, so it lands in exactly one of the two tables.
    """
    with materialized(validate_lines(lines, schema), warehouse.spark) as validated:
        is_valid = col("reason").isNull()
        invalid_lines = validated.filter(~is_valid).select(
            *LINE_COLUMNS, "reason", "bad_column"
        )
        quarantine = warehouse.replace(
            tables.LINE_QUARANTINE, invalid_lines, overwrite_schema=True, tag=tag
        )
        write_bronze(warehouse, validated.filter(is_valid).select(*schema.names), tag)
    log_metrics(
        "line quarantine", rows_per_reason=count_rows_by_class(quarantine, "reason")
    )
    return quarantine
