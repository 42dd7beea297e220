"""Streaming ingestion of CSV files into the bronze layer."""

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from scrollgauge import tables
from scrollgauge.operators.cleaning import with_ingestion_timestamp
from scrollgauge.schema import USAGE_SCHEMA
from scrollgauge.sources.csv_files import stream_csv
from scrollgauge.sources.warehouse import Warehouse
from scrollgauge.streaming.runner import start_append_stream


def start_bronze_ingestion(
    warehouse: Warehouse,
    path: str,
    *,
    schema: StructType = USAGE_SCHEMA,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append each file that lands in ``path`` or its subfolders to bronze, exactly once.

    A file is loaded within one micro-batch, so all its rows have the same ``ingestion_ts``.
    """
    bronze_df = with_ingestion_timestamp(
        stream_csv(warehouse.spark, path, schema, files_per_batch)
    )
    return start_append_stream(bronze_df, warehouse, tables.BRONZE, every)
