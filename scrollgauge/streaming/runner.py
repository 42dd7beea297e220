"""Shared streaming helpers: the source, checkpointing, and the file and foreachBatch sinks.

A stream's checkpoint is stored in its target table's folder. Restarting a job on the same
warehouse therefore resumes from the checkpoint, and dropping the table resets the stream.

Every ``start_`` function takes ``every``: a trigger interval such as '10 minutes' to keep running,
or None to process all available data and then stop.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scrollgauge.schema import ARRIVAL_SCHEMA
from scrollgauge.sources.warehouse import Warehouse


def stream_arrivals(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the arrival log as a stream from the Parquet files that land in ``path``."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _create_stream_writer(
    df: DataFrame, warehouse: Warehouse, table: str, every: str | None
) -> DataStreamWriter:
    checkpoint_path = f"{warehouse.folder(table).current().path}/_checkpoint"
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def start_append_stream(
    df: DataFrame, warehouse: Warehouse, table: str, every: str | None
) -> StreamingQuery:
    """Append a stream to a table using Spark's file sink, which commits each batch exactly once."""
    target = warehouse.stream_target(table, df.schema)
    return (
        _create_stream_writer(df, warehouse, table, every)
        .format(warehouse.fmt)
        .toTable(target)
    )


def start_foreach_batch_stream(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    process_batch: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its batch ID, which tags its writes.

    A batch replayed after a restart has the same ID, so writes it already committed are skipped.
    """
    writer = _create_stream_writer(df, warehouse, table, every).outputMode("update")
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, str(batch_id))
    ).start()


def drop_orphaned_tables(
    warehouse: Warehouse, table: str, *auxiliary_tables: str
) -> None:
    """Drop a stream's auxiliary tables if ``table`` is missing, as the stream will start over."""
    if not warehouse.exists(table):
        for auxiliary_table in auxiliary_tables:
            warehouse.drop(auxiliary_table)
