"""Read CSV files with differing column layouts, resolving columns by header name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    transform,
    trim,
)
from pyspark.sql.types import StructType

from scrollgauge.functions.csv_text import is_blank, split_fields
from scrollgauge.operators.joins import look_up
from scrollgauge.sources.csv_files import read_fields, cast_fields

SOURCE_FILE = "source_file"


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files recursively into one schema, with ``source_file`` as the first column.

    Columns are matched to each file's header, ignoring case and surrounding spaces; for duplicate
    names, the first is used. Unknown columns are dropped and missing ones are null. Files are
    scanned twice regardless of the number of layouts: once for headers and once for records.
    """
    header_names = transform(
        split_fields(col("header")), lambda name: lower(trim(name))
    )
    target_names = lit([name.lower() for name in schema.names])
    indexes = transform(
        target_names, lambda name: (array_position("names", name) - 1).cast("int")
    )
    layouts_df = (
        _read_headers(spark, path)
        .withColumn("names", header_names)
        .select(SOURCE_FILE, "file_size", indexes.alias("indexes"))
    )

    records_df = read_fields(spark, path).withColumn(
        SOURCE_FILE, col("_metadata.file_path")
    )
    field_indexes = [col("indexes")[position] for position in range(len(schema))]
    joined_df = look_up(records_df, layouts_df, [SOURCE_FILE], weight="file_size")
    return joined_df.select(SOURCE_FILE, *cast_fields(schema, field_indexes))


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each file's first non-blank line. Tasks read blocks in order, so IDs follow line order."""
    return (
        spark.read.text(path, recursiveFileLookup=True)
        .filter((col("_metadata.file_block_start") == 0) & ~is_blank(col("value")))
        .select(
            col("_metadata.file_path").alias(SOURCE_FILE),
            col("_metadata.file_size").alias("file_size"),
            monotonically_increasing_id().alias("read_order"),
            "value",
        )
        .groupBy(SOURCE_FILE, "file_size")
        .agg(min_by("value", "read_order").alias("header"))
    )
