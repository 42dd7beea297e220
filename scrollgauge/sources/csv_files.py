"""Read CSV files by column position, using an explicit or inferred schema.

The first line of each file is its header, and blank lines are skipped. Empty, missing or
unparseable fields become null without affecting the rest of the row; extra fields are ignored.
Multiline fields are not supported, which lets Spark split large files across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_and,
    col,
    count,
    lit,
    max_by,
    posexplode,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from scrollgauge.functions.csv_text import (
    INFERRED_TYPES,
    get_field,
    infer_field_type,
    parse_field,
    split_fields,
)
from scrollgauge.sources.literals import create_df

# Spark's CSV reader drops each file's header and blank lines. A line never contains a line
# terminator, so using one as the separator and quote returns each remaining line as a single field.
_WHOLE_LINE_OPTIONS = {
    "sep": "\r",
    "quote": "\r",
    "header": "true",
    "recursiveFileLookup": "true",
}
_LINE_SCHEMA = "line string"


def cast_fields(
    schema: StructType, indexes: Sequence[Column] | None = None
) -> list[Column]:
    """Parse the ``fields`` array into the columns of ``schema``, by position or by ``indexes``."""
    return [
        parse_field(get_field("fields", index), column.dataType.simpleString()).alias(
            column.name
        )
        for index, column in zip(indexes or range(len(schema)), schema, strict=True)
    ]


def _split(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(split_fields(col("line")).alias("fields"))


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files recursively from ``path``, returning each record as a ``fields`` array."""
    return _split(spark.read.options(**_WHOLE_LINE_OPTIONS).csv(path, _LINE_SCHEMA))


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files recursively from ``path``, inferring ``schema`` in an extra pass if unset."""
    schema = infer_schema(spark, path) if schema is None else schema
    return read_fields(spark, path).select(cast_fields(schema))


def stream_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream CSV files as they arrive, parsing them the same way as :func:`read_csv`."""
    reader = spark.readStream.options(**_WHOLE_LINE_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _split(reader.csv(path, _LINE_SCHEMA)).select(cast_fields(schema))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the raw column names of the first file, in path order, at or under ``path``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    first_file = files_df.agg(F.min("path")).first()[0]
    reader = spark.read.options(**_WHOLE_LINE_OPTIONS)
    header = (
        _split(reader.csv(first_file, _LINE_SCHEMA, header=False)).first()
        if first_file
        else None
    )
    return header.fields if header else []


def infer_columns(
    spark: SparkSession, path: str, header_path: str | None = None
) -> DataFrame:
    """Scan all records and return each column's position, name, inferred type and non-null count.

    The type is the first of int, bigint, double, date and boolean that fits all the column's
    values, else string. Names come from the first file at ``header_path`` (default: ``path``).
    """
    column_names = read_header(spark, header_path or path)
    exploded_fields = posexplode(F.slice("fields", 1, len(column_names))).alias(
        "index", "text"
    )
    values_df = (
        read_fields(spark, path).select(exploded_fields).filter(col("text") != "")
    )
    type_counts_df = values_df.groupBy(
        "index", infer_field_type(col("text")).alias("kind")
    ).count()

    field_type = col("kind")
    all_numeric = bool_and(field_type.isin("int", "bigint", "double"))
    widest_type = max_by(
        field_type, array_position(lit(list(INFERRED_TYPES)), field_type)
    )
    inferred_df = type_counts_df.groupBy((col("index") + 1).alias("position")).agg(
        when(all_numeric | (count("*") == 1), widest_type).alias("data_type"),
        F.sum("count").alias("non_null_values"),
    )
    return (
        create_df(
            spark, enumerate(column_names, start=1), "position int, column_name string"
        )
        .join(inferred_df, "position", "left")
        .fillna({"data_type": "string", "non_null_values": 0})
    )


def infer_schema(
    spark: SparkSession, path: str, header_path: str | None = None
) -> StructType:
    """Build a schema from the output of :func:`infer_columns`.

    Empty names and case-insensitive duplicates of earlier names are suffixed with their position.
    """
    fields = {}
    for position, name, data_type, _ in sorted(
        infer_columns(spark, path, header_path).collect()
    ):
        while not name or name.lower() in fields:
            name = f"{name}_{position}"
        fields[name.lower()] = StructField(name, DataType.fromDDL(data_type))
    if not fields:
        raise ValueError(f"No CSV header found at {path}")
    return StructType(list(fields.values()))
