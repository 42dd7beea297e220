"""Read CSV input as numbered lines for line-level validation.

A lines DataFrame has ``file_id``, ``line_no`` (1-based; line 1 is the header) and ``line_text``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    size,
    when,
)
from pyspark.sql.types import StringType, StructType

from scrollgauge.functions.csv_text import (
    get_field,
    has_unclosed_quote,
    is_blank,
    split_fields,
)
from scrollgauge.operators.joins import look_up
from scrollgauge.sources.csv_files import cast_fields
from scrollgauge.sources.scratch import materialize

LINE_COLUMNS = ("file_id", "line_no", "line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files recursively from ``path`` as numbered lines; ``file_id`` is the file path.

    Lines are numbered within each input block, then offset by the line counts of the file's
    preceding blocks. This avoids sorting a large file or reading it in a single task.
    """
    lines_df = materialize(
        spark.read.text(path, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("read_order"),
            col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy("file_id", "block").agg(
        count("*").alias("lines"), F.min("read_order").alias("first_read")
    )
    preceding_lines = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("block")
    ) - col("lines")
    offsets_df = blocks_df.withColumn("shift", preceding_lines + 1 - col("first_read"))
    return (
        look_up(lines_df, offsets_df, ["file_id", "block"], weight="lines")
        .withColumn("line_no", col("read_order") + col("shift"))
        .select(*LINE_COLUMNS)
    )


def validate_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return each non-header, non-blank line with its parsed values and any validation error.

    ``reason`` is the first match among broken_quoting, too_few_fields, too_many_fields and
    bad_value, or null for a valid line. For bad_value, ``bad_column`` names the leftmost column
    that failed to parse. Empty fields and implausible numbers are not treated as errors.
    """
    line = col("line_text")
    parsed_df = (
        lines_df.filter((col("line_no") != 1) & ~is_blank(line))
        .withColumn("fields", split_fields(line))
        .select(*LINE_COLUMNS, col("fields").alias("_fields"), *cast_fields(schema))
    )

    parse_failures = [
        when(
            get_field("_fields", index).isNotNull() & col(column.name).isNull(),
            column.name,
        )
        for index, column in enumerate(schema)
        if column.dataType != StringType()
    ]
    checked_df = parsed_df.withColumns(
        {
            "_width": size("_fields"),
            "_unfit": coalesce(*parse_failures, lit(None).cast("string")),
        }
    )
    reason = (
        when(has_unclosed_quote(line), "broken_quoting")
        .when(col("_width") < len(schema), "too_few_fields")
        .when(col("_width") > len(schema), "too_many_fields")
        .when(col("_unfit").isNotNull(), "bad_value")
    )
    bad_column = when(col("reason") == "bad_value", col("_unfit"))
    return checked_df.withColumn("reason", reason).select(
        *LINE_COLUMNS, "reason", bad_column.alias("bad_column"), *schema.names
    )
