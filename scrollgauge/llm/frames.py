"""Shared DataFrame utilities: Arrow batch UDFs, row keys, sampling and materialization."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scrollgauge.llm.batches import lengths_of, iter_row_ranges
from scrollgauge.sources.scratch import materialized

# Bytes of text passed to a batch function per call. Its memory usage is a multiple of this.
BATCH_BYTES = 1 << 20

# Per-row overhead used when sizing batches, so that batches of very short texts are bounded too.
ROW_BYTES = 256

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Store = Callable[[DataFrame], DataFrame]


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def valid_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key that distinguishes documents even with duplicate or null ids.

    Keys sort by id, nulls last. Every field is nullable to match the schema of a materialized key.
    Otherwise, joining the two would cast one side and trigger an extra shuffle.
    """
    doc_id = col(id_column)
    text = col(text_column)
    return struct(
        when(doc_id.isNull(), True).alias("unnamed"),
        doc_id.alias("id"),
        when(text.isNotNull(), xxhash64(text)).alias("digest"),
    )


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, in the JVM and in every Python worker. The
    setting is not restored, because results are evaluated lazily after the operator returns.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, 4 * BATCH_BYTES)


def _unpack_struct(df: DataFrame, struct_column: str) -> DataFrame:
    fields = df.schema[struct_column].dataType.names
    return df.withColumns({name: col(struct_column)[name] for name in fields}).drop(
        struct_column
    )


def with_arrow_columns(
    df: DataFrame,
    batch_fn: Callable[..., Sequence],
    inputs: Sequence[Column],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to Arrow arrays of the ``inputs``.

    Only the input columns, which must be strings or lists, are transferred out of the JVM.
    """
    _limit_arrow_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for start, stop in iter_row_ranges(
                sum(map(lengths_of, columns)) + ROW_BYTES, batch_bytes
            ):
                results = batch_fn(*(column[start:stop] for column in columns))
                yield pa.record_batch(
                    list(results), schema=arrow_schema
                ).to_struct_array()
        # Workers are reused across tasks and would otherwise retain memory freed by Arrow.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for each filter on its result.
    batch_udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    input_struct = struct(*(column.alias(f"_{n}") for n, column in enumerate(inputs)))
    struct_column = temp_column_name()
    return _unpack_struct(
        df.withColumn(struct_column, batch_udf(input_struct)), struct_column
    )


def left_join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` on its unique ``key`` column and add its other columns to ``df``."""
    join_key = temp_column_name()
    struct_column = temp_column_name()
    values = struct(*(name for name in results.columns if name != "key"))
    results = results.select(col("key").alias(join_key), values.alias(struct_column))
    # Project the join key first so that its source columns can be pruned before the shuffle.
    return _unpack_struct(
        df.withColumn(join_key, key).join(results, join_key, "left").drop(join_key),
        struct_column,
    )


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of the ``max_rows`` distinct rows with the smallest hashes.

    Rows are prefiltered by hash, so only about twice that many reach the final sort.
    """
    row_hash = xxhash64(*df.columns, lit(max_rows))
    distinct_count = df.agg(approx_count_distinct(row_hash)).first()[0]
    candidates = df.where(
        (row_hash / 2.0**64 + 0.5) * distinct_count <= 2 * max_rows + 100
    ).distinct()
    return candidates.orderBy(row_hash).limit(max_rows)


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes a DataFrame to shared storage until the context exits.

    Later steps read the materialized rows, so losing an executor only reruns the current step.
    Shuffle cleanup is enabled so that each step's shuffle files are deleted as soon as it finishes.
    """
    _limit_arrow_batch_size(spark)
    with ExitStack() as stack:
        stack.callback(spark.conf.set, SHUFFLE_CLEANUP, spark.conf.get(SHUFFLE_CLEANUP))
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        yield lambda df: stack.enter_context(materialized(df, spark))
