"""Deterministic, key-based train/test splits, independent of partitioning, row order or retries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    md5,
    pmod,
    substring,
    when,
    xxhash64,
)

from scrollgauge.schema import SUMMARY_KEYS

TRAIN, TEST = "train", "test"
TRAIN_PERCENT = 80
SEED = 42


def _bucket_to_split(bucket: Column, train_percent: int) -> Column:
    return when(bucket < train_percent, TRAIN).otherwise(TEST)


def split_by_user(
    df: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SEED
) -> DataFrame:
    """Add ``bucket`` (0 to 99) and ``split`` columns so that no user is in both train and test.

    The bucket is the first eight hex digits of the MD5 of '<seed>:<user_id>', modulo 100, which
    any other engine can reproduce. Rows with a null user id go to bucket 0.
    """
    digest = md5(concat(lit(f"{seed}:"), col("user_id").cast("string")))
    hash_value = conv(substring(digest, 1, 8), 16, 10).cast("bigint")
    bucketed_df = df.withColumn(
        "bucket", coalesce(hash_value % 100, lit(0)).cast("int")
    )
    return bucketed_df.withColumn(
        "split", _bucket_to_split(col("bucket"), train_percent)
    )


def split_at_random(
    df: DataFrame,
    train_percent: int = TRAIN_PERCENT,
    seed: int = SEED,
    keys: Sequence[str] = SUMMARY_KEYS,
) -> DataFrame:
    """Add a ``split`` column, assigning each row independently by a seeded hash of its keys."""
    bucket = pmod(xxhash64(lit(seed), *keys), lit(100))
    return df.withColumn("split", _bucket_to_split(bucket, train_percent))
