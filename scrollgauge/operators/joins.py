"""Equi-joins that handle null join keys and data skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from scrollgauge.session import get_shuffle_partitions
from scrollgauge.sources.scratch import materialize


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join in which null keys match. Key columns appear once."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def left_join_bypassing_null_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join on ``keys``. Rows whose first key is null can't match, so they skip the shuffle."""
    has_key = col(keys[0]).isNotNull()
    joined_df = left.filter(has_key).join(right, list(keys), "left")
    return joined_df.unionByName(left.filter(~has_key), allowMissingColumns=True)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    weight: str,
    how: str = "inner",
) -> DataFrame:
    """Enrich ``df`` from a lookup table using a null-safe inner or left join, salting hot keys.

    ``lookup_df`` has one row per key, and its ``weight`` column gives the key's frequency in
    ``df``. Spark broadcasts it if its materialised size allows. Otherwise both sides are shuffled,
    and a key whose weight exceeds the per-task average is salted across as many tasks as needed.
    Only the hot keys are always broadcast, since there are necessarily fewer of them than tasks.
    """
    lookup_df = materialize(lookup_df)
    weight_per_task = (
        lookup_df.agg(F.sum(weight) / get_shuffle_partitions(df.sparkSession)).first()[
            0
        ]
        or 1
    )
    num_salts = greatest(ceil(col(weight) / weight_per_task), lit(1)).cast("int")
    lookup_df = lookup_df.withColumn("_salts", num_salts).drop(weight)

    hot_keys_df = broadcast(lookup_df.filter(col("_salts") > 1).select(*keys, "_salts"))
    # Salt by input partition ID: it spreads identical rows and is stable across retries.
    salt = pmod(spark_partition_id(), coalesce("_salts", lit(1)))
    salted_df = join_null_safe(df, hot_keys_df, keys, "left").withColumn("_salt", salt)
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted_lookup_df = lookup_df.withColumn("_salt", all_salts).drop("_salts")
    return join_null_safe(salted_df, salted_lookup_df, [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )
