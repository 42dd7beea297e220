"""Enrichment of summaries with tiers, using user id as the only join key.

The join is many-to-many: an account with k summaries has k tier rows, giving k * k output rows.
To avoid this fan-out, tiers are pre-aggregated into counts per account. Each summary matches at
most one row per tier, so aggregations over the enriched rows scale linearly with the summaries.

Only one join is needed. Summaries with a null user id bypass it, and skewed accounts, whose output
would exceed the average rows per task, are salted across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
)

from scrollgauge.operators.joins import left_join_bypassing_null_keys
from scrollgauge.operators.reshape import explode_rows
from scrollgauge.schema import TIER, TIERS
from scrollgauge.session import get_shuffle_partitions
from scrollgauge.sources.scratch import materialize

COPIES_COLUMN = "copies"


def weighted_enrichment(summaries: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Return :func:`attach_tiers` rows collapsed per summary and tier, counted in ``copies``."""
    tiers = (*TIERS, None)
    num_tasks = get_shuffle_partitions(summaries.sparkSession)
    tier_counts = array(*(count_if(col(TIER).eqNullSafe(tier)) for tier in tiers))
    users_df = materialize(
        segmentation.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(tier_counts.alias("counts"), F.pow(count("*"), 2).alias("rows"))
    )
    # There are always fewer hot keys than tasks, so they are safe to collect.
    hot_df = users_df.filter(
        col("rows") * num_tasks > users_df.agg(F.sum("rows")).scalar()
    )
    is_hot = col("user_id").isin(
        [user_id for (user_id,) in hot_df.select("user_id").collect()]
    )
    num_salts = when(is_hot, num_tasks).otherwise(1)

    tiers_df = users_df.select(
        "user_id",
        explode_rows(
            {TIER: tier, COPIES_COLUMN: col("counts")[i]}
            for i, tier in enumerate(tiers)
        ),
    ).filter(col(COPIES_COLUMN) > 0)
    tiers_df = tiers_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    summaries = summaries.drop(TIER)
    salted_df = summaries.withColumn(
        "_salt", pmod(F.hash(*summaries.columns), num_salts)
    )
    return (
        left_join_bypassing_null_keys(salted_df, tiers_df, ["user_id", "_salt"])
        .drop("_salt")
        .fillna({COPIES_COLUMN: 1})
    )


def attach_tiers(summaries: DataFrame, segmentation: DataFrame) -> DataFrame:
    """Left join tiers to summaries on user id, giving one row per matching segmentation row.

    A summary with a null or unmatched user id appears once with a null tier. Any existing tier
    column in ``summaries`` is dropped.
    """
    copy_index = explode(sequence(lit(1), COPIES_COLUMN))
    return (
        weighted_enrichment(summaries, segmentation)
        .withColumn(COPIES_COLUMN, copy_index)
        .drop(COPIES_COLUMN)
    )
