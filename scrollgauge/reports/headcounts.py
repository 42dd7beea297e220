"""Summary and user count aggregations shared across reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, try_divide, when

from scrollgauge.functions.codes import is_high
from scrollgauge.functions.numbers import sum_or_zero
from scrollgauge.operators.summaries import partial_mean_aggs, final_mean_aggs
from scrollgauge.schema import TIER


def count_summaries(
    df: DataFrame, group_by: Sequence[Column | str], label: str = TIER
) -> DataFrame:
    """Return ``summaries``, ``high_summaries`` and their ratio ``high_rate`` per group."""
    counts = df.groupBy(*group_by).agg(
        count("*").alias("summaries"), count_if(is_high(label)).alias("high_summaries")
    )
    return counts.withColumn("high_rate", try_divide("high_summaries", "summaries"))


def count_users(
    df: DataFrame,
    group_by: Sequence[str] = (),
    label: str = TIER,
    means: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Count total and high-risk summaries and users per group, with optional means over summaries.

    A user is a non-null id, and is high risk in a group if any of their summaries in it is High.
    Rows are pre-aggregated per user, which spreads skewed groups across the cluster and gives both
    exact distinct counts from a single user-level shuffle.
    """
    means = means or {}
    per_user = df.groupBy(*group_by, "user_id").agg(
        count("*").alias("rows"),
        count_if(is_high(label)).alias("high"),
        *partial_mean_aggs(means),
    )
    return per_user.groupBy(*group_by).agg(
        sum_or_zero("rows").alias("summaries"),
        sum_or_zero("high").alias("high_summaries"),
        count("user_id").alias("total_users"),
        count(when(col("high") > 0, col("user_id"))).alias("high_risk_users"),
        *final_mean_aggs(means),
    )


def overall_metric(df: DataFrame, metric: str, label: str = TIER) -> Column:
    """Return one :func:`count_summaries` metric over all rows, as a scalar subquery."""
    return count_summaries(df, [], label).select(metric).scalar()
