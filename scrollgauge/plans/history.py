"""User tier history (SCD Type 2), preserved across rebuilds of the gold tables.

Each month with records produces a month-end snapshot that ranks all records up to that date. The
history has one row per run of consecutive snapshots in which a user's highest tier is unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    try_divide,
    unix_date,
)

from scrollgauge import tables
from scrollgauge.figures import log_metrics
from scrollgauge.functions.codes import ordinal_label, tier_of_label
from scrollgauge.operators.ordering import with_percent_rank
from scrollgauge.operators.tiers import DEFAULT_LIMITS, TierLimits
from scrollgauge.schema import RECORD_SCORE, SCORE, SUMMARY_KEYS, TIER
from scrollgauge.sources.folders import DEFAULT_TAG
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import materialize, scratch_scope
from scrollgauge.sources.warehouse import Warehouse

_SCHEMA = f"user_id bigint, valid_from date, valid_to date, {TIER} string, previous_level string"


def snapshot_days(silver: DataFrame) -> list[int]:
    """Return the last day of each month with records, as epoch days in ascending order."""
    days = silver.select(unix_date(last_day("activity_date"))).distinct()
    return sorted(day for (day,) in days.collect() if day is not None)


def snapshot_tiers(
    silver: DataFrame, days: Sequence[int], limits: TierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each user's highest tier as of each of ``days``, with the date as ``valid_from``.

    Records are read once and pre-aggregated by month before being exploded across snapshots.
    """
    month = greatest(unix_date(last_day("activity_date")), lit(min(days))).alias(
        "month"
    )
    records_in_range = silver.filter(
        col("activity_date") <= date_from_unix_date(lit(max(days)))
    )
    monthly_totals = records_in_range.groupBy(*SUMMARY_KEYS, month).agg(
        F.sum(RECORD_SCORE).alias("total"), count(RECORD_SCORE).alias("scored")
    )
    snapshot_day = explode(F.filter(lit(list(days)), lambda day: day >= col("month")))
    scores = materialize(
        monthly_totals.withColumn("day", snapshot_day)
        .groupBy(*SUMMARY_KEYS, "day")
        .agg(try_divide(F.sum("total"), F.sum("scored")).alias(SCORE))
        .select("user_id", "day", SCORE)
    )
    highest_tier = tier_of_label(F.max(ordinal_label(limits.tier(col("percentile")))))
    return (
        with_percent_rank(scores, SCORE, "percentile", by=["day"])
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", date_from_unix_date("day").alias("valid_from"))
        .agg(highest_tier.alias(TIER))
    )


def extend_history(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge newer :func:`snapshot_tiers` into the history. Closed rows pass through unchanged."""
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    is_closed = col("valid_to").isNotNull()
    intervals = (
        history.filter(~is_closed)
        .unionByName(snapshots, allowMissingColumns=True)
        .withColumn(
            "previous_level", coalesce(lag(TIER).over(user_window), "previous_level")
        )
        .filter(~col(TIER).eqNullSafe(col("previous_level")))
        .withColumn("valid_to", lead("valid_from").over(user_window))
    )
    return history.filter(is_closed).unionByName(intervals)


def update_tier_history(
    warehouse: Warehouse,
    silver: DataFrame,
    days: Sequence[int] | None = None,
    limits: TierLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Add snapshots for ``days`` (default: every month end) after the last stored snapshot.

    Stored snapshots are never recomputed, so add a month only after all its records have arrived.
    The table version is tagged with the day of its latest snapshot, which acts as the watermark.
    """
    warehouse.create_if_absent(
        tables.TIER_HISTORY, create_df(warehouse.spark, [], _SCHEMA)
    )
    history = warehouse.read(tables.TIER_HISTORY)
    watermark = warehouse.folder(tables.TIER_HISTORY).current().tag
    days = snapshot_days(silver) if days is None else days
    days = [day for day in days if watermark == DEFAULT_TAG or day > int(watermark)]
    log_metrics("tier history", new_snapshots=len(days))
    if not days:
        return history
    with scratch_scope(warehouse.spark):
        extended = extend_history(history, snapshot_tiers(silver, days, limits))
        return warehouse.replace(tables.TIER_HISTORY, extended, tag=str(max(days)))
