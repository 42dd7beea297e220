"""Queries for weekly trends and for changes between the main period and later arrivals."""

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.operators.reshape import union_all
from scrollgauge.operators.summaries import select_summary_inputs
from scrollgauge.plans.history import snapshot_days, update_tier_history
from scrollgauge.queries.inputs import (
    ARRIVALS,
    RECORDS,
    read_input,
    load_summaries,
    load_tiered_users,
)
from scrollgauge.reports import trends
from scrollgauge.sources.warehouse import Warehouse


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions between the two periods, including new and churned users."""
    periods = (
        load_tiered_users(spark, data_dir, ["user_id"], name)
        for name in (RECORDS, ARRIVALS)
    )
    return trends.tier_migration(*periods)


def weekly_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly high-risk rate per age band, re-ranking users each week."""
    return trends.weekly_risk_trend(
        select_summary_inputs(read_input(spark, data_dir), "activity_date")
    )


def reels_escalation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each regular user's reels time trend, flagging increases below the High tier."""
    silver = select_summary_inputs(read_input(spark, data_dir), "activity_date")
    return trends.reels_escalation(
        silver, load_tiered_users(spark, data_dir, ["user_id"])
    )


def risk_tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's monthly tier history, loading the last month incrementally."""
    periods = (read_input(spark, data_dir, name) for name in (RECORDS, ARRIVALS))
    silver = union_all(
        select_summary_inputs(records, "activity_date") for records in periods
    )
    warehouse = Warehouse.scratch(spark)
    snapshot_dates = snapshot_days(silver)
    update_tier_history(warehouse, silver, snapshot_dates[:-1])
    return update_tier_history(warehouse, silver, snapshot_dates)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model feature since the training period."""
    baseline, current = (
        load_summaries(spark, data_dir, name) for name in (RECORDS, ARRIVALS)
    )
    return trends.feature_drift(baseline, current)
