"""Descriptive analysis of high-risk user behaviour (no model fitting)."""

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.operators.features import FEATURE_SOURCES
from scrollgauge.operators.summaries import summarize_users, select_summary_inputs
from scrollgauge.operators.tiers import assign_tiers
from scrollgauge.queries.inputs import read_input, load_tiered_users
from scrollgauge.reports import behaviour, lifestyle
from scrollgauge.schema import SCORE


def heavy_reels_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in high-risk rate for users who watch over an hour of reels a day."""
    return behaviour.heavy_reels_lift(
        load_tiered_users(spark, data_dir, ["avg_reels_time"])
    )


def reels_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the one-hour reels rule as a high-risk classifier on each split."""
    tiered = load_tiered_users(spark, data_dir, ["user_id", "avg_reels_time"])
    return behaviour.reels_rule_accuracy(tiered)


def reels_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall per reels threshold to help choose an intervention cut-off."""
    return behaviour.reels_threshold_curve(
        load_tiered_users(spark, data_dir, ["avg_reels_time"])
    )


def behaviour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each model feature by risk tier."""
    return behaviour.behaviour_profile(
        load_tiered_users(spark, data_dir, FEATURE_SOURCES)
    )


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's association with high risk to compare content mix and screen time."""
    return behaviour.risk_drivers(load_tiered_users(spark, data_dir, FEATURE_SOURCES))


def lifestyle_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-risk rate for each lifestyle, account and demographic attribute value."""
    tiered = load_tiered_users(spark, data_dir, ["user_id"])
    return lifestyle.lifestyle_risk_profile(read_input(spark, data_dir), tiered)


def wellbeing_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sleep, exercise and body mass index across risk tiers."""
    silver = select_summary_inputs(
        read_input(spark, data_dir), *behaviour.WELLBEING_MEASURES
    )
    summaries = summarize_users(silver, *behaviour.wellbeing_means())
    tiered = assign_tiers(summaries.select(SCORE, *behaviour.WELLBEING_MEASURES))
    return behaviour.wellbeing_by_tier(tiered)
