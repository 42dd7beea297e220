"""Dashboard metrics using rank-based risk tiers."""

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.plans.gold import build_dashboard_cube
from scrollgauge.queries.inputs import load_summaries, load_tiered_users
from scrollgauge.reports import dashboard
from scrollgauge.schema import SUMMARY_KEYS
from scrollgauge.sources.warehouse import Warehouse


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total users, high-risk users and average daily minutes."""
    return dashboard.headline_kpis(
        load_tiered_users(spark, data_dir, ["user_id", "avg_daily_minutes"])
    )


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population distribution across risk tiers."""
    return dashboard.risk_distribution(load_tiered_users(spark, data_dir, ["user_id"]))


def high_risk_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average app, reels and feed time for high-risk users."""
    return dashboard.high_risk_watch_time(
        load_tiered_users(spark, data_dir, dashboard.WATCH_TIMES)
    )


def risk_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-risk rate by age band."""
    return dashboard.risk_by_age(load_tiered_users(spark, data_dir, ["age"]))


def top_engaged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 summaries by engagement as a deterministic preview of the user table."""
    return dashboard.top_engaged_users(load_summaries(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize headline KPIs for every filter combination to keep all visuals consistent."""
    tiered = load_tiered_users(spark, data_dir, [*SUMMARY_KEYS, "avg_daily_minutes"])
    return build_dashboard_cube(Warehouse.scratch(spark), tiered)
