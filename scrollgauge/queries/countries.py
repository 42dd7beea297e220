"""Risk by country and region."""

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.operators.tiers import rank_within_countries
from scrollgauge.queries.inputs import REGIONS, read_input, load_tiered_users
from scrollgauge.reports import countries
from scrollgauge.schema import SUMMARY_KEYS


def country_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by share of high-risk users, counting distinct users per country."""
    columns = ["user_id", "country", *countries.COUNTRY_MEANS.values()]
    return countries.country_risk_ranking(load_tiered_users(spark, data_dir, columns))


def country_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each country's concentration of high-risk summaries relative to the population."""
    return countries.country_concentration(
        load_tiered_users(spark, data_dir, ["country"])
    )


def region_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's high-risk rate and its ratio to the overall rate."""
    tiered = load_tiered_users(spark, data_dir, ["user_id", "country"])
    return countries.region_risk(tiered, read_input(spark, data_dir, REGIONS))


def country_relative_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary's within-country tier alongside its global tier."""
    return rank_within_countries(load_tiered_users(spark, data_dir, SUMMARY_KEYS))


def minor_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's 20 most engaged high-risk minors, to prioritize for protection."""
    return countries.minor_watchlist(
        load_tiered_users(spark, data_dir, ["user_id", "country", "age"])
    )
