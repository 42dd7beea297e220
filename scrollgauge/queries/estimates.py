"""Lower-cost approximate queries for when exact results aren't needed."""

from pyspark.sql import DataFrame, SparkSession

from scrollgauge.operators.cleaning import clean_columns
from scrollgauge.operators.tiers import estimate_tiers
from scrollgauge.queries.inputs import ARRIVALS, read_input, load_summaries
from scrollgauge.reports import estimates
from scrollgauge.schema import SCORE, SUMMARY_KEYS


def approx_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each summary a risk tier using two approximate score thresholds."""
    return estimate_tiers(load_summaries(spark, data_dir).select(*SUMMARY_KEYS, SCORE))


def approx_country_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per country for the main period, the arrivals, and both."""
    return estimates.approx_country_users(
        {
            "history": read_input(spark, data_dir),
            "arrivals": read_input(spark, data_dir, ARRIVALS),
        }
    )


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and upper usage quantiles per country to expose skew that means hide."""
    silver = clean_columns(
        read_input(spark, data_dir), ["country", *estimates.QUANTILE_MEASURES]
    )
    return estimates.approx_usage_quantiles(silver)
