"""Engagement and risk by country and region. Countries match exactly; null is its own group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lit,
    row_number,
    try_divide,
)

from scrollgauge.functions.codes import is_high
from scrollgauge.functions.numbers import percentage
from scrollgauge.operators.joins import join_null_safe, look_up
from scrollgauge.operators.ordering import with_position
from scrollgauge.reports.headcounts import count_summaries, count_users, overall_metric
from scrollgauge.schema import SCORE, TIER

ADULT_AGE = 18

# Maps each mean in a country report to the summary column it averages.
COUNTRY_MEANS = {
    "avg_daily_minutes": "avg_daily_minutes",
    "avg_sessions_per_day": "avg_sessions_per_day",
    "avg_engagement_score": SCORE,
}


def _with_percentage(counts: DataFrame, high_count_column: str) -> DataFrame:
    return counts.select(
        "country",
        "total_users",
        *COUNTRY_MEANS,
        col(high_count_column).alias("high_risk_users"),
        percentage(high_count_column, "total_users").alias("high_risk_percentage"),
    )


def country_sort_order() -> list[Column]:
    """Return the sort order for country reports."""
    return [desc_nulls_last("high_risk_percentage"), asc_nulls_last("country")]


def country_engagement(enriched: DataFrame) -> DataFrame:
    """Return distinct users, mean usage, and High *rows* as a percentage of users, per country.

    Accounts with multiple summaries have multiple rows, so the percentage can exceed 100;
    :func:`country_risk_ranking` counts each user once.
    """
    counts = count_users(enriched, ["country"], means=COUNTRY_MEANS)
    return _with_percentage(counts, "high_summaries")


def country_risk_ranking(tiered: DataFrame) -> DataFrame:
    """Rank countries by their percentage of high-risk users, highest first."""
    counts = count_users(tiered, ["country"], means=COUNTRY_MEANS)
    ranked = with_position(
        _with_percentage(counts, "high_risk_users"), country_sort_order()
    )
    return ranked.withColumn("position", col("position").cast("int")).orderBy(
        "position"
    )


def country_concentration(df: DataFrame, label: str = TIER) -> DataFrame:
    """Return each country's high-risk rate, share of High summaries, and ratio to the overall rate."""
    return count_summaries(df, ["country"], label).withColumns(
        {
            "share_of_high": try_divide(
                "high_summaries", overall_metric(df, "high_summaries", label)
            ),
            "rate_ratio": try_divide(
                "high_rate", overall_metric(df, "high_rate", label)
            ),
        }
    )


def region_risk(df: DataFrame, regions: DataFrame, label: str = TIER) -> DataFrame:
    """Return each region's high-risk rate and its ratio to the overall rate.

    ``regions`` maps each ``country`` to one ``region_name``. Every region is included, even without
    summaries; summaries from unmapped countries are grouped under a null region.
    """
    region_lookup = df.groupBy("country").count().join(regions, "country", "left")
    counts = count_users(
        look_up(df, region_lookup, ["country"], weight="count"), ["region_name"], label
    )
    all_regions = regions.select("region_name").distinct()
    count_columns = ("summaries", "high_summaries", "total_users")
    return (
        counts.unionByName(all_regions, allowMissingColumns=True)
        .groupBy("region_name")
        .agg(
            *(coalesce(F.max(column), lit(0)).alias(column) for column in count_columns)
        )
        .withColumn("high_rate", try_divide("high_summaries", "summaries"))
        .withColumn(
            "rate_ratio",
            try_divide("high_rate", overall_metric(df, "high_rate", label)),
        )
    )


def minor_watchlist(tiered: DataFrame, per_country: int = 20) -> DataFrame:
    """Return each country's most engaged high-risk minors and its total high-risk minor count.

    Spark applies the rank limit in each task before the shuffle, so a skewed country does not
    become a bottleneck.
    """
    candidates = (
        tiered.filter(is_high() & col("user_id").isNotNull() & (col("age") < ADULT_AGE))
        .groupBy("country", "user_id")
        .agg(F.max(SCORE).alias(SCORE))
    )
    rank_window = Window.partitionBy("country").orderBy(
        desc_nulls_last(SCORE), "user_id"
    )
    top_candidates = candidates.select(
        "country", row_number().over(rank_window).alias("position"), "user_id", SCORE
    ).filter(col("position") <= per_country)
    candidate_counts = candidates.groupBy("country").agg(
        count("*").alias("country_candidates")
    )
    return join_null_safe(top_candidates, candidate_counts, ["country"])
