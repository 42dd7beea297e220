"""Trend reports on changes in risk tiers, usage and feature distributions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_last,
    inline,
    lit,
    regr_slope,
    struct,
    unix_date,
    when,
)

from scrollgauge.functions.codes import age_band, is_high, ordinal_label, tier_of_label
from scrollgauge.functions.dates import week_start
from scrollgauge.functions.numbers import is_finite, sum_or_zero
from scrollgauge.operators.features import (
    BINARY,
    FEATURE_SOURCES,
    unpivot_finite_values,
)
from scrollgauge.operators.ordering import running_totals, percent_rank_from_totals
from scrollgauge.operators.reshape import union_with_source
from scrollgauge.operators.statistics import distribution_shift
from scrollgauge.operators.summaries import summarize_users
from scrollgauge.operators.tiers import DEFAULT_LIMITS, TierLimits
from scrollgauge.schema import REELS_MINUTES, SCORE, TIER
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import materialize

ABSENT = "Absent"

# Minimum active days for a trend; a regression on fewer days is mostly noise.
TREND_DAYS = 7

# Daily reels time counts as rising when its slope exceeds this many minutes per week.
RISING_MINUTES = 2.0


def tier_migration(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count users per tier transition between two periods, with their share of the starting tier.

    A user's tier is the highest across their summaries, or Absent if the period has none.
    """
    periods = {
        "before": before_df.select("user_id", TIER),
        "after": after_df.select("user_id", TIER),
    }

    def highest_tier(period: str) -> Column:
        label = F.max(when(col("period") == period, ordinal_label(col(TIER))))
        return coalesce(tier_of_label(label), lit(ABSENT)).alias(f"tier_{period}")

    transitions_df = (
        union_with_source(periods, "period")
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*map(highest_tier, periods))
        .groupBy("tier_before", "tier_after")
        .agg(count("*").alias("total_users"))
    )
    starting_tier_total = F.sum("total_users").over(Window.partitionBy("tier_before"))
    return transitions_df.withColumn("share", col("total_users") / starting_tier_total)


def weekly_risk_trend(
    silver_df: DataFrame, limits: TierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the High-tier rate per week and age band, along with the previous week's rate.

    Each week is ranked independently, and records with a null date are excluded. Ranking runs on
    counts aggregated by week, score and age band, which avoids sorting the weekly summaries.
    """
    activity_date = col("activity_date")
    dated_df = silver_df.filter(activity_date.isNotNull()).withColumn(
        "week_start", week_start(activity_date)
    )
    summaries_df = summarize_users(dated_df, per=["week_start"]).select(
        "week_start", SCORE, "age"
    )
    score_counts_df = (
        materialize(summaries_df)
        .groupBy("week_start", SCORE, age_band(col("age")).alias("age_band"))
        .count()
        .groupBy("week_start", SCORE)
        .agg(
            F.sum("count").alias("rows"),
            collect_list(struct("age_band", "count")).alias("one_entry_per_band"),
        )
    )
    ranked_df = running_totals(
        score_counts_df, [desc_nulls_last(SCORE)], ["rows"], ["week_start"]
    )
    high_flag = (percent_rank_from_totals("rows") <= limits.high).alias("high")
    rates_df = (
        ranked_df.select("week_start", high_flag, inline("one_entry_per_band"))
        .groupBy("week_start", "age_band")
        .agg(
            F.sum("count").alias("summaries"),
            sum_or_zero(when(col("high"), col("count"))).alias("high_summaries"),
        )
        .withColumn("high_rate", col("high_summaries") / col("summaries"))
    )
    age_band_window = Window.partitionBy("age_band").orderBy(unix_date("week_start"))
    previous_week_window = age_band_window.rangeBetween(-7, -7)
    return rates_df.withColumn(
        "previous_high_rate", F.max("high_rate").over(previous_week_window)
    )


def reels_escalation(
    silver_df: DataFrame, tiered_df: DataFrame, slope_threshold: float = RISING_MINUTES
) -> DataFrame:
    """Join :func:`reels_trends` with each user's highest tier to detect escalating usage.

    ``early_warning`` flags users whose reels time is rising but who are not yet in the High tier.
    """
    highest_tier = tier_of_label(F.max(ordinal_label(col(TIER)))).alias(TIER)
    users_df = reels_trends(silver_df).join(
        tiered_df.groupBy("user_id").agg(highest_tier), "user_id", "left"
    )
    is_rising = F.round("weekly_change", 6) > slope_threshold
    return users_df.withColumn("early_warning", is_rising & ~is_high())


def reels_trends(silver_df: DataFrame, min_days: int = TREND_DAYS) -> DataFrame:
    """Fit a linear regression to each user's daily reels time.

    Finite values are averaged per day, and users with fewer than ``min_days`` such days are
    excluded. ``weekly_change`` is the slope in minutes per week, and ``latest_level`` is the
    fitted value on the user's last active day.
    """
    activity_date = col("activity_date")
    reels_minutes = col(REELS_MINUTES)
    daily_df = (
        silver_df.filter(
            col("user_id").isNotNull()
            & activity_date.isNotNull()
            & is_finite(reels_minutes)
        )
        .groupBy("user_id", activity_date)
        .agg(avg(reels_minutes).alias("minutes"))
    )
    epoch_day = unix_date(activity_date)
    slope = regr_slope("minutes", epoch_day)
    trends_df = daily_df.groupBy("user_id").agg(
        count("*").alias("active_days"),
        F.max(activity_date).alias("last_date"),
        avg("minutes").alias("avg_reels_time"),
        (7 * slope).alias("weekly_change"),
        (avg("minutes") + slope * (F.max(epoch_day) - avg(epoch_day))).alias(
            "latest_level"
        ),
    )
    return trends_df.filter(col("active_days") >= min_days)


def feature_drift(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Measure the drift in each model feature's finite values between two sets of summaries."""
    periods = {
        "before": before_df.select(*FEATURE_SOURCES),
        "after": after_df.select(*FEATURE_SOURCES),
    }
    summaries_df = materialize(union_with_source(periods, "period"))
    values_df = unpivot_finite_values(
        BINARY.derive(summaries_df), BINARY.columns, "period"
    )
    drift_df = distribution_shift(
        values_df, "value", col("period") == "after", ["feature"]
    )
    return (
        create_df(before_df.sparkSession, zip(BINARY.columns), "feature string")
        .join(drift_df, "feature", "left")
        .fillna({"n_before": 0, "n_after": 0})
    )
