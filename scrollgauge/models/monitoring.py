"""Backtest how early a risk model detects users, and monitor its performance over time."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    least,
    lit,
    row_number,
    try_divide,
)

from scrollgauge.functions.codes import binary_label, is_high
from scrollgauge.functions.dates import week_start
from scrollgauge.models.scoring import (
    HIGH_PROBABILITY_COLUMN,
    predict_risk_where_complete,
)
from scrollgauge.operators.features import BINARY, FEATURE_SOURCES
from scrollgauge.operators.joins import join_null_safe
from scrollgauge.operators.ordering import with_percent_rank
from scrollgauge.operators.summaries import (
    partial_mean_aggs,
    record_count,
    summarize_users,
)
from scrollgauge.operators.tiers import DEFAULT_LIMITS, TierLimits
from scrollgauge.schema import RISK_LABEL, SCORE, SUMMARY_KEYS, TIER, USAGE_MEANS
from scrollgauge.sources.scratch import materialize

DATE_COLUMN = "activity_date"

# Minimum target for accuracy, and for precision and recall on the High class.
RELIABILITY_GOAL = 0.80


def replay_by_day(
    model: PipelineModel, silver_df: DataFrame, tiered_df: DataFrame
) -> DataFrame:
    """Score each summary as of each activity date, and join its ``label`` from ``tiered_df``.

    Each score uses only records up to that date; undated records are excluded. ``is_first_alert``
    marks the first day predicted High. Records are pre-aggregated by day, so the running totals
    cover one row per day even for the most active summary.
    """
    daily_df = (
        silver_df.filter(col(DATE_COLUMN).isNotNull())
        .groupBy(*SUMMARY_KEYS, DATE_COLUMN)
        .agg(record_count(), *partial_mean_aggs(USAGE_MEANS))
    )
    window = Window.partitionBy(*SUMMARY_KEYS).orderBy(DATE_COLUMN)
    running_cols = {
        mean: try_divide(
            F.sum(f"{mean}_sum").over(window), F.sum(f"{mean}_count").over(window)
        )
        for mean in USAGE_MEANS
    }
    running_cols["record_count"] = F.sum("record_count").over(window)
    running_cols["day_no"] = row_number().over(window)

    output_cols = (
        *SUMMARY_KEYS,
        DATE_COLUMN,
        "day_no",
        "record_count",
        "avg_daily_minutes",
        "avg_reels_time",
    )
    scored_df = predict_risk_where_complete(
        model, BINARY.derive(daily_df.withColumns(running_cols)), *output_cols
    )
    is_first_alert = is_high(RISK_LABEL) & (
        count_if(is_high(RISK_LABEL)).over(window) == 1
    )
    alerts_df = scored_df.select(
        *output_cols, HIGH_PROBABILITY_COLUMN, is_first_alert.alias("is_first_alert")
    )
    labels_df = tiered_df.select(*SUMMARY_KEYS, binary_label(col(TIER)).alias("label"))
    return join_null_safe(alerts_df, labels_df, SUMMARY_KEYS)


def weekly_reliability(
    model: PipelineModel,
    silver_df: DataFrame,
    limits: TierLimits = DEFAULT_LIMITS,
    goal: float = RELIABILITY_GOAL,
) -> DataFrame:
    """Compute weekly accuracy and High precision and recall, with tiers ranked within each week.

    Undated records are excluded. ``below_goal`` indicates that retraining is due; a metric with a
    zero denominator is null and is ignored in that check.
    """
    dated_df = silver_df.filter(col(DATE_COLUMN).isNotNull()).withColumn(
        "week_start", week_start(col(DATE_COLUMN))
    )
    summaries_df = summarize_users(dated_df, per=["week_start"])
    summaries_df = materialize(
        summaries_df.select("week_start", *FEATURE_SOURCES, SCORE)
    )
    ranked_df = with_percent_rank(summaries_df, SCORE, "percentile", by=["week_start"])
    tiered_df = ranked_df.withColumn(TIER, limits.tier(col("percentile")))
    scored_df = predict_risk_where_complete(
        model, BINARY.derive(tiered_df), "week_start", TIER
    )

    is_complete = col("is_complete")
    is_actual_high = is_high()
    is_predicted_high = is_high(RISK_LABEL)
    counts_df = scored_df.groupBy("week_start").agg(
        count_if(is_complete).alias("scored_rows"),
        count_if(~is_complete).alias("skipped_rows"),
        count_if(is_complete & is_actual_high).alias("high_rows"),
        count_if(is_predicted_high).alias("predicted_high_rows"),
        count_if(is_predicted_high & is_actual_high).alias("true_positives"),
        count_if(is_complete & (is_predicted_high == is_actual_high)).alias("correct"),
    )
    metrics = {
        "accuracy": try_divide("correct", "scored_rows"),
        "high_precision": try_divide("true_positives", "predicted_high_rows"),
        "high_recall": try_divide("true_positives", "high_rows"),
    }
    below_goal = coalesce(least(*metrics) < goal, lit(False))
    return (
        counts_df.withColumns(metrics)
        .withColumn("below_goal", below_goal)
        .drop("correct")
    )
