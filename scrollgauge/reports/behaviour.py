"""Reports on how behaviour and wellbeing correlate with high risk."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from scrollgauge.functions.codes import is_high
from scrollgauge.functions.numbers import exceeds, is_finite
from scrollgauge.models.evaluation import confusion_counts_by
from scrollgauge.operators.features import BINARY, unpivot_finite_values
from scrollgauge.operators.ordering import running_totals
from scrollgauge.operators.reshape import aggregate_each
from scrollgauge.operators.splits import split_by_user
from scrollgauge.operators.statistics import area_under_roc, mean_and_median
from scrollgauge.reports.headcounts import count_summaries
from scrollgauge.schema import HEAVY_REELS_MINUTES, TIER
from scrollgauge.sources.literals import create_df

WELLBEING_MEASURES = (
    "sleep_hours_per_night",
    "exercise_hours_per_week",
    "body_mass_index",
)


def heavy_reels_lift(
    df: DataFrame, label: str = TIER, minutes: float = HEAVY_REELS_MINUTES
) -> DataFrame:
    """Return the high-risk rate above ``minutes`` of daily reels, the rest's rate, and the lift."""
    is_heavy = exceeds(col("avg_reels_time"), minutes)
    high_risk = is_high(label).cast("int")
    rates = df.agg(
        count_if(is_heavy).alias("heavy_summaries"),
        count_if(~is_heavy).alias("rest_summaries"),
        avg(when(is_heavy, high_risk)).alias("heavy_high_rate"),
        avg(when(~is_heavy, high_risk)).alias("rest_high_rate"),
    )
    return rates.withColumn("lift", try_divide("heavy_high_rate", "rest_high_rate"))


def reels_rule_accuracy(
    tiered: DataFrame, minutes: float = HEAVY_REELS_MINUTES
) -> DataFrame:
    """Evaluate, per split, a baseline that predicts High when reels time exceeds ``minutes``."""
    predictions = split_by_user(tiered).select(
        "split",
        is_high().cast("int").alias("label"),
        exceeds(col("avg_reels_time"), minutes).cast("int").alias("prediction"),
    )
    return confusion_counts_by(predictions, ["split"]).withColumnRenamed(
        "rows", "summaries"
    )


def reels_threshold_curve(tiered: DataFrame) -> DataFrame:
    """Compute precision and recall for flagging reels time above each whole-minute threshold."""
    reels_time = col("avg_reels_time")
    per_minute = count_summaries(
        tiered.filter(is_finite(reels_time)),
        [ceil(reels_time).alias("threshold_minutes")],
    )
    cumulative_counts = running_totals(
        per_minute, [desc("threshold_minutes")], ["summaries", "high_summaries"]
    )
    return cumulative_counts.select(
        "threshold_minutes",
        col("summaries_before").alias("flagged"),
        col("high_summaries_before").alias("flagged_high"),
        try_divide("high_summaries_before", "summaries_before").alias("high_precision"),
        try_divide("high_summaries_before", "high_summaries_total").alias(
            "high_recall"
        ),
    )


def behaviour_profile(df: DataFrame, label: str = TIER) -> DataFrame:
    """Return the count and mean of finite values per tier and model feature."""

    def profile_feature(feature: str) -> Column:
        value = when(is_finite(col(feature)), col(feature))
        return struct(count(value).alias("value_count"), avg(value).alias("mean_value"))

    return aggregate_each(
        BINARY.derive(df), BINARY.columns, profile_feature, "feature", [label]
    )


def risk_drivers(df: DataFrame, label: str = TIER) -> DataFrame:
    """Return each model feature's Pearson correlation with high risk and its univariate ROC AUC."""
    features = BINARY.derive(df).withColumn("high", is_high(label))
    values = unpivot_finite_values(features, BINARY.columns, "high")

    value = col("value")
    target = col("high").cast("double")
    both_vary = (F.min(value) < F.max(value)) & (F.min(target) < F.max(target))
    pearson = try_divide(
        covar_pop(value, target), stddev_pop(value) * stddev_pop(target)
    )
    correlations = values.groupBy("feature").agg(
        count("*").alias("value_count"), when(both_vary, pearson).alias("correlation")
    )
    return (
        create_df(df.sparkSession, zip(BINARY.columns), "feature string")
        .join(correlations, "feature", "left")
        .join(
            area_under_roc(values, "value", col("high"), ["feature"]), "feature", "left"
        )
        .fillna({"value_count": 0})
    )


def wellbeing_means() -> list[Column]:
    """Return the extra summary aggregates required by :func:`wellbeing_by_tier`."""
    return [avg(measure).alias(measure) for measure in WELLBEING_MEASURES]


def wellbeing_by_tier(tiered: DataFrame) -> DataFrame:
    """Return the mean and exact median of the summaries' sleep, exercise and BMI per tier."""
    values = tiered.unpivot(TIER, list(WELLBEING_MEASURES), "measure", "value")
    return mean_and_median(values, "value", [TIER, "measure"])
