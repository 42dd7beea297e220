"""Simulate the effect of a daily reels cap on predicted risk.

The results are model predictions for modified inputs. They help to size a trial, but are not causal
estimates: users might spend the freed time elsewhere in the app.
"""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from scrollgauge.models.scoring import score
from scrollgauge.operators.features import BEHAVIOURS, BINARY, FeatureSet
from scrollgauge.schema import SUMMARY_KEYS
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import materialize

REELS_CAPS = (30, 45, 60, 90, 120)


def with_reels_cap(summaries_df: DataFrame, cap: Column) -> DataFrame:
    """Return the summaries with mean reels time limited to ``cap``.

    Daily minutes decrease by the same amount, but not below the cap. The session count is held
    constant, so session length decreases proportionally.
    """
    daily_minutes = col("avg_daily_minutes")
    reels_minutes = col("avg_reels_time")
    minutes_saved = greatest(reels_minutes - cap, lit(0.0))
    new_daily_minutes = least(
        daily_minutes, greatest(daily_minutes - minutes_saved, cap)
    )
    scale_factor = when(
        new_daily_minutes < daily_minutes, new_daily_minutes / daily_minutes
    ).otherwise(1.0)
    return summaries_df.withColumns(
        {
            "avg_reels_time": least(reels_minutes, cap),
            "avg_daily_minutes": new_daily_minutes,
            "avg_session_length": col("avg_session_length") * scale_factor,
        }
    )


def reels_cap_impact(
    model: PipelineModel,
    df: DataFrame,
    caps: Sequence[int] = REELS_CAPS,
    features: FeatureSet = BINARY,
) -> DataFrame:
    """Count the summaries above each cap, and how many are predicted High before and after capping.

    ``share_of_high_relieved`` is the reduction as a share of all rows in ``df`` predicted High, and
    ``avg_minutes_saved`` is the mean reduction in daily reels time per capped summary.

    Tree models are unreliable on out-of-distribution usage, so less reels time is assumed never to
    increase risk: a summary that is no longer High under one cap also counts for all lower caps.
    """
    cap = col("cap_minutes")
    reels_minutes = col("avg_reels_time")
    is_predicted_high = col("prediction") == 1
    exploded_caps = explode(lit(list(caps)))
    scored_df = materialize(
        score(model, df).select(*SUMMARY_KEYS, *BEHAVIOURS, "prediction")
    )
    above_cap_df = scored_df.withColumn("cap_minutes", exploded_caps).filter(
        reels_minutes > cap
    )
    cap_stats_df = above_cap_df.groupBy(cap).agg(
        count("*").alias("capped_summaries"),
        count_if(is_predicted_high).alias("high_before"),
        avg(reels_minutes - cap).alias("avg_minutes_saved"),
    )

    capped_df = with_reels_cap(
        above_cap_df.filter(is_predicted_high).drop("prediction"), cap
    )
    reclassified_counts_df = (
        score(model, features.derive(capped_df))
        .groupBy(*SUMMARY_KEYS)
        .agg(F.max(when(~is_predicted_high, cap)).alias("loosest_relief"))
        .withColumn("cap_minutes", exploded_caps)
        .groupBy(cap)
        .agg(count_if(cap <= col("loosest_relief")).alias("relieved"))
    )
    total_high_count = lit(scored_df.filter(is_predicted_high).count())
    return (
        create_df(df.sparkSession, zip(caps), "cap_minutes int")
        .join(cap_stats_df, "cap_minutes", "left")
        .join(reclassified_counts_df, "cap_minutes", "left")
        .fillna(0, ["capped_summaries", "high_before", "relieved"])
        .select(
            cap,
            "capped_summaries",
            "high_before",
            (col("high_before") - col("relieved")).alias("high_after"),
            try_divide("relieved", total_high_count).alias("share_of_high_relieved"),
            "avg_minutes_saved",
        )
    )
