"""Explain individual high-risk predictions with Shapley values.

A behaviour's contribution is its exact Shapley value against a mean-usage baseline (Sundararajan
and Najmi, "The Many Shapley Values for Model Explanation", 2020): the increase in High probability
when that behaviour changes from the baseline to the user's value, averaged over all orderings of
the behaviours. Ratios are recomputed for each coalition, so they stay consistent with the
underlying minutes. Age and gender keep the user's values, since no intervention changes them.
"""

from collections.abc import Mapping
from math import comb

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    col,
    desc,
    explode,
    get,
    inline,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from scrollgauge.models.scoring import HIGH_PROBABILITY_COLUMN, score
from scrollgauge.operators.features import BEHAVIOURS, BINARY, FeatureSet
from scrollgauge.schema import SUMMARY_KEYS
from scrollgauge.session import get_shuffle_partitions
from scrollgauge.sources.scratch import materialize

# A coalition (the "mix" column) is a bitmask: set bits use the user's value, the rest the baseline.
_FULL_COALITION_MASK = 2 ** len(BEHAVIOURS) - 1


def explain_high_risk(
    model: PipelineModel, df: DataFrame, features: FeatureSet = BINARY
) -> DataFrame:
    """Return one row per behaviour for each summary predicted High, ranked by contribution.

    ``typical_value`` is the behaviour's mean over ``df``. A summary's contributions sum to its
    ``high_risk_probability`` minus its ``baseline_probability`` (all behaviours at their means).
    ``probability_if_typical`` is the probability with only this behaviour reset to its mean.
    """
    baselines = df.agg(*(avg(name).alias(name) for name in BEHAVIOURS)).first().asDict()
    predictions_df = materialize(
        score(model, df).select(*SUMMARY_KEYS, *BEHAVIOURS, "prediction")
    )
    # A single shuffle distributes the scoring and is reused by the aggregation and window below.
    high_risk_df = (
        predictions_df.filter(col("prediction") == 1)
        .drop("prediction")
        .repartition(get_shuffle_partitions(df.sparkSession), *SUMMARY_KEYS)
    )

    scored_df = score(
        model, features.derive(_expand_coalitions(high_risk_df, baselines))
    )
    contributions = (
        _aggregate_contribution(bit, name, baselines[name])
        for bit, name in enumerate(BEHAVIOURS)
    )
    explanations_df = scored_df.groupBy(*SUMMARY_KEYS).agg(
        _coalition_value(_FULL_COALITION_MASK, HIGH_PROBABILITY_COLUMN).alias(
            HIGH_PROBABILITY_COLUMN
        ),
        _coalition_value(0, HIGH_PROBABILITY_COLUMN).alias("baseline_probability"),
        array(*contributions).alias("behaviours"),
    )
    rank_window = Window.partitionBy(*SUMMARY_KEYS).orderBy(
        desc("contribution"), "behaviour"
    )
    return (
        explanations_df.select("*", inline("behaviours"))
        .drop("behaviours")
        .withColumn("position", row_number().over(rank_window))
    )


def _is_in_coalition(bit: int) -> Column:
    return col("mix").bitwiseAND(1 << bit) != 0


def _coalition_value(coalition_mask: int, column: str) -> Column:
    return F.max(when(col("mix") == coalition_mask, col(column)))


def _expand_coalitions(
    high_risk_df: DataFrame, baselines: Mapping[str, float]
) -> DataFrame:
    masked_cols = {
        name: when(_is_in_coalition(bit), col(name)).otherwise(baselines[name])
        for bit, name in enumerate(BEHAVIOURS)
    }
    coalition_masks = explode(sequence(lit(0), lit(_FULL_COALITION_MASK)))
    return high_risk_df.withColumn("mix", coalition_masks).withColumns(masked_cols)


def _aggregate_contribution(bit: int, behaviour: str, baseline: float | None) -> Column:
    """Build the aggregate for one behaviour's Shapley value over a summary's scored coalitions."""
    num_behaviours = len(BEHAVIOURS)
    weights = lit(
        [
            1 / (num_behaviours * comb(num_behaviours - 1, subset_size))
            for subset_size in range(num_behaviours)
        ]
    )
    subset_size = bit_count(col("mix").bitwiseAND(_FULL_COALITION_MASK ^ (1 << bit)))
    signed_weight = when(_is_in_coalition(bit), 1).otherwise(-1) * get(
        weights, subset_size
    )
    return struct(
        lit(behaviour).alias("behaviour"),
        _coalition_value(_FULL_COALITION_MASK, behaviour).alias("user_value"),
        lit(baseline).cast("double").alias("typical_value"),
        F.sum(signed_weight * col(HIGH_PROBABILITY_COLUMN)).alias("contribution"),
        _coalition_value(
            _FULL_COALITION_MASK ^ (1 << bit), HIGH_PROBABILITY_COLUMN
        ).alias("probability_if_typical"),
    )
