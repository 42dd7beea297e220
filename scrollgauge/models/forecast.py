"""Use one period's usage to predict which users will be high risk in the next."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from scrollgauge.functions.codes import binary_label
from scrollgauge.models.examples import split_examples
from scrollgauge.models.scoring import HIGH_PROBABILITY_COLUMN, score
from scrollgauge.models.training import ModelSpec, fit
from scrollgauge.operators.features import BINARY
from scrollgauge.operators.joins import look_up
from scrollgauge.schema import SUMMARY_KEYS, TIER, USAGE_MEANS
from scrollgauge.sources.scratch import materialize

FORECAST_FOREST = ModelSpec("next_period_forest", BINARY)


def with_next_period_label(
    summaries_df: DataFrame, next_tiered_df: DataFrame
) -> DataFrame:
    """Keep the summaries of returning users, with ``label`` 1 if they are High in the next period."""
    current_df = materialize(summaries_df.filter(col("user_id").isNotNull()))
    labels_df = next_tiered_df.groupBy("user_id").agg(
        F.max(binary_label(col(TIER))).alias("label")
    )
    returning_users_df = (
        current_df.groupBy("user_id").count().join(labels_df, "user_id")
    )
    return look_up(current_df, returning_users_df, ["user_id"], weight="count")


def forecast_next_period(
    summaries_df: DataFrame,
    next_tiered_df: DataFrame,
    spec: ModelSpec = FORECAST_FOREST,
) -> DataFrame:
    """Train on users present in both periods, and return forecasts for the held-out users.

    ``next_label`` is 1 if any of the user's next-period summaries is High. Only the label comes
    from the next period; all features come from the earlier ``summaries_df``.
    """
    current_df = summaries_df.select(*SUMMARY_KEYS, *USAGE_MEANS)
    labelled_df = materialize(with_next_period_label(current_df, next_tiered_df))
    examples = split_examples(spec.features.derive(labelled_df), spec.features)
    return score(fit(spec, examples.train), examples.test).select(
        *SUMMARY_KEYS,
        col("label").alias("next_label"),
        "prediction",
        HIGH_PROBABILITY_COLUMN
    )
