"""Model scoring. Scoring is a projection, so it supports both batch and streaming DataFrames."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    struct,
    when,
)

from scrollgauge.functions.codes import decode_prediction
from scrollgauge.operators.features import BEHAVIOURS, all_finite
from scrollgauge.schema import RISK_LABEL, SUMMARY_KEYS

HIGH_PROBABILITY_COLUMN = "high_risk_probability"


def feature_names(model: PipelineModel) -> list[str]:
    """Return the model's input columns in feature vector order."""
    return model.stages[0].getInputCols()


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add per-class ``probability``, ``high_risk_probability`` and ``prediction`` columns.

    Rows must have complete features. The prediction is the most probable class, with ties going
    to the lowest class index.
    """
    probability = col("probability")
    high_prob = element_at(probability, -1)
    if model.stages[-1].numClasses == 2:
        probability = array(1 - high_prob, high_prob)
        prediction = high_prob > 0.5
    else:
        prediction = array_position(probability, array_max(probability)) - 1
    return (
        model.transform(df)
        .withColumn("probability", vector_to_array(col("probability")))
        .select(
            *df.columns,
            probability.alias("probability"),
            high_prob.alias(HIGH_PROBABILITY_COLUMN),
            prediction.cast("int").alias("prediction"),
        )
    )


def predict_risk(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Run :func:`score` with a binary model and add the decoded risk label (High or Low)."""
    return score(model, df).withColumn(RISK_LABEL, decode_prediction(col("prediction")))


def predict_risk_where_complete(
    model: PipelineModel, df: DataFrame, *keep_cols: str
) -> DataFrame:
    """Return ``keep_cols``, ``is_complete``, and the risk probability and label for every row.

    Incomplete rows are zero-filled for scoring and their outputs are then set to null, so the
    input is scanned once and no rows are dropped.
    """
    features = feature_names(model)
    is_complete = col("is_complete")
    filled_df = df.withColumn("is_complete", all_finite(features)).select(
        struct(*keep_cols).alias("kept"),
        is_complete,
        *(when(is_complete, col(name)).otherwise(0).alias(name) for name in features),
    )
    outputs = (
        when(is_complete, col(c)).alias(c)
        for c in (HIGH_PROBABILITY_COLUMN, RISK_LABEL)
    )
    return predict_risk(model, filled_df).select("kept.*", is_complete, *outputs)


def build_prediction_table(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Build the dashboard table of each summary's keys, usage metrics and predicted risk."""
    return predict_risk(model, df).select(
        *SUMMARY_KEYS,
        *BEHAVIOURS,
        "gender_encoded",
        col("prediction").cast("double").alias("predicted_addiction_risk"),
        col("probability").alias("risk_probability"),
        HIGH_PROBABILITY_COLUMN,
        RISK_LABEL,
    )
