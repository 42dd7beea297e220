"""Estimate each feature's effect on the odds of being High, controlling for the other features."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import stddev_samp

from scrollgauge.figures import count_rows_by_class
from scrollgauge.functions.codes import is_high
from scrollgauge.models.scaling import z_scores
from scrollgauge.operators.features import MULTICLASS, FeatureSet
from scrollgauge.sources.literals import create_df


def odds_ratios(
    tiered_df: DataFrame, features: FeatureSet = MULTICLASS, l2_penalty: float = 0.005
) -> DataFrame:
    """Return each feature's odds ratio for High per increase of one standard deviation.

    Fits a logistic regression on the complete summaries, adding ``l2_penalty`` times the squared
    coefficients to the mean loss. The 'intercept' row gives the odds for an average user.
    Ratios are null unless both classes are present.
    """
    train_df = features.derive(tiered_df).filter(features.is_complete())
    train_df = train_df.withColumn("label", is_high().cast("int"))
    class_counts = count_rows_by_class(train_df, "label")
    terms = ("intercept", *features.columns)
    ratios = dict.fromkeys(terms)
    if len(class_counts) == 2:
        scaled_features = array_to_vector(
            z_scores(train_df, features.columns, stddev_samp)
        )
        # Double the penalty because MLlib halves its L2 regularisation term.
        regression = LogisticRegression(
            regParam=2 * l2_penalty, standardization=False, tol=1e-14, maxIter=500
        )
        model = regression.fit(
            train_df.select(scaled_features.alias("features"), "label")
        )
        coefficients = (model.intercept, *model.coefficients.toArray())
        ratios = dict(zip(terms, map(math.exp, coefficients), strict=True))
    return create_df(
        tiered_df.sparkSession,
        [(term, ratio, sum(class_counts.values())) for term, ratio in ratios.items()],
        "term string, odds_ratio double, row_count bigint",
    )
