"""Global feature importance for fitted models."""

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from scrollgauge.models.evaluation import accuracy_by
from scrollgauge.models.scoring import feature_names, score
from scrollgauge.operators.splits import SEED
from scrollgauge.schema import SUMMARY_KEYS
from scrollgauge.session import get_shuffle_partitions
from scrollgauge.sources.literals import create_df

ROWS_PER_PERMUTATION_GROUP = 500


def _get_feature_importances(model: PipelineModel) -> dict[str, float]:
    importances = model.stages[-1].featureImportances.toArray().tolist()
    return dict(zip(feature_names(model), importances, strict=True))


def impurity_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return each feature's share of the impurity decrease across the model's trees."""
    return create_df(
        spark,
        _get_feature_importances(model).items(),
        "feature string, importance double",
    )


def with_permuted_values(
    summaries_df: DataFrame, columns: Sequence[str], row_count: int, seed: int = SEED
) -> DataFrame:
    """Add a ``donor`` struct with ``columns`` from another random row, using each row exactly once.

    The ``row_count`` rows are hashed into groups, ordered randomly, and cyclically shifted by one
    within each group. Every other row is equally likely to be the donor, without a global sort.
    """
    num_groups = max(math.ceil(row_count / ROWS_PER_PERMUTATION_GROUP), 1)
    bucketed_df = summaries_df.withColumn(
        "_ring", pmod(xxhash64(lit(seed), *SUMMARY_KEYS), num_groups)
    )
    window = Window.partitionBy("_ring").orderBy(xxhash64(lit(seed + 1), *SUMMARY_KEYS))
    values = struct(*columns)
    return (
        bucketed_df.repartition(
            get_shuffle_partitions(summaries_df.sparkSession), "_ring"
        )
        .withColumn(
            "donor", coalesce(lead(values).over(window), first(values).over(window))
        )
        .drop("_ring")
    )


def permutation_importance(
    model: PipelineModel, test_df: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return each feature's impurity importance and the accuracy drop when it is permuted.

    Every row is scored once unchanged and once per permuted feature, all in a single pass.
    """
    features = feature_names(model)
    test_count = test_df.count()
    permuted_feature = col("shuffled")
    variants_df = (
        with_permuted_values(test_df, features, test_count, seed)
        .withColumn("shuffled", explode(lit([None, *features])))
        .withColumns(
            {
                f: when(permuted_feature == f, col("donor")[f]).otherwise(col(f))
                for f in features
            }
        )
    )
    accuracy_df = accuracy_by(score(model, variants_df), ["shuffled"]).select(
        "shuffled", "accuracy"
    )
    accuracies = dict(accuracy_df.collect())
    baseline = accuracies.get(None)
    rows = [
        (
            feature,
            importance,
            test_count,
            baseline,
            baseline - accuracies[feature] if test_count else None,
        )
        for feature, importance in _get_feature_importances(model).items()
    ]
    return create_df(
        test_df.sparkSession,
        rows,
        "feature string, importance double, test_rows bigint, "
        "accuracy double, accuracy_drop double",
    )
