"""Classification metrics for DataFrames with ``label`` and ``prediction`` columns.

Accuracy is always reported with ``majority_accuracy``, the majority-class baseline: if 20% of users
are High, a model that never flags anyone is already 80% accurate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from scrollgauge.figures import log_metrics
from scrollgauge.functions.codes import age_band, tier_of_label
from scrollgauge.functions.numbers import sum_or_zero
from scrollgauge.models.scoring import HIGH_PROBABILITY_COLUMN
from scrollgauge.operators.ordering import running_totals
from scrollgauge.operators.splits import TEST, TRAIN
from scrollgauge.schema import SUMMARY_KEYS
from scrollgauge.sources.scratch import materialize

# The (label, prediction) pair for each cell of a binary confusion matrix.
_OUTCOMES = {
    "true_positives": (1, 1),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_negatives": (0, 0),
}


def is_correct() -> Column:
    """Return whether a row's prediction equals its label."""
    return col("prediction") == col("label")


def accuracy_by(scored_df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``rows``, ``majority_accuracy`` and ``accuracy`` per group (binary or multiclass)."""
    label_counts_df = scored_df.groupBy(*group_cols, "label").agg(
        F.count("*").alias("labelled"), count_if(is_correct()).alias("correct")
    )
    return label_counts_df.groupBy(*group_cols).agg(
        sum_or_zero("labelled").alias("rows"),
        (F.max("labelled") / F.sum("labelled")).alias("majority_accuracy"),
        (F.sum("correct") / F.sum("labelled")).alias("accuracy"),
    )


def with_split_accuracy(scored_df: DataFrame) -> DataFrame:
    """Add ``split_accuracy``, the accuracy of each row's split, and log train and test accuracy."""
    scored_df = materialize(scored_df)
    accuracy_by_split = dict(
        accuracy_by(scored_df, ["split"]).select("split", "accuracy").collect()
    )
    train_accuracy = accuracy_by_split.get(TRAIN)
    test_accuracy = accuracy_by_split.get(TEST)
    log_metrics(
        "accuracy by split", train_accuracy=train_accuracy, test_accuracy=test_accuracy
    )
    split_accuracy = when(col("split") == TRAIN, train_accuracy).otherwise(
        test_accuracy
    )
    return scored_df.withColumn("split_accuracy", split_accuracy.cast("double"))


def confusion_counts_by(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the row count, binary confusion matrix, accuracy and majority baseline per group."""
    outcome_counts = {
        name: count_if((col("label") == label) & (col("prediction") == prediction))
        for name, (label, prediction) in _OUTCOMES.items()
    }
    row_count = F.count("*")
    positive_count = count_if(col("label") == 1)
    return scored_df.groupBy(*group_cols).agg(
        row_count.alias("rows"),
        *(count.alias(name) for name, count in outcome_counts.items()),
        try_divide(count_if(is_correct()), row_count).alias("accuracy"),
        try_divide(
            greatest(positive_count, row_count - positive_count), row_count
        ).alias("majority_accuracy"),
    )


def tier_confusion(scored_df: DataFrame) -> DataFrame:
    """Compute the three-class confusion matrix, with shares of each true and predicted tier.

    On the diagonal, ``share_of_true`` is the recall and ``share_of_predicted`` is the precision.
    """
    confusion_df = scored_df.groupBy(
        tier_of_label(col("label")).alias("true_tier"),
        tier_of_label(col("prediction")).alias("predicted_tier"),
    ).agg(F.count("*").alias("test_rows"))
    row_count = col("test_rows")
    return confusion_df.withColumns(
        {
            f"share_of_{axis}": row_count
            / F.sum(row_count).over(Window.partitionBy(f"{axis}_tier"))
            for axis in ("true", "predicted")
        }
    )


def segment_stability(scored_df: DataFrame) -> DataFrame:
    """Compute a binary model's accuracy within each country, gender and age band."""
    dimensions = ["country", "gender", age_band(col("age")).alias("age_band")]
    segmented_df = scored_df.unpivot(
        ["label", "prediction"], dimensions, "dimension", "segment"
    )
    return confusion_counts_by(segmented_df, ["dimension", "segment"]).select(
        "dimension",
        "segment",
        col("rows").alias("test_rows"),
        (col("true_positives") + col("false_negatives")).alias("high_rows"),
        (col("true_positives") + col("true_negatives")).alias("correct_rows"),
        "accuracy",
        "majority_accuracy",
    )


def calibration(scored_df: DataFrame) -> DataFrame:
    """Compare predicted and observed High rates per decile of descending High probability.

    ``cumulative_recall`` is the share of all High rows captured up to and including the decile.
    Ties in probability are broken by the summary keys, so deciles are equal in size.
    """
    predictions_df = materialize(
        scored_df.select(
            *SUMMARY_KEYS, HIGH_PROBABILITY_COLUMN, "label", lit(1).alias("rows")
        )
    )
    sort_order = [desc(HIGH_PROBABILITY_COLUMN), *map(asc, SUMMARY_KEYS)]
    ranked_df = running_totals(predictions_df, sort_order, ["rows", "label"])
    decile = (expr("rows_before * 10 div rows_total") + 1).cast("int")
    cumulative_positives = F.max(col("label_before") + col("label"))
    # Clamp the mean so floating-point error can't push a decile of ties above the previous one.
    min_prob, mean_prob, max_prob = (
        agg_fn(HIGH_PROBABILITY_COLUMN) for agg_fn in (F.min, avg, F.max)
    )
    return ranked_df.groupBy(decile.alias("decile")).agg(
        F.count("*").alias("test_rows"),
        F.sum("label").alias("high_rows"),
        greatest(min_prob, least(mean_prob, max_prob)).alias("mean_probability"),
        avg("label").alias("high_rate"),
        try_divide(cumulative_positives, F.max("label_total")).alias(
            "cumulative_recall"
        ),
    )
