"""Labelled examples for model training and evaluation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from scrollgauge.figures import log_metrics, count_rows_by_class
from scrollgauge.operators.features import FeatureSet
from scrollgauge.operators.splits import TEST, TRAIN, split_by_user


@dataclass(frozen=True)
class Examples:
    """Complete summaries with their features, ``label``, ``bucket`` and ``split``."""

    rows: DataFrame
    train_rows: int
    test_rows: int
    skipped_rows: int

    @property
    def train(self) -> DataFrame:
        """The training split."""
        return self.rows.filter(col("split") == TRAIN)

    @property
    def test(self) -> DataFrame:
        """The test split, containing the held-out users."""
        return self.rows.filter(col("split") == TEST)


def split_examples(labelled_df: DataFrame, features: FeatureSet) -> Examples:
    """Drop incomplete rows, split the rest by user, and log the train, test and skipped counts."""
    split_df = split_by_user(labelled_df)
    is_complete = features.is_complete()
    counts = count_rows_by_class(
        split_df.select(when(is_complete, col("split")).alias("split")), "split"
    )
    split_sizes = log_metrics(
        f"{features.name} examples",
        train_rows=counts.get(TRAIN, 0),
        test_rows=counts.get(TEST, 0),
        skipped_rows=counts.get(None, 0),
    )
    return Examples(split_df.filter(is_complete), **split_sizes)


def prepare_examples(tiered_df: DataFrame, features: FeatureSet) -> Examples:
    """Build examples labelled with each summary's tier. ``tiered_df`` should be a stored table."""
    return split_examples(features.labelled(tiered_df), features)
