"""Model features and labels, derived from user summaries.

The engagement score is excluded to avoid target leakage: tiers and labels are computed from it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, try_divide

from scrollgauge.figures import log_metrics
from scrollgauge.functions.codes import (
    binary_label,
    gender_binary,
    gender_ternary,
    ordinal_label,
)
from scrollgauge.functions.numbers import is_finite
from scrollgauge.schema import TIER, USAGE_MEANS

# Usage averages, in the order they appear at the start of both feature vectors.
BEHAVIOURS = (
    "avg_daily_minutes",
    "avg_sessions_per_day",
    "avg_feed_time",
    "avg_reels_time",
    "avg_session_length",
)

# Summary columns from which all features are derived.
FEATURE_SOURCES = (*BEHAVIOURS, "age", "gender")

# Maps each ratio feature to its numerator column; the denominator is daily minutes.
RATIOS = {
    "reels_ratio": "avg_reels_time",
    "feed_ratio": "avg_feed_time",
    "session_ratio": "avg_session_length",
}


class IncompleteFeaturesError(ValueError):
    """Raised in strict mode when a feature is null, NaN or infinite."""


@dataclass(frozen=True)
class FeatureSet:
    """The ordered feature columns and label encoding for a model type.

    ``ratio_epsilon`` is added to the daily minutes denominator. Ratios are not clipped, so nonzero
    reels time with zero daily minutes gives a ratio in the millions.
    """

    name: str
    columns: tuple[str, ...]
    encode_gender: Callable[[Column], Column]
    encode_tier: Callable[[Column], Column]
    classes: int
    ratio_epsilon: float = 1e-6
    age_divisor: float = 100.0

    def derive(self, summaries: DataFrame) -> DataFrame:
        """Add this feature set's derived columns to the summaries."""
        minutes = col("avg_daily_minutes") + self.ratio_epsilon
        derived = {
            ratio: try_divide(numerator, minutes) for ratio, numerator in RATIOS.items()
        }
        derived["age_scaled"] = col("age") / self.age_divisor
        derived["gender_encoded"] = self.encode_gender(col("gender"))
        return summaries.withColumns(
            {c: derived[c] for c in self.columns if c in derived}
        )

    def labelled(self, tiered_df: DataFrame) -> DataFrame:
        """Add the derived features and a ``label`` encoded from each summary's own tier."""
        return self.derive(tiered_df).withColumn("label", self.encode_tier(col(TIER)))

    def is_complete(self) -> Column:
        """Return a predicate that is true when every feature is finite."""
        return all_finite(self.columns)


MULTICLASS = FeatureSet(
    name="multiclass",
    columns=(*BEHAVIOURS, "age", "gender_encoded"),
    encode_gender=gender_ternary,
    encode_tier=ordinal_label,
    classes=3,
)

BINARY = FeatureSet(
    name="binary",
    columns=(*BEHAVIOURS, *RATIOS, "age_scaled", "gender_encoded"),
    encode_gender=gender_binary,
    encode_tier=binary_label,
    classes=2,
)


def all_finite(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when none of the columns is null, NaN or infinite."""
    return reduce(and_, (is_finite(col(column)) for column in columns))


def exploration_frame(tiered_df: DataFrame) -> DataFrame:
    """Select the high-risk target, usage averages and age for exploratory analysis."""
    return tiered_df.select(
        binary_label(col(TIER)).alias("is_high_risk"), *USAGE_MEANS, "age"
    )


def multiclass_frame(tiered_df: DataFrame) -> DataFrame:
    """Return the seven features and ordinal label per summary, including incomplete rows."""
    return MULTICLASS.labelled(tiered_df).select(
        "user_id", *MULTICLASS.columns, "label"
    )


def binary_frame(tiered_df: DataFrame) -> DataFrame:
    """Return the ten features and high-risk label per summary, including incomplete rows."""
    return BINARY.labelled(tiered_df).select(
        "user_id", "country", "age", *BINARY.columns, "label"
    )


def filter_complete_rows(
    df: DataFrame, features: FeatureSet, *, strict: bool = False
) -> DataFrame:
    """Keep rows whose features are all finite and log the number skipped. Nothing is imputed.

    With ``strict``, any incomplete row raises :class:`IncompleteFeaturesError` instead.
    """
    is_complete = features.is_complete()
    skipped = df.filter(~is_complete).count()
    if skipped and strict:
        raise IncompleteFeaturesError(
            f"{skipped} rows lack one of the {features.name} features"
        )
    log_metrics(f"{features.name} features", skipped_rows=skipped)
    return df.filter(is_complete)


def assemble_features(
    df: DataFrame, features: FeatureSet, *, strict: bool = False
) -> DataFrame:
    """Apply :func:`filter_complete_rows` and add ``features`` as an ordered array of doubles."""
    feature_array = array(*(col(column).cast("double") for column in features.columns))
    return filter_complete_rows(df, features, strict=strict).withColumn(
        "features", feature_array
    )


def unpivot_finite_values(
    df: DataFrame, columns: Sequence[str], *id_cols: str
) -> DataFrame:
    """Unpivot to one row of ``id_cols``, ``feature`` and ``value`` per finite column value."""
    values = [col(column).cast("double").alias(column) for column in columns]
    return df.unpivot(list(id_cols), values, "feature", "value").filter(
        is_finite(col("value"))
    )
