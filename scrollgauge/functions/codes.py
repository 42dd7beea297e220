"""Categorical encodings for tiers, genders and ages.

The mappings are static rather than fitted, so they are consistent across batches.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, get, lit, when

from scrollgauge.schema import HIGH, LOW, MEDIUM, TIER, TIERS

# Inclusive lower bounds; the last band has no upper bound.
AGE_BAND_LOWER_BOUNDS = (13, 18, 25, 35, 50)


def _encode(value: Column, codes: Mapping[str, int], other: int) -> Column:
    return coalesce(
        *(when(value == category, code) for category, code in codes.items()), lit(other)
    )


def is_high(column: str = TIER) -> Column:
    """Check whether a tier or predicted label equals High. Returns false for null."""
    return col(column).eqNullSafe(HIGH)


def tier_from_conditions(high_condition: Column, medium_condition: Column) -> Column:
    """Return the highest tier whose condition is true, defaulting to Low."""
    return when(high_condition, HIGH).when(medium_condition, MEDIUM).otherwise(LOW)


def binary_label(tier: Column) -> Column:
    """Encode High as 1 and anything else, including null, as 0."""
    return _encode(tier, {HIGH: 1}, other=0)


def ordinal_label(tier: Column) -> Column:
    """Encode Low as 0, Medium as 1 and anything else, including null, as 2."""
    return _encode(tier, {LOW: 0, MEDIUM: 1}, other=2)


def tier_of_label(label: Column) -> Column:
    """Decode an ordinal label to its tier, preserving nulls."""
    return get(lit(list(TIERS)), label)


def decode_prediction(prediction: Column) -> Column:
    """Decode a binary prediction of 1 as High and anything else as Low."""
    return when(prediction == 1, HIGH).otherwise(LOW)


def gender_ternary(gender: Column) -> Column:
    """Encode Male as 1, Female as 0 and anything else, including null, as -1."""
    return _encode(gender, {"Male": 1, "Female": 0}, other=-1)


def gender_binary(gender: Column) -> Column:
    """Encode Male as 1 and anything else, including null, as 0."""
    return _encode(gender, {"Male": 1}, other=0)


def age_band(age: Column, starts: Sequence[int] = AGE_BAND_LOWER_BOUNDS) -> Column:
    """Bucket an age into a band such as '18-24' or '50+'.

    Nulls and ages below the first band map to 'unknown'.
    """
    band = when(age >= starts[-1], f"{starts[-1]}+")
    for start, next_start in pairwise(starts):
        band = band.when(
            age.between(start, next_start - 1), f"{start}-{next_start - 1}"
        )
    return band.otherwise("unknown")
