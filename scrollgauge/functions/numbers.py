"""Numeric expressions that handle nulls, NaN and division by zero, with ANSI mode on or off."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, try_divide


def is_finite(value: Column) -> Column:
    """Return true unless the value is null, NaN or infinite. The result is never null."""
    return coalesce(F.abs(value.cast("double")) < math.inf, lit(False))


def exceeds(value: Column, threshold: float) -> Column:
    """Check whether the value is above the threshold or NaN. Returns false for null.

    NaN is checked explicitly because Parquet statistics may omit it, so predicate pushdown of
    a plain comparison could skip those rows.
    """
    return coalesce((value > threshold) | isnan(value), lit(False))


def percentage(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    return F.round(try_divide(part, total) * 100, 2)


def sum_or_zero(counts: Column | str) -> Column:
    """Sum a column of counts, returning 0 instead of null for empty input."""
    return coalesce(F.sum(counts), lit(0))
