"""Column expressions for cleaning and normalizing raw values."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lit, lower, trim, when

# Accepted boolean strings, after trimming and lowercasing.
TRUE_VALUES = ("yes", "y", "true", "1")
FALSE_VALUES = ("no", "n", "false", "0")


def parse_flag(
    raw: Column,
    true_values: Sequence[str] = TRUE_VALUES,
    false_values: Sequence[str] = FALSE_VALUES,
) -> Column:
    """Parse a yes/no value as a boolean, or null if unrecognized. Booleans are unchanged."""
    normalized = lower(trim(raw.cast("string")))
    return when(
        normalized.isin(*true_values, *false_values), normalized.isin(*true_values)
    )


def normalize_category(raw: Column) -> Column:
    """Trim surrounding spaces and capitalize each space-separated word."""
    return initcap(trim(raw))


def null_if_out_of_range(
    value: Column, lower_bound: float | None, upper_bound: float | None
) -> Column:
    """Replace values outside the inclusive bounds with null.

    A bound of None leaves that side unbounded. NaN exceeds any upper bound.
    """
    in_range = lit(True)
    if lower_bound is not None:
        in_range &= value >= lower_bound
    if upper_bound is not None:
        in_range &= value <= upper_bound
    return when(in_range, value)
