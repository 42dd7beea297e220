"""Exact per-group rank statistics, computed from cumulative counts of distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count, count_if, try_divide, when

from scrollgauge.operators.ordering import running_totals


def _two_sample_cumulative_counts(
    df: DataFrame, value_col: str, in_second: Column, by: Sequence[str]
) -> DataFrame:
    """Return cumulative counts of the ``first`` and ``second`` samples by ascending value."""
    counts = df.groupBy(*by, value_col).agg(
        count_if(~in_second).alias("first"), count_if(in_second).alias("second")
    )
    return running_totals(counts, [asc(value_col)], ["first", "second"], by)


def _weighted_avg(value_col: str, weight_col: str) -> Column:
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


def area_under_roc(
    df: DataFrame, value_col: str, is_positive: Column, by: Sequence[str]
) -> DataFrame:
    """Compute ``auc``, the probability that a positive row has a larger value than a negative one.

    Ties count as 0.5. The result is null for a group that is missing either class.
    """
    counts = _two_sample_cumulative_counts(df, value_col, is_positive, by)
    u_statistic = F.sum(col("second") * (col("first_before") + col("first") / 2))
    pair_count = F.sum("second").cast("double") * F.sum("first")
    return counts.groupBy(*by).agg(try_divide(u_statistic, pair_count).alias("auc"))


def distribution_shift(
    df: DataFrame, value_col: str, is_after: Column, by: Sequence[str]
) -> DataFrame:
    """Compare finite values before and after by count, mean and Kolmogorov-Smirnov distance.

    ``ks_distance`` is the maximum absolute difference between the two empirical CDFs, or null if
    either sample is empty.
    """

    def ecdf(sample: str) -> Column:
        return try_divide(col(f"{sample}_before") + col(sample), f"{sample}_total")

    cdf_diff = F.abs(ecdf("first") - ecdf("second"))
    counts = _two_sample_cumulative_counts(df, value_col, is_after, by)
    return counts.groupBy(*by).agg(
        F.sum("first").alias("n_before"),
        F.sum("second").alias("n_after"),
        _weighted_avg(value_col, "first").alias("mean_before"),
        _weighted_avg(value_col, "second").alias("mean_after"),
        F.max(cdf_diff).alias("ks_distance"),
    )


def mean_and_median(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Compute ``value_count``, ``mean_value`` and the exact ``median_value``, ignoring nulls.

    An all-null group has a count of 0 and a null mean and median.
    """
    counts = df.groupBy(*by, value_col).agg(count(value_col).alias("rows"))
    ranked = running_totals(counts, [asc(value_col)], ["rows"], by)
    start = col("rows_before")
    end = col("rows_before") + col("rows")
    spans_midpoint = col("rows_total").between(2 * start, 2 * end)
    return ranked.groupBy(*by).agg(
        F.sum("rows").alias("value_count"),
        _weighted_avg(value_col, "rows").alias("mean_value"),
        avg(when(spans_midpoint, col(value_col))).alias("median_value"),
    )
