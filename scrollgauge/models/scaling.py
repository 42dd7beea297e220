"""Column standardisation for models that are sensitive to feature scale."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, when


def z_scores(
    df: DataFrame, columns: Sequence[str], stddev_fn: Callable[[str], Column]
) -> Column:
    """Return an array of z-scores, using each column's mean and ``stddev_fn`` over ``df``.

    Constant columns are set to exactly 0 to avoid amplifying floating-point summation error.
    """
    agg_exprs = []
    for column in columns:
        has_variance = F.min(column) < F.max(column)
        agg_exprs.append(array(avg(column), when(has_variance, stddev_fn(column))))
    scaled_cols = (
        (col(column) - mean) / stddev if stddev else lit(0.0)
        for column, (mean, stddev) in zip(
            columns, df.agg(*agg_exprs).first(), strict=True
        )
    )
    return array(*scaled_cols)
