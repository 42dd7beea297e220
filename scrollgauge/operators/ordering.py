"""Exact running totals and ranks without moving a whole group to a single task.

An ordered window shuffles each group to one task, or the whole table if it is unpartitioned. This
module instead range-partitions rows into roughly equal sizes, regardless of group boundaries. Each
range is summed independently, and only the range totals are accumulated across a group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    greatest,
    lit,
    row_number,
    spark_partition_id,
)

from scrollgauge.operators.joins import join_null_safe, look_up
from scrollgauge.session import get_shuffle_partitions
from scrollgauge.sources.scratch import materialize

# Up to this size (e.g. a per-country report), one task numbers rows faster than range partitioning.
SINGLE_TASK_MAX_ROWS = 10_000


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    weights: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total and a group total for each non-null weight column, grouped by ``by``.

    ``<weight>_before`` sums the preceding rows in ``order_by`` order, and ``<weight>_total`` sums
    the whole group. Sort keys must be unique within a group: pre-aggregate equal values into one
    weighted row, which also removes skew from very frequent values.
    """
    ranged_df = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_range", spark_partition_id())
    )
    # Hash partitioning on the range ID would give some tasks several ranges and others none.
    partitioned_df = ranged_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    range_window = Window.partitionBy("_range", *by).orderBy(*order_by)
    summed_df = partitioned_df.withColumns(
        {f"_{w}_in_range": _sum_preceding(w, range_window) for w in weights}
    )
    return join_null_safe(
        summed_df, _compute_range_offsets(ranged_df, weights, by), [*by, "_range"]
    ).select(
        *df.columns,
        *(
            (col(f"_{w}_offset") + col(f"_{w}_in_range")).alias(f"{w}_before")
            for w in weights
        ),
        *(f"{w}_total" for w in weights),
    )


def _compute_range_offsets(
    ranged_df: DataFrame, weights: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Compute the total weight of preceding ranges and the group total, per group and range.

    A group has at most one row per shuffle partition, so a single group can be broadcast. With
    ``by`` there may be many groups, so the offsets are materialised and Spark picks the join
    strategy from their size.
    """
    range_totals_df = ranged_df.groupBy(*by, "_range").agg(
        *(F.sum(w).alias(w) for w in weights)
    )
    group_window = Window.partitionBy(*by)
    offsets_df = range_totals_df.select(
        *by,
        "_range",
        *(
            _sum_preceding(w, group_window.orderBy("_range")).alias(f"_{w}_offset")
            for w in weights
        ),
        *(F.sum(w).over(group_window).alias(f"{w}_total") for w in weights),
    )
    return materialize(offsets_df) if by else broadcast(offsets_df)


def _sum_preceding(weight: str, window: WindowSpec) -> Column:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(weight).over(cumulative_window) - col(weight)


def with_position(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Prepend a 1-based row number as ``position``. ``order_by`` must not produce ties."""
    df = materialize(df)
    if df.count() <= SINGLE_TASK_MAX_ROWS:
        position = row_number().over(Window.orderBy(*order_by)).cast("bigint")
        return df.coalesce(1).select(position.alias("position"), "*")
    totals_df = running_totals(df.withColumn("_row", lit(1)), order_by, ["_row"])
    return totals_df.select((col("_row_before") + 1).alias("position"), *df.columns)


def percent_rank_from_totals(count_col: str) -> Column:
    """Compute percent rank (0 first, 1 last) from the :func:`running_totals` of a row count."""
    return col(f"{count_col}_before") / greatest(col(f"{count_col}_total") - 1, lit(1))


def with_percent_rank(
    df: DataFrame, column: str, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add SQL's ``percent_rank`` as ``name``, by descending ``column`` within each ``by`` group.

    NaN ranks first and null last. Only distinct values are sorted; their ranks are then joined
    back, which needs no shuffle when there are few enough to broadcast.
    """
    counts_df = df.groupBy(*by, column).agg(count("*").alias("_rows"))
    totals_df = running_totals(counts_df, [desc_nulls_last(column)], ["_rows"], by)
    ranks_df = totals_df.select(
        *by, column, "_rows", percent_rank_from_totals("_rows").alias(name)
    )
    return look_up(df, ranks_df, [*by, column], weight="_rows")
