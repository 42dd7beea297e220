"""Incremental daily usage metrics per country, with late records counted on their activity date.

Exact distinct user counts with unbounded lateness would require unbounded streaming state, so the
users seen on each day are tracked in a table instead. Each micro-batch appends its new users to
that table, and adds their count and its partial sums to the daily table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from scrollgauge import tables
from scrollgauge.functions.dates import utc_date
from scrollgauge.operators.cleaning import DEFAULT_RULES, CleaningRules
from scrollgauge.operators.joins import join_null_safe
from scrollgauge.operators.summaries import (
    partial_mean_aggs,
    final_mean_exprs,
    record_count,
)
from scrollgauge.schema import USAGE_MEANS
from scrollgauge.sources.folding import Folding
from scrollgauge.sources.scratch import materialized
from scrollgauge.sources.warehouse import Warehouse
from scrollgauge.streaming.runner import (
    drop_orphaned_tables,
    start_foreach_batch_stream,
)

DAY = "activity_date"

# A record is on time if it is received at most this many days after its activity date.
ON_TIME_DAYS = 1

_COUNTRY_DAY = (DAY, "country")
_KEYS = (*_COUNTRY_DAY, "user_id")
_MEANS = ("avg_daily_minutes", "avg_reels_time")


def user_day_totals(
    arrivals: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute counts and sums per day, country and user, excluding rows with a null date."""
    is_late = datediff(utc_date(col("received_ts")), DAY) > ON_TIME_DAYS
    means = {mean: rules.cleaned(USAGE_MEANS[mean]) for mean in _MEANS}
    return (
        arrivals.filter(col(DAY).isNotNull())
        .groupBy(*_KEYS)
        .agg(
            record_count(),
            count_if(is_late).alias("late_records"),
            *partial_mean_aggs(means),
        )
    )


def find_new_users(totals_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Return the (day, country, user) keys from :func:`user_day_totals` not yet in ``seen_df``.

    Only the matching days of ``seen_df`` are read, and they are not shuffled if ``totals_df`` is small.
    """
    users_df = totals_df.select(*_KEYS).filter(col("user_id").isNotNull())
    days = [
        day for (day,) in users_df.select(col(DAY).cast("string")).distinct().collect()
    ]
    pruned_seen_df = seen_df.filter(
        col(DAY).isin([lit(day).cast("date") for day in days])
    )
    existing_users_df = join_null_safe(pruned_seen_df, users_df, _KEYS, "left_semi")
    return join_null_safe(users_df, existing_users_df, _KEYS, "left_anti")


def country_day_totals(totals_df: DataFrame, new_users_df: DataFrame) -> DataFrame:
    """Aggregate :func:`user_day_totals` and their new users into increments per day and country."""
    user_counts_df = new_users_df.withColumn("total_users", lit(1))
    combined_df = totals_df.withColumn("total_users", lit(0)).unionByName(
        user_counts_df, allowMissingColumns=True
    )
    sum_exprs = (
        F.sum(column).alias(column) for column in combined_df.drop(*_KEYS).columns
    )
    return combined_df.groupBy(*_COUNTRY_DAY).agg(*sum_exprs)


def start_daily_country_usage(
    warehouse: Warehouse,
    arrivals: DataFrame,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream into the daily table. Resends and corrections are not deduplicated."""
    spark = warehouse.spark
    totals_template = user_day_totals(arrivals, rules)
    users_template = totals_template.select(*_KEYS)
    daily_template = country_day_totals(totals_template, users_template)
    output_exprs = [
        "record_count",
        "total_users",
        "late_records",
        *final_mean_exprs(_MEANS),
    ]
    merge_spec = Folding.sums(_COUNTRY_DAY, daily_template.columns, output_exprs)

    drop_orphaned_tables(warehouse, tables.DAILY_COUNTRY_USAGE, tables.DAILY_USERS)
    users_table = warehouse.folding(
        tables.DAILY_USERS, users_template.schema, Folding(_KEYS)
    )
    daily_table = warehouse.folding(
        tables.DAILY_COUNTRY_USAGE, daily_template.schema, merge_spec
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with (
            materialized(user_day_totals(batch_df, rules), spark) as totals_df,
            materialized(
                find_new_users(totals_df, warehouse.read(tables.DAILY_USERS)), spark
            ) as new_users_df,
        ):
            # Write users last, so a retry after a failure between the writes finds the same new users.
            daily_table.append(country_day_totals(totals_df, new_users_df), batch_id)
            users_table.append(new_users_df, batch_id)

    return start_foreach_batch_stream(
        arrivals, warehouse, tables.DAILY_COUNTRY_USAGE, process_batch, every
    )


def read_daily_country_usage(warehouse: Warehouse) -> DataFrame:
    """Read the usage metrics per day and country."""
    return warehouse.read(tables.DAILY_COUNTRY_USAGE)
