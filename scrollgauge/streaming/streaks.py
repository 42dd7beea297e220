"""Early detection of users with heavy reels usage on consecutive days.

Every run of heavy-usage days is stored, regardless of length. Each micro-batch appends the runs
found in its own records without reading stored data. On read, the streak table merges each user's
adjacent or overlapping runs and returns those that meet the minimum length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from scrollgauge import tables
from scrollgauge.functions.numbers import exceeds
from scrollgauge.schema import HEAVY_REELS_MINUTES, REELS_MINUTES
from scrollgauge.sources.folding import Folding
from scrollgauge.sources.warehouse import Warehouse
from scrollgauge.streaming.runner import start_foreach_batch_stream

STREAK_DAYS = 3

_PEAK = "peak_reels_minutes"

# Gaps and islands: a run begins a new streak if it starts more than one day after the latest
# end date of the user's earlier runs.
_MERGE_RUNS_SQL = f"""
SELECT user_id, min(start_date) AS start_date, max(end_date) AS end_date, max({_PEAK}) AS {_PEAK}
FROM (
    SELECT *, count_if(datediff(start_date, reached) > 1) OVER (
        PARTITION BY user_id ORDER BY start_date, end_date) AS streak_no
    FROM (
        SELECT *, max(end_date) OVER (
            PARTITION BY user_id ORDER BY start_date, end_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
        FROM {{rows}}))
GROUP BY user_id, streak_no
"""


def filter_heavy_records(
    arrivals: DataFrame, minutes: float = HEAVY_REELS_MINUTES
) -> DataFrame:
    """Return arrivals with a user ID, a date and over ``minutes`` of reels as one-day runs."""
    day = col("activity_date")
    reels = col(REELS_MINUTES)
    heavy_df = arrivals.filter(
        col("user_id").isNotNull() & day.isNotNull() & exceeds(reels, minutes)
    )
    return heavy_df.select(
        "user_id", day.alias("start_date"), day.alias("end_date"), reels.alias(_PEAK)
    )


def deduplicate_runs(runs_df: DataFrame) -> DataFrame:
    """Deduplicate runs, keeping the peak minutes. This limits skew to one row per user and day."""
    return runs_df.groupBy("user_id", "start_date", "end_date").agg(
        F.max(_PEAK).alias(_PEAK)
    )


def _streak_merge_spec(days: int) -> Folding:
    length_expr = "datediff(end_date, start_date) + 1"
    columns = f"user_id, start_date, end_date, {length_expr} AS streak_days, {_PEAK}"
    streaks_sql = f"SELECT {columns} FROM {{rows}} WHERE {length_expr} >= {days:d}"
    return Folding(["user_id"], _MERGE_RUNS_SQL, streaks_sql)


def start_heavy_reels_streaks(
    warehouse: Warehouse,
    arrivals: DataFrame,
    *,
    minutes: float = HEAVY_REELS_MINUTES,
    days: int = STREAK_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Update the streak table from a stream. A late record may extend a streak or merge two.

    Once any arrival exceeds the threshold, its day stays flagged even if a correction is lower.
    """
    heavy_df = filter_heavy_records(arrivals, minutes)
    merge_spec = _streak_merge_spec(days)
    table = warehouse.folding(tables.HEAVY_STREAKS, heavy_df.schema, merge_spec)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        table.append(merge_spec.combined(deduplicate_runs(batch_df)), batch_id)

    return start_foreach_batch_stream(
        heavy_df, warehouse, tables.HEAVY_STREAKS, process_batch, every
    )


def read_streaks(warehouse: Warehouse) -> DataFrame:
    """Read the streaks of heavy reels usage."""
    return warehouse.read(tables.HEAVY_STREAKS)
