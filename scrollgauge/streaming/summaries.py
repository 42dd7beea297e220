"""Streaming aggregation of user summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrollgauge import tables
from scrollgauge.operators.cleaning import DEFAULT_RULES, CleaningRules
from scrollgauge.operators.summaries import (
    record_count,
    summarize_users,
    select_summary_inputs,
)
from scrollgauge.schema import SUMMARY_KEYS
from scrollgauge.sources.folding import Folding
from scrollgauge.sources.warehouse import Warehouse
from scrollgauge.streaming.runner import start_foreach_batch_stream


def start_user_summary(
    warehouse: Warehouse,
    arrivals: DataFrame,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Aggregate a stream into the same summaries as the batch job, including all late records.

    Spark's state store holds one row of running sums per summary, and each micro-batch writes
    only the summaries it updates.
    """
    summaries_df = summarize_users(
        select_summary_inputs(arrivals, "received_ts", rules=rules),
        record_count(),
        F.max("received_ts").alias("last_received_ts"),
    )
    merge_spec = Folding.latest(SUMMARY_KEYS, ["record_count"])
    table = warehouse.folding(tables.LIVE_SUMMARY, summaries_df.schema, merge_spec)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not table.append(batch_df, batch_id):
            # Every batch must be evaluated to update the state store, even if already written.
            batch_df.write.format("noop").mode("append").save()

    return start_foreach_batch_stream(
        summaries_df, warehouse, tables.LIVE_SUMMARY, process_batch, every
    )


def read_live_summaries(warehouse: Warehouse) -> DataFrame:
    """Read the summaries of all arrivals so far, with ``record_count`` and ``last_received_ts``."""
    return warehouse.read(tables.LIVE_SUMMARY)
