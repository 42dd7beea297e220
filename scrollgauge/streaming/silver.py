"""Upsert of the latest cleaned record per user and day, deduplicating resends and corrections.

Each micro-batch appends its latest record per key, however old the activity date, and the table
resolves the latest across batches on read. The table is the stream's only state.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from scrollgauge import tables
from scrollgauge.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_usage
from scrollgauge.sources.folding import Folding
from scrollgauge.sources.warehouse import Warehouse
from scrollgauge.streaming.runner import (
    drop_orphaned_tables,
    start_foreach_batch_stream,
)

_LATEST = Folding.latest(
    keys=("activity_date", "user_id"), order=("received_ts", "arrival_id")
)


def get_latest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return the latest arrival per user and day, deduplicating map-side before the shuffle."""
    return _LATEST.combined(arrivals)


def start_silver_upsert(
    warehouse: Warehouse,
    arrivals: DataFrame,
    *,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a stream of arrivals. Rows with a null user ID or date are quarantined unchanged."""
    has_keys = col("user_id").isNotNull() & col("activity_date").isNotNull()
    drop_orphaned_tables(warehouse, tables.LATEST_USAGE, tables.ARRIVAL_QUARANTINE)
    append_only_spec = Folding(["arrival_id"])
    quarantine_table = warehouse.folding(
        tables.ARRIVAL_QUARANTINE, arrivals.schema, append_only_spec
    )
    usage_table = warehouse.folding(
        tables.LATEST_USAGE, clean_usage(arrivals, rules).schema, _LATEST
    )

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not (missing_keys_df := batch_df.filter(~has_keys)).isEmpty():
            quarantine_table.append(missing_keys_df, batch_id)
        usage_table.append(
            clean_usage(get_latest_arrivals(batch_df.filter(has_keys)), rules), batch_id
        )

    return start_foreach_batch_stream(
        arrivals, warehouse, tables.LATEST_USAGE, process_batch, every
    )


def read_latest_usage(warehouse: Warehouse) -> DataFrame:
    """Read the latest record per user and day, with the same columns as the arrival log."""
    return warehouse.read(tables.LATEST_USAGE)
