"""Incrementally merge deliveries of new records into summaries without reading stored data.

The table stores an additive sum and count for each mean, and each delivery appends its own partial
aggregates. A merged mean is therefore the mean over all records, not a mean of means.
"""

from pyspark.sql import DataFrame

from scrollgauge import tables
from scrollgauge.figures import log_metrics
from scrollgauge.operators.cleaning import DEFAULT_RULES, CleaningRules
from scrollgauge.operators.summaries import (
    partial_mean_aggs,
    final_mean_exprs,
    record_count,
    select_summary_inputs,
)
from scrollgauge.schema import SUMMARY_KEYS, SUMMARY_MEANS
from scrollgauge.sources.folding import Folding
from scrollgauge.sources.warehouse import Warehouse


def merge_delivery(
    warehouse: Warehouse,
    records: DataFrame,
    delivery_id: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> bool:
    """Aggregate raw ``records`` and upsert them into the running summaries.

    The first delivery creates the table. If ``delivery_id`` has already been merged, this is a
    no-op and returns False.
    """
    totals = (
        select_summary_inputs(records, rules=rules)
        .groupBy(*SUMMARY_KEYS)
        .agg(*partial_mean_aggs(SUMMARY_MEANS), record_count())
    )
    output_exprs = [*final_mean_exprs(SUMMARY_MEANS), "record_count"]
    merge_spec = Folding.sums(SUMMARY_KEYS, totals.columns, output_exprs)
    table = warehouse.folding(tables.RUNNING_SUMMARY, totals.schema, merge_spec)
    is_new = table.append(totals, delivery_id)
    log_metrics("merge", delivery_id=delivery_id, merged_before=not is_new)
    return is_new


def read_running_summaries(warehouse: Warehouse) -> DataFrame:
    """Read the summaries of all records merged so far, including ``record_count``."""
    return warehouse.read(tables.RUNNING_SUMMARY)
