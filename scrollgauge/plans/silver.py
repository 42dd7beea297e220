"""Silver layer: one cleaned row per bronze record."""

from pyspark.sql import DataFrame

from scrollgauge import tables
from scrollgauge.figures import log_metrics
from scrollgauge.operators.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    clean_usage,
    restore_types,
)
from scrollgauge.reports.audits import range_profile
from scrollgauge.sources.folders import DEFAULT_TAG
from scrollgauge.sources.warehouse import Warehouse


def build_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    tag: str = DEFAULT_TAG,
) -> DataFrame:
    """Overwrite silver and its schema, log row counts and value ranges, and return the table."""
    cleaned = clean_usage(restore_types(bronze), rules)
    silver = warehouse.replace(tables.SILVER, cleaned, overwrite_schema=True, tag=tag)
    ranges = range_profile(silver).first().asDict()
    log_metrics(
        "silver", bronze_rows=bronze.count(), silver_rows=silver.count(), **ranges
    )
    return silver
