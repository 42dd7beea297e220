"""Silver and gold jobs. Each writes to an empty warehouse and returns its output table."""

from pyspark.sql import DataFrame, SparkSession

from scrollgauge import tables
from scrollgauge.operators.summaries import select_summary_inputs
from scrollgauge.plans import gold
from scrollgauge.plans.bronze import ingest_validated_lines
from scrollgauge.plans.silver import build_silver
from scrollgauge.queries.inputs import ARRIVALS, CSV_LINES, RECORDS, read_input
from scrollgauge.sources.warehouse import Warehouse


def _warehouse_with_summaries(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    gold.build_user_engagement(
        warehouse, select_summary_inputs(read_input(spark, data_dir))
    )
    return warehouse


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV lines into bronze and return malformed lines with their rejection reasons."""
    return ingest_validated_lines(
        Warehouse.scratch(spark), read_input(spark, data_dir, CSV_LINES)
    )


def silver_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flags, normalize categories and set out-of-range values to null in every record."""
    return build_silver(Warehouse.scratch(spark), read_input(spark, data_dir))


def gold_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored silver table into per-user usage means and engagement scores."""
    warehouse = Warehouse.scratch(spark)
    silver = build_silver(warehouse, read_input(spark, data_dir))
    return gold.build_user_engagement(warehouse, silver)


def gold_risk_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary with its exact global percentile and risk tier."""
    return gold.build_segmentation(_warehouse_with_summaries(spark, data_dir))


def gold_tier_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the user engagement table with risk tiers joined on user ID."""
    warehouse = _warehouse_with_summaries(spark, data_dir)
    gold.build_segmentation(warehouse)
    return gold.enrich_user_engagement(warehouse)


def gold_country_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full gold stage and return the country table, sorted by descending risk."""
    return gold.build_gold(
        Warehouse.scratch(spark), select_summary_inputs(read_input(spark, data_dir))
    )


def gold_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold from the records, then the arrivals, and return the segmentation.

    Both builds use the same warehouse, and the second fully overwrites the first.
    """
    warehouse = Warehouse.scratch(spark)
    for input_name in (RECORDS, ARRIVALS):
        gold.build_gold(
            warehouse, build_silver(warehouse, read_input(spark, data_dir, input_name))
        )
    return warehouse.read(tables.SEGMENTATION)
