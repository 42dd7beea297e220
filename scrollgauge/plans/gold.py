"""Gold layer: user summaries, risk tiers and reporting tables.

Each step reads the previous step's stored output and returns the table it writes.
"""

from pyspark.sql import DataFrame

from scrollgauge import tables
from scrollgauge.figures import log_metrics, count_rows_by_class
from scrollgauge.operators.enrichment import attach_tiers
from scrollgauge.operators.summaries import summarize_users
from scrollgauge.operators.tiers import DEFAULT_LIMITS, TierLimits, segment_users
from scrollgauge.reports.countries import country_engagement, country_sort_order
from scrollgauge.reports.dashboard import dashboard_cube, prediction_cube
from scrollgauge.schema import TIER
from scrollgauge.sources.folders import DEFAULT_TAG
from scrollgauge.sources.scratch import scratch_scope
from scrollgauge.sources.warehouse import Warehouse


def build_user_engagement(
    warehouse: Warehouse, silver: DataFrame, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Overwrite the user engagement table with summaries of ``silver``. Tiers are added later."""
    summaries = summarize_users(silver)
    stored = warehouse.replace(
        tables.USER_ENGAGEMENT, summaries, overwrite_schema=True, tag=tag
    )
    log_metrics("user engagement", row_count=stored.count())
    return stored


def read_summaries(warehouse: Warehouse) -> DataFrame:
    """Read the user engagement summaries, dropping tiers and deduplicating if already enriched."""
    stored = warehouse.read(tables.USER_ENGAGEMENT)
    return stored.drop(TIER).distinct() if TIER in stored.columns else stored


def build_segmentation(
    warehouse: Warehouse, limits: TierLimits = DEFAULT_LIMITS, tag: str = DEFAULT_TAG
) -> DataFrame:
    """Rank the stored summaries, then drop and recreate the segmentation table."""
    with scratch_scope(warehouse.spark):
        ranked = segment_users(read_summaries(warehouse), limits)
        warehouse.drop(tables.SEGMENTATION)
        stored = warehouse.replace(tables.SEGMENTATION, ranked, tag=tag)
    log_metrics("segmentation", rows_per_tier=count_rows_by_class(stored, TIER))
    return stored


def enrich_user_engagement(warehouse: Warehouse, tag: str = DEFAULT_TAG) -> DataFrame:
    """Rewrite the user engagement table with tiers joined on user id. This is idempotent."""
    with scratch_scope(warehouse.spark):
        enriched = attach_tiers(
            read_summaries(warehouse), warehouse.read(tables.SEGMENTATION)
        )
        stored = warehouse.replace(
            tables.USER_ENGAGEMENT, enriched, overwrite_schema=True, tag=tag
        )
    log_metrics("enrichment", rows_per_tier=count_rows_by_class(stored, TIER))
    return stored


def build_country_engagement(warehouse: Warehouse, tag: str = DEFAULT_TAG) -> DataFrame:
    """Rebuild the country table from the enriched users and return it by descending risk."""
    countries = country_engagement(warehouse.read(tables.USER_ENGAGEMENT))
    stored = warehouse.replace(tables.COUNTRY_ENGAGEMENT, countries, tag=tag)
    return stored.orderBy(*country_sort_order())


def build_gold(
    warehouse: Warehouse, silver: DataFrame, limits: TierLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Rebuild the user, segmentation and country tables in order and return the country table."""
    build_user_engagement(warehouse, silver)
    build_segmentation(warehouse, limits)
    enrich_user_engagement(warehouse)
    return build_country_engagement(warehouse)


def build_dashboard_cube(warehouse: Warehouse, tiered: DataFrame) -> DataFrame:
    """Overwrite the cube that backs all filtered dashboard visuals."""
    return warehouse.replace(tables.DASHBOARD_CUBE, dashboard_cube(tiered))


def build_prediction_cube(warehouse: Warehouse) -> DataFrame:
    """Overwrite the cube that backs the model visuals, using only the stored predictions."""
    cube = prediction_cube(warehouse.read(tables.PREDICTIONS))
    return warehouse.replace(tables.PREDICTION_CUBE, cube)
