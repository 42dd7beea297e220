"""End-to-end build from CSV files to predictions, with support for resuming interrupted runs."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, lit

from scrollgauge import tables
from scrollgauge.figures import log_metrics
from scrollgauge.functions.codes import is_high
from scrollgauge.operators.cleaning import DEFAULT_RULES, CleaningRules
from scrollgauge.operators.reshape import union_with_source
from scrollgauge.operators.tiers import DEFAULT_LIMITS, TierLimits
from scrollgauge.plans import gold
from scrollgauge.plans.bronze import ingest_csv
from scrollgauge.plans.modelling import DEFAULT_MODELS, ModelSettings, build_models
from scrollgauge.plans.silver import build_silver
from scrollgauge.schema import TIER
from scrollgauge.sources.scratch import scratch_scope
from scrollgauge.sources.warehouse import Warehouse

# Stages in execution order, each mapped to the last table it writes.
STAGES = {
    "bronze": tables.BRONZE,
    "silver": tables.SILVER,
    "summaries": tables.USER_ENGAGEMENT,
    "segmentation": tables.SEGMENTATION,
    "enrichment": tables.USER_ENGAGEMENT,
    "countries": tables.COUNTRY_ENGAGEMENT,
    "models": tables.PREDICTIONS,
}


@dataclass(frozen=True)
class BuildSettings:
    """Ingestion, cleaning, tier and model settings. ``ingest`` is one of the bronze loaders."""

    ingest: Callable[..., DataFrame] = ingest_csv
    rules: CleaningRules = DEFAULT_RULES
    limits: TierLimits = DEFAULT_LIMITS
    models: ModelSettings = DEFAULT_MODELS


DEFAULT_SETTINGS = BuildSettings()


def run_build(
    spark: SparkSession,
    csv_path: str,
    warehouse_root: str,
    *,
    namespace: str | None = None,
    settings: BuildSettings = DEFAULT_SETTINGS,
    until: str = "models",
    resume: bool = False,
) -> Warehouse:
    """Run the stages up to and including ``until``, overwriting their existing tables.

    Each stage tags its output with the build id. With ``resume``, the most recently started build
    continues from the first stage that has no completed table with that id. A partially written
    table, or one left by an older build, is therefore never treated as complete.
    """
    if until not in STAGES:
        raise ValueError(f"Unknown stage {until!r}; the stages are {', '.join(STAGES)}")
    warehouse = Warehouse.open(spark, warehouse_root, namespace)
    build_id = (resume and _last_build_id(warehouse)) or uuid.uuid4().hex
    stage_runners = _get_stage_runners(warehouse, csv_path, settings, build_id)

    up_to_date = resume
    for stage, table in STAGES.items():
        tag = f"{build_id}.{stage}"
        up_to_date = up_to_date and _is_stage_complete(warehouse, table, tag)
        log_metrics("build", stage=stage, build_id=build_id, reused=up_to_date)
        if not up_to_date:
            with scratch_scope(spark):
                stage_runners[stage](tag)
        if stage == until:
            break
    return warehouse


def _get_stage_runners(
    warehouse: Warehouse, csv_path: str, settings: BuildSettings, build_id: str
) -> dict[str, Callable[[str], DataFrame]]:
    read = warehouse.read
    return {
        "bronze": lambda tag: settings.ingest(warehouse, csv_path, tag=tag),
        "silver": lambda tag: build_silver(
            warehouse, read(tables.BRONZE), settings.rules, tag
        ),
        "summaries": lambda tag: gold.build_user_engagement(
            warehouse, read(tables.SILVER), tag
        ),
        "segmentation": lambda tag: gold.build_segmentation(
            warehouse, settings.limits, tag
        ),
        "enrichment": lambda tag: gold.enrich_user_engagement(warehouse, tag),
        "countries": lambda tag: gold.build_country_engagement(warehouse, tag),
        "models": lambda tag: build_models(warehouse, settings.models, build_id, tag),
    }


def _last_build_id(warehouse: Warehouse) -> str | None:
    latest = next(warehouse.folder(tables.BRONZE).begun(), None)
    build_id, _, stage = latest.tag.partition(".") if latest else (None, None, None)
    return build_id if stage == "bronze" else None


def _is_stage_complete(warehouse: Warehouse, table: str, tag: str) -> bool:
    """Check that the stage finished and its table's current version belongs to the same build."""
    folder = warehouse.folder(table)
    current = folder.current()
    same_build = (
        current is not None and current.tag.partition(".")[0] == tag.partition(".")[0]
    )
    return same_build and any(folder.finished(tag))


def table_inventory(warehouse: Warehouse) -> DataFrame:
    """Count rows, distinct users and High-tier rows in each existing build table.

    A metric is null if the table does not have the column it counts.
    """

    def compute_metrics(df: DataFrame) -> DataFrame:
        null_metric = lit(None).cast("bigint")
        user_count = (
            count_distinct("user_id") if "user_id" in df.columns else null_metric
        )
        high_count = count_if(is_high()) if TIER in df.columns else null_metric
        return df.agg(
            count("*").alias("row_count"),
            user_count.alias("distinct_users"),
            high_count.alias("high_tier_rows"),
        )

    names = filter(
        warehouse.exists, dict.fromkeys([*STAGES.values(), tables.FEATURE_IMPORTANCE])
    )
    return union_with_source(
        {name: compute_metrics(warehouse.read(name)) for name in names}, "table_name"
    )
