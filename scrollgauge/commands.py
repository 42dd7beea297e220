"""CLI command handlers. Each returns a DataFrame to display, or None."""

import inspect
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from scrollgauge import tables
from scrollgauge.models.monitoring import weekly_reliability
from scrollgauge.models.store import PROD, ModelStore
from scrollgauge.operators.features import BINARY, filter_complete_rows
from scrollgauge.operators.summaries import summarize_users, select_summary_inputs
from scrollgauge.operators.tiers import get_cutoffs
from scrollgauge.plans import bronze
from scrollgauge.plans.build import BuildSettings, run_build, table_inventory
from scrollgauge.plans.erasure import erase_underage, superseded_folders
from scrollgauge.plans.history import update_tier_history
from scrollgauge.plans.incremental import merge_delivery
from scrollgauge.plans.modelling import RISK_MODEL, ModelSettings, write_predictions
from scrollgauge.queries import (
    audits,
    behaviour,
    countries,
    dashboard,
    estimates,
    frames,
    insights,
    layers,
    storage,
    training,
    trends,
)
from scrollgauge.reports.behaviour import (
    behaviour_profile,
    heavy_reels_lift,
    risk_drivers,
)
from scrollgauge.reports.countries import country_concentration
from scrollgauge.reports.dashboard import (
    dashboard_cube,
    headline_kpis,
    high_risk_watch_time,
    risk_by_age,
    risk_distribution,
)
from scrollgauge.schema import RISK_LABEL, TIER
from scrollgauge.sources.literals import create_df
from scrollgauge.sources.scratch import materialized
from scrollgauge.sources.warehouse import Warehouse
from scrollgauge.streaming.bronze import start_bronze_ingestion
from scrollgauge.streaming.daily import start_daily_country_usage
from scrollgauge.streaming.risk import start_risk_scoring, start_tier_assignment
from scrollgauge.streaming.runner import stream_arrivals
from scrollgauge.streaming.silver import start_silver_upsert
from scrollgauge.streaming.streaks import start_heavy_reels_streaks
from scrollgauge.streaming.summaries import start_user_summary

LOADERS = {
    "by-position": bronze.ingest_csv,
    "by-header": bronze.ingest_csv_by_name,
    "checked": bronze.ingest_checked_csv,
    "inferred": partial(bronze.ingest_csv, schema=None),
}

# Reports that support both ranked tiers and predicted labels.
REPORTS = {
    report.__name__: report
    for report in (
        headline_kpis,
        risk_distribution,
        high_risk_watch_time,
        country_concentration,
        risk_by_age,
        heavy_reels_lift,
        behaviour_profile,
        risk_drivers,
        dashboard_cube,
    )
}

ARRIVAL_STREAMS = {
    "silver": start_silver_upsert,
    "summaries": start_user_summary,
    "daily": start_daily_country_usage,
    "streaks": start_heavy_reels_streaks,
    "tiers": start_tier_assignment,
    "scores": start_risk_scoring,
}
STREAMS = ("bronze", *ARRIVAL_STREAMS)

_QUERY_MODULES = (
    layers,
    storage,
    audits,
    frames,
    dashboard,
    countries,
    behaviour,
    trends,
    estimates,
    training,
    insights,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def build(
    warehouse: Warehouse,
    csv_path: str,
    loader: str,
    until: str,
    resume: bool,
    **model_settings
) -> DataFrame:
    """Build the warehouse from CSV ingestion through predictions, and list its tables."""
    settings = BuildSettings(LOADERS[loader], models=ModelSettings(**model_settings))
    run_build(
        warehouse.spark,
        csv_path,
        warehouse.root,
        namespace=warehouse.namespace,
        settings=settings,
        until=until,
        resume=resume,
    )
    return table_inventory(warehouse)


def merge(warehouse: Warehouse, records_path: str, delivery_id: str) -> None:
    """Merge Parquet records into the running user summaries (idempotent per delivery id)."""
    merge_delivery(warehouse, warehouse.spark.read.parquet(records_path), delivery_id)


def stream(
    warehouse: Warehouse, job: str, landing_path: str, every: str | None
) -> None:
    """Start or resume a streaming job on a landing directory of CSV (bronze) or Parquet files."""
    if job == "bronze":
        start_query = partial(start_bronze_ingestion, warehouse, landing_path)
    else:
        stream_df = stream_arrivals(warehouse.spark, landing_path)
        start_query = partial(ARRIVAL_STREAMS[job], warehouse, stream_df)
    if job == "tiers":
        start_query = partial(
            start_query, get_cutoffs(warehouse.read(tables.SEGMENTATION))
        )
    start_query(every=every).awaitTermination()


def score(warehouse: Warehouse, records_path: str, version: str) -> DataFrame:
    """Score Parquet records with a published model and overwrite the predictions table."""
    resolved_version = ModelStore.of(warehouse).resolve(RISK_MODEL, version)
    records = warehouse.spark.read.parquet(records_path)
    with materialized(
        summarize_users(select_summary_inputs(records)), warehouse.spark
    ) as summaries:
        return write_predictions(
            warehouse,
            filter_complete_rows(BINARY.derive(summaries), BINARY),
            resolved_version,
        )


def monitor(warehouse: Warehouse, records_path: str, version: str) -> DataFrame:
    """Evaluate a published model's weekly reliability on Parquet records."""
    silver = select_summary_inputs(
        warehouse.spark.read.parquet(records_path), "activity_date"
    )
    model = ModelStore.of(warehouse).load(RISK_MODEL, version)
    return weekly_reliability(model, silver).orderBy("week_start")


def history(warehouse: Warehouse) -> DataFrame:
    """Add missing months to the tier history from the silver table."""
    return update_tier_history(warehouse, warehouse.read(tables.SILVER))


def erase(warehouse: Warehouse) -> DataFrame:
    """Erase accounts that reported an age under 13; folders listed by 'superseded' still need deleting."""
    return erase_underage(warehouse)


def promote(warehouse: Warehouse, version: str) -> None:
    """Point the prod alias at a published risk model version, for example to roll back."""
    ModelStore.of(warehouse).set_alias(RISK_MODEL, PROD, version)


def report(warehouse: Warehouse, name: str, predicted: bool) -> DataFrame:
    """Compute a dashboard report from the stored tiers, or from the stored predictions."""
    table, label_column = (
        (tables.PREDICTIONS, RISK_LABEL) if predicted else (tables.SEGMENTATION, TIER)
    )
    return REPORTS[name](warehouse.read(table), label_column)


def show_table(warehouse: Warehouse, name: str) -> DataFrame:
    """Show or export a stored table."""
    return warehouse.read(name)


def list_tables(warehouse: Warehouse) -> DataFrame:
    """List the stored tables with their size, format and location."""
    return warehouse.details()


def list_models(warehouse: Warehouse) -> DataFrame:
    """List the published models and their versions."""
    store = ModelStore.of(warehouse)
    rows = [
        (name, version, version == store.aliased(name, PROD))
        for name in store.names()
        for version in store.versions(name)
    ]
    return create_df(
        warehouse.spark, rows, "model string, version int, is_prod boolean"
    )


def list_superseded(warehouse: Warehouse) -> DataFrame:
    """List folders no longer referenced by any table, for a retention job to remove."""
    rows = [(name, folder) for folder, name in superseded_folders(warehouse).items()]
    return create_df(warehouse.spark, rows, "table_name string, folder string")


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a predefined query on a directory of Parquet tables; no warehouse is needed."""
    return QUERIES[name](spark, data_dir)
