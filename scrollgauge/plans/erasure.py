"""Erase underage accounts from the build tables.

Tables are replaced rather than updated in place, so erased rows remain in superseded folders.
Those written by this run are deleted immediately. The library does not delete folders from earlier
runs, so erasure is complete only once a retention job has removed the :func:`superseded_folders`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit

from scrollgauge import tables
from scrollgauge.figures import log, log_metrics
from scrollgauge.models.store import ModelStore
from scrollgauge.plans.build import (
    DEFAULT_SETTINGS,
    STAGES,
    BuildSettings,
    table_inventory,
)
from scrollgauge.plans.gold import build_gold
from scrollgauge.plans.silver import build_silver
from scrollgauge.sources.scratch import materialized
from scrollgauge.sources.warehouse import Warehouse

MINIMUM_AGE = 13

# Broadcast up to this many ids to avoid a shuffle and a second scan of the wide tables.
MOST_BROADCAST_ACCOUNTS = 1_000_000

# Maps inventory metrics to their names in the erasure report.
_INVENTORY_METRICS = {
    "row_count": "rows",
    "distinct_users": "users",
    "high_tier_rows": "high_rows",
}


def is_underage() -> Column:
    """Return a predicate for underage raw records. Ages of 0 or less are ignored as placeholders."""
    return coalesce(
        col("age").try_cast("double").between(1, MINIMUM_AGE - 1), lit(False)
    )


def erase_underage(
    warehouse: Warehouse, settings: BuildSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Erase every account with an underage record and return before and after counts per table.

    A record with no user id is removed only if it is itself underage. Silver and gold are rebuilt
    from the remaining records, so tiers are recomputed. The accounts are simply filtered out of
    predictions and tier history, and no model is retrained. Erasure is idempotent and safe to
    retry after an interruption. Incremental and streaming tables have their own sources: erase the
    accounts there, then drop the tables to rebuild them.
    """
    before = _snapshot_inventory(warehouse, "before")
    bronze = warehouse.read(tables.BRONZE)
    accounts = bronze.filter(is_underage()).select("user_id").dropna().distinct()
    with materialized(accounts, warehouse.spark) as underage_ids:
        # Rewrite bronze last: an interrupted erasure can be retried while it still has the ids.
        for name in filter(warehouse.exists, (tables.PREDICTIONS, tables.TIER_HISTORY)):
            tag = warehouse.folder(name).current().tag
            warehouse.replace(
                name, _exclude_accounts(warehouse.read(name), underage_ids), tag=tag
            )
        remaining = _exclude_accounts(bronze, underage_ids).filter(~is_underage())
        bronze = warehouse.replace(tables.BRONZE, remaining)
    build_gold(
        warehouse, build_silver(warehouse, bronze, settings.rules), settings.limits
    )
    ModelStore.of(warehouse).withdraw_examples()

    warehouse.discard_own(superseded_folders(warehouse))
    if stale_folders := superseded_folders(warehouse):
        log.warning(
            "%d superseded folders of earlier runs may still hold erased rows",
            len(stale_folders),
        )
    covered_tables = {*STAGES.values(), tables.TIER_HISTORY}
    untouched_tables = [
        name for name in warehouse.table_names() if name not in covered_tables
    ]
    log_metrics(
        "erasure",
        superseded_folders=len(stale_folders),
        untouched_tables=untouched_tables,
    )
    metric_cols = (
        f"{name}_{suffix}"
        for name in _INVENTORY_METRICS.values()
        for suffix in ("before", "after")
    )
    return before.join(_snapshot_inventory(warehouse, "after"), "table_name").select(
        "table_name", *metric_cols
    )


def superseded_folders(warehouse: Warehouse) -> dict[str, str]:
    """Map each folder that is no longer read to the table or store it belonged to."""
    names = warehouse.table_names(dropped_too=True)
    table_by_folder = {
        folder: name for name in names for folder in warehouse.superseded_folders(name)
    }
    return table_by_folder | dict.fromkeys(
        ModelStore.of(warehouse).superseded_folders(), "models"
    )


def _exclude_accounts(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    user_id = col("user_id").try_cast("bigint")
    erased_ids = accounts.select(user_id.alias("erased"))
    is_erased = user_id == col("erased")
    if accounts.count() <= MOST_BROADCAST_ACCOUNTS:
        return rows.join(broadcast(erased_ids), is_erased, "left_anti")
    retained_with_id = rows.filter(user_id.isNotNull()).join(
        erased_ids, is_erased, "left_anti"
    )
    return retained_with_id.unionByName(rows.filter(user_id.isNull()))


def _snapshot_inventory(warehouse: Warehouse, suffix: str) -> DataFrame:
    """Eagerly collect one row of metrics per table, so the result survives file deletion."""
    renames = {
        metric: f"{name}_{suffix}" for metric, name in _INVENTORY_METRICS.items()
    }
    inventory = table_inventory(warehouse).withColumnsRenamed(renames)
    return warehouse.spark.createDataFrame(inventory.toArrow())
