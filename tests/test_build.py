"""End-to-end tests for the batch build: reruns, failure recovery and incremental merges."""

from dataclasses import replace

import pytest

from scrollgauge import tables
from scrollgauge.models.store import ModelStore
from scrollgauge.operators.summaries import (
    record_count,
    summarize_users,
    select_summary_inputs,
)
from scrollgauge.plans import gold
from scrollgauge.plans.bronze import ingest_checked_csv, ingest_csv_by_name
from scrollgauge.plans.build import STAGES, BuildSettings, run_build, table_inventory
from scrollgauge.plans.incremental import merge_delivery, read_running_summaries
from scrollgauge.plans.modelling import DEFAULT_MODELS, RISK_MODEL, ModelSettings
from scrollgauge.queries import layers_sql
from scrollgauge.queries.inputs import read_input
from scrollgauge.sources import files
from tests import made_up
from tests.made_up import write_csv_export
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_local_path,
    collect_sorted_rows,
    count_parquet_rows,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    replace(DEFAULT_MODELS.tier_forest, num_trees=3),
    replace(DEFAULT_MODELS.risk_boosting, num_trees=3),
    replace(DEFAULT_MODELS.risk_forest, num_trees=3),
)


def test_rebuild_produces_same_tables(spark, tmp_path):
    csv_dir, data_dir = write_csv_export(tmp_path, seed=1)
    root = str(tmp_path / "warehouse")
    settings = BuildSettings(models=SMALL_MODEL_SETTINGS)
    warehouse = run_build(spark, csv_dir, root, settings=settings)
    inventory = collect_sorted_rows(table_inventory(warehouse))
    predictions = collect_sorted_rows(warehouse.read(tables.PREDICTIONS))
    assert len(inventory) == 7 and predictions

    run_build(spark, csv_dir, root, settings=settings)
    assert_same_rows(table_inventory(warehouse), inventory)
    assert_same_rows(warehouse.read(tables.PREDICTIONS), predictions)
    assert_matches_sql(
        warehouse.read(tables.USER_ENGAGEMENT), layers_sql.ENRICHED_USERS, data_dir
    )
    assert warehouse.read(tables.TRAINING_RUNS).count() == 6


def test_build_without_complete_rows_does_not_promote_model(spark, tmp_path, reported):
    root = str(tmp_path / "warehouse")
    settings = BuildSettings(models=SMALL_MODEL_SETTINGS)
    null_age_lines = [
        made_up.csv_line(made_up.make_record(user_id=user_id, age=None))
        for user_id in range(20)
    ]
    null_age_dir = made_up.write_csv(
        tmp_path / "ageless" / "a.csv", [made_up.HEADER, *null_age_lines]
    )
    for csv_dir in (write_csv_export(tmp_path, seed=1).csv_dir, null_age_dir):
        warehouse = run_build(spark, csv_dir, root, settings=settings)
    assert ModelStore.of(warehouse).resolve(RISK_MODEL, "prod") == 1
    [rejection] = reported()["promotion refused"]
    assert (rejection["version"], rejection["prod_version"]) == (2, 1)
    assert "no complete rows" in rejection["reason"]


@pytest.mark.parametrize("ingest", [ingest_checked_csv, ingest_csv_by_name])
def test_build_cleans_up_temp_directories(spark, tmp_path, ingest):
    checkpoint_dir = to_local_path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.rglob("*"))
    settings = BuildSettings(ingest, models=SMALL_MODEL_SETTINGS)
    run_build(
        spark,
        write_csv_export(tmp_path, seed=1).csv_dir,
        str(tmp_path / "root"),
        settings=settings,
    )
    assert set(checkpoint_dir.rglob("*")) <= paths_before


@pytest.mark.parametrize("stage", ["bronze", "summaries", "segmentation", "enrichment"])
def test_interrupted_rebuild_resumes_from_failed_stage(
    spark, tmp_path, monkeypatch, reported, stage
):
    root = str(tmp_path / "warehouse")
    run_build(
        spark, write_csv_export(tmp_path / "old", seed=2)[0], root, until="countries"
    )
    csv_dir, data_dir = write_csv_export(tmp_path / "new", seed=3)
    write_text = files.write_text

    def fail_on_stage_marker(spark, path, text=""):
        if f".{stage}/" in path:
            raise InterruptedError
        write_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", fail_on_stage_marker)
        run_build(spark, csv_dir, root, until="countries")

    # A different namespace simulates a new session, which must recover its state from storage.
    source = csv_dir if stage == "bronze" else str(tmp_path / "gone")
    warehouse = run_build(
        spark,
        source,
        root,
        namespace=f"resumed_{stage}",
        until="countries",
        resume=True,
    )
    countries_df = warehouse.read(tables.COUNTRY_ENGAGEMENT)
    assert_matches_sql(countries_df, layers_sql.COUNTRY_ENGAGEMENT, data_dir)
    reused_stages = [event["stage"] for event in reported()["build"] if event["reused"]]
    assert reused_stages == [*STAGES][: [*STAGES].index(stage)]


def test_gold_steps_are_idempotent_on_enriched_table(spark, warehouse, awkward_dir):
    gold.build_gold(warehouse, select_summary_inputs(read_input(spark, awkward_dir)))
    segmented_df = gold.build_segmentation(warehouse)
    enriched_df = gold.enrich_user_engagement(warehouse)
    assert_matches_sql(segmented_df, layers_sql.RISK_SEGMENTATION, awkward_dir)
    assert_matches_sql(enriched_df, layers_sql.ENRICHED_USERS, awkward_dir)


def test_incremental_merge_is_idempotent_and_matches_full_rebuild(spark, warehouse):
    records = made_up.generate_edge_case_records(300, seed=6)
    deliveries = {
        "a": records[:200],
        "a-1": [],
        "b": records[200:201],
        "c": records[201:],
    }
    merge_results = [
        merge_delivery(warehouse, made_up.frame(spark, deliveries[name]), name)
        for name in ("a", "a-1", "b", "a", "c", "c")
    ]
    assert merge_results == [True, True, True, False, True, False]
    rebuilt_df = summarize_users(
        select_summary_inputs(made_up.frame(spark, records)), record_count()
    )
    assert_same_rows(read_running_summaries(warehouse), rebuilt_df)


def test_small_deliveries_do_not_rewrite_stored_summaries(spark, warehouse):
    merge_delivery(
        warehouse,
        made_up.frame(spark, made_up.generate_correlated_records(range(2000), 0)),
        "all",
    )
    for user_id in range(17):
        merge_delivery(
            warehouse,
            made_up.frame(spark, [made_up.make_record(user_id=user_id)]),
            str(user_id),
        )
    assert count_parquet_rows(warehouse.root) <= 2000 + 3 * 17
