"""Test warehouse maintenance jobs: tier history updates and erasure of underage accounts."""

from dataclasses import replace

import pyarrow.parquet as pq

from scrollgauge import tables
from scrollgauge.models.examples import prepare_examples
from scrollgauge.models.store import ModelStore
from scrollgauge.models.training import RISK_FOREST, fit
from scrollgauge.operators.cleaning import clean_usage
from scrollgauge.operators.features import BINARY
from scrollgauge.plans import erasure
from scrollgauge.plans.erasure import erase_underage, superseded_folders
from scrollgauge.plans.gold import build_gold
from scrollgauge.plans.history import snapshot_days, update_tier_history
from scrollgauge.plans.modelling import (
    RISK_MODEL,
    release_risk_model,
    write_predictions,
)
from scrollgauge.plans.silver import build_silver
from scrollgauge.queries import layers_sql, trends_sql
from tests import made_up
from tests.made_up import make_record
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_local_path,
    get_physical_plan,
    collect_sorted_rows,
    count_parquet_rows,
)


def test_incremental_tier_history_updates_preserve_closed_rows(
    spark, warehouse, tmp_path
):
    records = made_up.generate_edge_case_records(
        500, seed=7, days=(0, 10, 40, 100, 130)
    )
    silver_df = clean_usage(made_up.frame(spark, records))
    closed_rows = set()
    for snapshot_date in snapshot_days(silver_df):
        history_df = update_tier_history(warehouse, silver_df, [snapshot_date])
        assert closed_rows <= (
            closed_rows := set(
                collect_sorted_rows(history_df.filter("valid_to IS NOT NULL"))
            )
        )
    negated_scores_df = silver_df.withColumn(
        "user_engagement_score", -silver_df.user_engagement_score
    )
    rerun_df = update_tier_history(warehouse, negated_scores_df)
    assert closed_rows
    assert_matches_sql(
        rerun_df, trends_sql.TIER_HISTORY, made_up.write_data_folder(tmp_path, records)
    )


def test_erasure_matches_rebuild_and_purges_underage_users_from_files(
    spark, warehouse, tmp_path
):
    underage_ids = set(range(0, 200, 7))
    records = [
        *made_up.generate_correlated_records(range(200), seed=0),
        *(
            make_record(user_id=user_id, age=1 + user_id % 12)
            for user_id in underage_ids
        ),
        *(
            make_record(user_id=user_id, age=age)
            for user_id in (1, None)
            for age in (-1, 0, 13, None)
        ),
    ]
    retained_records = [
        record for record in records if record["user_id"] not in underage_ids
    ]
    records.append(make_record(user_id=None, age=12))
    bronze_df = warehouse.replace(tables.BRONZE, made_up.frame(spark, records))
    silver_df = build_silver(warehouse, bronze_df)
    build_gold(warehouse, silver_df)
    update_tier_history(warehouse, silver_df)
    examples = prepare_examples(warehouse.read(tables.SEGMENTATION), BINARY)
    model = fit(replace(RISK_FOREST, num_trees=3), examples.train)
    release_risk_model(warehouse, model, examples.rows.filter("user_id = 7"))
    predictions = collect_sorted_rows(write_predictions(warehouse, examples.rows))

    data_dir = made_up.write_data_folder(tmp_path, retained_records)
    for rows_before, users_before in (
        (len(records), 200),
        (len(retained_records), 200 - len(underage_ids)),
    ):
        audit_by_table = {
            row.table_name: row[1:] for row in erase_underage(warehouse).collect()
        }
        expected_counts = (
            rows_before,
            len(retained_records),
            users_before,
            200 - len(underage_ids),
        )
        assert len(audit_by_table) == 6
        assert (
            audit_by_table[tables.BRONZE]
            == audit_by_table[tables.SILVER]
            == (*expected_counts, None, None)
        )
        for table_name, sql in [
            (tables.SILVER, layers_sql.CLEAN_RECORDS),
            (tables.SEGMENTATION, layers_sql.RISK_SEGMENTATION),
            (tables.USER_ENGAGEMENT, layers_sql.ENRICHED_USERS),
            (tables.COUNTRY_ENGAGEMENT, layers_sql.COUNTRY_ENGAGEMENT),
        ]:
            assert_matches_sql(warehouse.read(table_name), sql, data_dir)
        retained_predictions = [
            row for row in predictions if row[0] not in underage_ids
        ]
        assert_same_rows(warehouse.read(tables.PREDICTIONS), retained_predictions)

    assert not superseded_folders(warehouse)
    for path in to_local_path(warehouse.root).rglob("*.parquet"):
        assert not underage_ids & set(
            pq.read_table(path).to_pydict().get("user_id", ())
        )
    store = ModelStore.of(warehouse)
    assert (
        count_parquet_rows(
            store.root + f"/{RISK_MODEL}/versions/v00000001-model/example"
        )
        == 0
    )
    assert store.example(RISK_MODEL).isEmpty() and store.load(RISK_MODEL)


def test_erasing_few_accounts_scans_table_once(
    spark, warehouse, as_if_large, monkeypatch
):
    records = [make_record(user_id=user_id) for user_id in (1, 1, 2, 2, None, None)]
    bronze_df = warehouse.replace(tables.BRONZE, made_up.frame(spark, records))
    accounts_df = spark.range(1, 2).toDF("user_id")
    expected_df = made_up.frame(spark, records[2:])
    broadcast_join_df = erasure._exclude_accounts(bronze_df, accounts_df)
    assert get_physical_plan(broadcast_join_df).count(
        "FileScan"
    ) == 1 and "hashpartitioning" not in get_physical_plan(broadcast_join_df)
    assert_same_rows(broadcast_join_df, expected_df)

    monkeypatch.setattr(erasure, "MOST_BROADCAST_ACCOUNTS", 0)
    shuffle_join_df = erasure._exclude_accounts(bronze_df, accounts_df)
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert_same_rows(shuffle_join_df, expected_df)
