"""Tests for train/test splits, strict feature vectors and the schema report."""

import hashlib
import math
from collections import Counter

import pytest

from scrollgauge.operators.features import IncompleteFeaturesError
from scrollgauge.operators.splits import split_by_user
from scrollgauge.queries import audits, frames, frames_sql, layers_sql
from scrollgauge.queries import inputs_sql as sql
from scrollgauge.sources.literals import create_df
from tests import made_up
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)


def test_user_buckets_match_md5_of_user_id(spark):
    ids = [0, 1, -1, 4000000001, 2**63 - 1, -(2**63)]
    buckets = [
        int(hashlib.md5(f"42:{n}".encode()).hexdigest()[:8], 16) % 100 for n in ids
    ]
    expected = [
        (n, b, "test" if b >= 80 else "train")
        for n, b in zip(ids, buckets, strict=True)
    ]
    users = create_df(spark, zip([*ids, None]), "user_id bigint")
    assert_same_rows(split_by_user(users), [*expected, (None, 0, "train")])


def test_random_split_is_complete_proportional_and_deterministic(
    spark, data_dir, configure, reported
):
    split_df = frames.random_split(spark, data_dir)
    tiers_sql = f"SELECT {sql.KEYS}, addiction_risk_level FROM {sql.TIERED}"
    assert_matches_sql(split_df.drop("split"), tiers_sql, data_dir)

    rows = collect_sorted_rows(split_df)
    for tier in (None, "High", "Medium", "Low"):
        splits = [split for *_, row_tier, split in rows if tier in (None, row_tier)]
        assert abs(splits.count("test") - 0.2 * len(splits)) <= 1 + 2 * math.sqrt(
            len(splits)
        )
    assert reported()["random split"] == [
        {"rows_per_split": Counter(row[-1] for row in rows)}
    ]

    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(frames.random_split(spark, data_dir), rows)


@pytest.mark.parametrize("gap", [{"age": 5}, {"time_on_feed_per_day": math.inf}])
def test_incomplete_vectors_are_skipped_or_raise_in_strict_mode(
    spark, tmp_path, reported, gap
):
    null_key_record = made_up.make_record(user_id=None, country=None, gender=None)
    input_dir = made_up.write_data_folder(
        tmp_path, [null_key_record, made_up.make_record(**gap)]
    )
    assert [
        row.user_id for row in frames.feature_vectors(spark, input_dir).collect()
    ] == [None, None]
    assert reported()["binary features"] == [{"skipped_rows": 1}]
    with pytest.raises(IncompleteFeaturesError):
        frames.feature_vectors(spark, input_dir, strict=True)


def test_schema_report_describes_each_dataset(spark, data_dir):
    datasets = {
        "bronze": "FROM usage_records",
        "silver": layers_sql.CLEAN_RECORDS,
        "multiclass": frames_sql.MULTICLASS_FRAME,
    }
    arrow_to_spark = {
        "int64": "bigint",
        "int32": "int",
        "bool": "boolean",
        "date32": "date",
    }
    expected = []
    for dataset, query in datasets.items():
        table = run_sql(query, data_dir)
        for position, field in enumerate(table.schema, start=1):
            dtype = str(field.type).partition("[")[0]
            null_count = table[field.name].null_count
            expected.append(
                (
                    dataset,
                    field.name,
                    position,
                    arrow_to_spark.get(dtype, dtype),
                    null_count,
                )
            )

    report = audits.schema_report(spark, data_dir).toArrow()
    assert_same_rows(report.drop_columns("nullable"), expected)
    assert all(row["nullable"] for row in report.to_pylist() if row["null_rows"])
