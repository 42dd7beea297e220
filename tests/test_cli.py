"""CLI tests covering builds, reports, scoring and streaming."""

import pytest

from scrollgauge import commands, tables
from scrollgauge.cli import main
from scrollgauge.queries import audits_sql, dashboard_sql, layers_sql
from tests import made_up
from tests.made_up import HEADER, make_arrival, csv_line, make_record
from tests.support import assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Provide a function that runs a CLI command and returns its full output as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "rows")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return made_up.write_csv_export(tmp_path_factory.mktemp("export"), seed=5)


@pytest.fixture(scope="module")
def built(run, export, tmp_path_factory):
    """Run a full build and return the CLI arguments that select its warehouse."""
    warehouse_args = "--warehouse", str(tmp_path_factory.mktemp("built"))
    assert (
        run("build", export.csv_dir, "--score-everyone", *warehouse_args).count() == 7
    )
    return warehouse_args


def test_stored_tables_can_be_listed_and_exported(run, built, export):
    assert tables.TRAINING_RUNS in {
        row.table_name for row in run("tables", *built).collect()
    }
    countries_df = run("show", tables.COUNTRY_ENGAGEMENT, *built)
    assert_matches_sql(countries_df, layers_sql.COUNTRY_ENGAGEMENT, export.data_dir)
    superseded_rows = run("superseded", *built).collect()
    assert tables.USER_ENGAGEMENT in {row.table_name for row in superseded_rows}


def test_reports_read_stored_tiers(run, built, export):
    report_df = run("report", "risk_by_age", *built)
    assert_matches_sql(report_df, dashboard_sql.RISK_BY_AGE, export.data_dir)


@pytest.mark.parametrize("name", commands.REPORTS)
def test_predicted_report_uses_predicted_labels_as_tiers(run, built, name):
    predictions_df = run("show", tables.PREDICTIONS, *built)
    tiers_df = predictions_df.withColumnRenamed(
        "addiction_risk_label", "addiction_risk_level"
    )
    assert_same_rows(
        run("report", name, "--predicted", *built), commands.REPORTS[name](tiers_df)
    )


def test_rescoring_reproduces_stored_predictions(run, built, export):
    predictions_df = run("show", tables.PREDICTIONS, *built)
    main(["promote", "1", *built])
    expected_models = [
        ("risk_forest", 1, True),
        ("tier_forest", 1, False),
        ("risk_boosting", 1, False),
    ]
    assert_same_rows(run("models", *built), expected_models)
    assert_same_rows(
        run("score", f"{export.data_dir}/usage_records.parquet", *built), predictions_df
    )
    with pytest.raises(LookupError):
        main(["promote", "2", *built])


@pytest.mark.parametrize(
    ("job", "table", "rows"),
    [("tiers", tables.ARRIVAL_TIERS, 2), ("summaries", tables.LIVE_SUMMARY, 1)],
)
def test_streaming_table_is_readable_in_new_session(
    run, built, tmp_path, job, table, rows
):
    made_up.write_parquet(
        tmp_path / "1.parquet",
        [make_arrival(1), make_arrival(2)],
        made_up.ARRIVALS_ARROW_SCHEMA,
    )
    main(["stream", job, str(tmp_path), *built])
    assert run("show", table, *built, "--namespace", f"after_{job}").count() == rows


def test_monitor_reports_weekly_accuracy_and_history_is_idempotent(run, built, export):
    weekly_metrics_df = run(
        "monitor", f"{export.data_dir}/usage_records.parquet", *built
    )
    assert weekly_metrics_df.filter("scored_rows > 0 AND accuracy > 0.5").count() > 1
    assert_same_rows(run("history", *built), run("history", *built))


def test_erasure_lists_undeleted_copies_from_earlier_run_as_superseded(run, tmp_path):
    lines = [HEADER, *(csv_line(make_record(user_id=age, age=age)) for age in (12, 13))]
    warehouse_args = "--warehouse", tmp_path / "root"
    csv_dir = made_up.write_csv(tmp_path / "in" / "a.csv", lines)
    run("build", csv_dir, "--until", "silver", *warehouse_args)
    assert {row[1:3] for row in run("erase-underage", *warehouse_args).collect()} == {
        (2, 1)
    }
    superseded_tables = {
        row.table_name for row in run("superseded", *warehouse_args).collect()
    }
    assert superseded_tables == {tables.BRONZE, tables.SILVER}


def test_merge_is_idempotent(run, tmp_path):
    delivery_path = tmp_path / "delivery.parquet"
    warehouse_args = ("--warehouse", str(tmp_path / "root"))
    made_up.write_parquet(
        delivery_path, [make_record(), make_record()], made_up.RECORDS_ARROW_SCHEMA
    )
    for _ in range(2):
        main(["merge", str(delivery_path), "2025-04-01", *warehouse_args])
    assert (
        run("show", tables.RUNNING_SUMMARY, *warehouse_args).first().record_count == 2
    )


@pytest.mark.parametrize(
    ("loader", "rows"),
    [("by-position", 3), ("by-header", 3), ("inferred", 3), ("checked", 1)],
)
def test_build_supports_every_loader(run, tmp_path, loader, rows):
    # Synthetic malformed input: a truncated line and a line with text in numeric columns.
    malformed_lines = [
        "2,Arn",
        csv_line(
            make_record(user_id=3, body_mass_index="n/a", sessions_per_day="many")
        ),
    ]
    csv_dir = made_up.write_csv(
        tmp_path / "in" / "a.csv", [HEADER, csv_line(make_record()), *malformed_lines]
    )
    options = (
        "--loader",
        loader,
        "--until",
        "summaries",
        "--warehouse",
        tmp_path / "root",
    )
    assert {row.row_count for row in run("build", csv_dir, *options).collect()} == {
        rows
    }


def test_query_runs_without_warehouse(run, awkward_dir, capsys):
    profile_df = run("query", "range_profile", awkward_dir)
    assert_matches_sql(profile_df, audits_sql.RANGE_PROFILE, awkward_dir)
    main(["query", "range_profile", awkward_dir])
    assert "min_age" in capsys.readouterr().out


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        query.__doc__.splitlines()[0] in help_text
        for query in commands.QUERIES.values()
    )
