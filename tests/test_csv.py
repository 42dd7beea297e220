"""Tests for the CSV readers. All input is synthetic, and malformed lines are intentional."""

import pytest
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from scrollgauge import tables
from scrollgauge.plans.bronze import ingest_validated_lines, ingest_csv
from scrollgauge.schema import USAGE_SCHEMA
from scrollgauge.sources.csv_files import infer_columns, read_csv
from scrollgauge.sources.csv_layouts import SOURCE_FILE, read_csv_by_name
from scrollgauge.sources.csv_lines import validate_lines, read_lines
from scrollgauge.sources.folders import read_folder
from scrollgauge.streaming.bronze import start_bronze_ingestion
from tests import made_up
from tests.made_up import BLANK_LINES, HEADER, TOO_MANY_FIELDS_LINE, csv_line, write_csv
from tests.support import assert_same_rows, get_physical_plan

THREE_COLUMN_SCHEMA = (
    StructType().add("n", "integer").add("note", "string").add("x", "double")
)
RECORDS = made_up.generate_edge_case_records(200, seed=5)
RECORD_VALUES = [
    [record[name] if record[name] != "" else None for name in USAGE_SCHEMA.names]
    for record in RECORDS
]


@pytest.fixture
def small_blocks(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def test_records_round_trip_across_input_splits(spark, tmp_path, small_blocks):
    csv_dir = write_csv(
        tmp_path / "a b" / "usage.csv", [HEADER, *map(csv_line, RECORDS)]
    )
    assert_same_rows(read_csv(spark, csv_dir, USAGE_SCHEMA), RECORD_VALUES)


def test_malformed_field_does_not_affect_other_fields(spark, tmp_path):
    expected_by_line = {
        '1,"a, \\"b\\"",1e3': (1, 'a, "b"', 1000.0),
        "3.5, keeps  Space ,5d": (None, " keeps  Space ", None),
        '+2,"",-.5,surplus': (2, None, -0.5),
        "7": (7, None, None),
        "#8,null,NaN": (None, "null", float("nan")),
        "n,note,x": (None, "note", None),
    }
    csv_dir = write_csv(tmp_path / "f.csv", ["n,note,x", "", *expected_by_line, "   "])
    assert_same_rows(
        read_csv(spark, csv_dir, THREE_COLUMN_SCHEMA), expected_by_line.values()
    )


def test_unclosed_quote_does_not_consume_next_line(spark, tmp_path):
    csv_dir = write_csv(tmp_path / "f.csv", ["n,note,x", '1,"open,2', "3,closed,4\r"])
    assert_same_rows(
        read_csv(spark, csv_dir, THREE_COLUMN_SCHEMA).select("n", "x"),
        [(1, None), (3, 4.0)],
    )


def test_all_readers_skip_blank_lines_and_tolerate_malformed_lines(
    spark, warehouse, tmp_path
):
    malformed_lines = [
        f"1,a,2{TOO_MANY_FIELDS_LINE}",
        f'2,"a""{TOO_MANY_FIELDS_LINE}",3',
        f'3,"{TOO_MANY_FIELDS_LINE}',
        "\x004,\x00",
        "\t,\\",
    ]
    csv_dir = write_csv(
        tmp_path / "in" / "f.csv", ["n,note,x", *BLANK_LINES, *malformed_lines]
    )
    start_bronze_ingestion(
        warehouse, csv_dir, schema=THREE_COLUMN_SCHEMA
    ).awaitTermination()
    for df in (
        read_csv(spark, csv_dir, THREE_COLUMN_SCHEMA),
        read_csv_by_name(spark, csv_dir, THREE_COLUMN_SCHEMA),
        validate_lines(read_lines(spark, csv_dir), THREE_COLUMN_SCHEMA),
        warehouse.read(tables.BRONZE),
    ):
        expected = [(1, 2.0), (2, 3.0), (3, None), (None, None), (None, None)]
        assert_same_rows(df.select("n", "x"), expected)
    assert_same_rows(
        read_csv(spark, csv_dir).select("n"), zip(["1", "2", "3", "\x004", "\t"])
    )


def test_large_file_is_split_into_partitions_without_shuffle(
    spark, tmp_path, small_blocks
):
    csv_dir = write_csv(tmp_path / "usage.csv", [HEADER, *map(csv_line, RECORDS)])
    df = read_csv(spark, csv_dir, USAGE_SCHEMA)
    assert df.rdd.getNumPartitions() > 4 and "Exchange" not in get_physical_plan(df)


def test_empty_and_duplicate_column_names_are_made_unique(spark, tmp_path):
    csv_dir = write_csv(tmp_path / "f.csv", ["a,,A,b", "1,2,3,4"])
    assert read_csv(spark, csv_dir).first().asDict() == {
        "a": 1,
        "_2": 2,
        "A_3": 3,
        "b": 4,
    }


def test_types_are_inferred_from_every_value(spark, tmp_path):
    columns = {
        "small": (["1", "-2147483648", ""], "int"),
        "large": (["1", "2147483648", "0"], "bigint"),
        "huge": (["1", "9223372036854775808", "0"], "double"),
        "real.number": (["1", "2.5", "NaN"], "double"),
        "day": (["2024-02-29", "", "2025-01-01"], "date"),
        "no day": (["2024-02-29", "2025-01-01", "2025-02-29"], "string"),
        "truth": (["true", "FALSE", "True"], "boolean"),
        "answer": (["Yes", "No", "Yes"], "string"),
        "mixed": (["1", "true", "2025-01-01"], "string"),
        "spaces": (["1", "2", " "], "string"),
        "endless": (["1", "2", "Infinity"], "string"),
        "nothing": (["", "", ""], "string"),
    }
    lines = [
        ",".join(values[row_index] for values, _ in columns.values())
        for row_index in range(3)
    ]
    write_csv(tmp_path / "a.csv", [",".join(columns), *lines[:2]])
    csv_dir = write_csv(tmp_path / "b.csv", ["another,header", lines[2] + ",surplus"])
    expected = [
        (position, name, data_type, sum(map(bool, values)))
        for position, (name, (values, data_type)) in enumerate(columns.items(), start=1)
    ]
    assert_same_rows(infer_columns(spark, csv_dir), expected)
    inferred_df = read_csv(spark, csv_dir)
    assert inferred_df.dtypes == [
        (name, data_type) for _, name, data_type, _ in expected
    ]
    expected_rows = [(1, True), (-(2**31), False), (None, True)]
    assert_same_rows(inferred_df.select("small", "truth"), expected_rows)


def test_read_csv_rejects_inference_without_header_and_complex_types(spark, tmp_path):
    with pytest.raises(ValueError, match="No CSV header"):
        read_csv(spark, str(tmp_path))
    with pytest.raises(ValueError, match="cannot be read as"):
        read_csv(spark, str(tmp_path), StructType.fromDDL("tags array<string>"))


def test_read_by_name_ignores_column_order(spark, tmp_path, small_blocks, as_if_large):
    reordered_columns = [
        f" {name.upper()}" for name in ["extra", *USAGE_SCHEMA.names][::-1]
    ]
    layouts = [USAGE_SCHEMA.names, reordered_columns]
    for index, names in enumerate(layouts):
        lines = [",".join(names), *(csv_line(record, names) for record in RECORDS)]
        write_csv(tmp_path / f"exporter {index}" / "usage.csv", lines)
    mapped_df = read_csv_by_name(spark, str(tmp_path), USAGE_SCHEMA)
    assert_same_rows(mapped_df.drop(SOURCE_FILE), RECORD_VALUES * 2)


def test_missing_columns_are_null_and_first_duplicate_column_is_used(spark, tmp_path):
    write_csv(tmp_path / "a.csv", ['﻿X,"a,b", x ,N', "1.5,ignored,9,2", "oops"])
    csv_dir = write_csv(tmp_path / "b.csv", ["note", "alone,surplus"])
    mapped_df = read_csv_by_name(spark, csv_dir, THREE_COLUMN_SCHEMA)
    assert_same_rows(
        mapped_df.withColumn(SOURCE_FILE, substring_index(SOURCE_FILE, "/", -1)),
        [
            ("a.csv", 2, None, 1.5),
            ("a.csv", None, None, None),
            ("b.csv", None, "alone", None),
        ],
    )


def test_lines_are_numbered_across_input_splits(spark, tmp_path, small_blocks):
    lines_by_file = {
        name: [f"{name} {n}" if n % 9 else "" for n in range(3000)] for name in "ab"
    }
    for name, lines in lines_by_file.items():
        write_csv(tmp_path / name, lines)
    lines_df = read_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df.withColumn("file_id", substring_index("file_id", "/", -1)),
        [line.values() for line in made_up.make_line_records(lines_by_file)],
    )


def test_validation_reports_first_failure_reason_per_line(spark):
    expected_by_line = {
        '1,"a,b",2': (None, None),
        ",,": (None, None),
        '1,5" tall,NaN': (None, None),
        '1,"' + 'long \\" text, ' * 50_000 + '",2': (None, None),
        '1,"open,2': ("broken_quoting", None),
        '1,a,"2\\"': ("broken_quoting", None),
        '"': ("broken_quoting", None),
        'x,"a,b"': ("too_few_fields", None),
        "\xa0": ("too_few_fields", None),
        f"1,a,2{TOO_MANY_FIELDS_LINE}": ("too_many_fields", None),
        "x,a,2,": ("too_many_fields", None),
        "1.5,a,y": ("bad_value", "n"),
        '1,a,"2,5"': ("bad_value", "x"),
    }
    lines = made_up.make_line_records(
        {1: ["broken,header", *BLANK_LINES, *expected_by_line]}
    )
    validated_df = validate_lines(
        made_up.frame(spark, lines, made_up.LINES_ARROW_SCHEMA), THREE_COLUMN_SCHEMA
    )
    assert_same_rows(
        validated_df.select("line_text", "reason", "bad_column"),
        [(text, *expected) for text, expected in expected_by_line.items()],
    )


def test_every_line_is_either_loaded_or_quarantined(spark, warehouse, tmp_path):
    malformed_lines = made_up.make_malformed_lines()
    csv_dir = write_csv(
        tmp_path / "in" / "f.csv", [HEADER, *malformed_lines, *map(csv_line, RECORDS)]
    )
    quarantine_df = ingest_validated_lines(warehouse, read_lines(spark, csv_dir))
    expected_quarantined = [
        (n, text)
        for n, text in enumerate(malformed_lines, start=2)
        if text not in BLANK_LINES
    ]
    assert_same_rows(quarantine_df.select("line_no", "line_text"), expected_quarantined)
    assert_same_rows(warehouse.read(tables.BRONZE).drop("ingestion_ts"), RECORD_VALUES)


def test_reingestion_overwrites_bronze_directory_and_table(
    spark, warehouse, tmp_path, reported
):
    csv_dir = write_csv(tmp_path / "in" / "f.csv", [HEADER, *map(csv_line, RECORDS)])
    first_df, second_df = (ingest_csv(warehouse, csv_dir) for _ in range(2))
    assert_same_rows(second_df.drop("ingestion_ts"), RECORD_VALUES)
    assert_same_rows(
        read_folder(spark, warehouse.folder(tables.BRONZE).path), second_df
    )
    [first_ts], [second_ts] = (
        df.select("ingestion_ts").distinct().collect() for df in (first_df, second_df)
    )
    assert first_ts < second_ts
    assert [metrics["row_count"] for metrics in reported()["bronze"]] == [
        len(RECORDS)
    ] * 2
