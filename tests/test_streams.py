"""Test that stream output is independent of batching, arrival order, restarts and failures."""

from datetime import timedelta
from math import nan

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scrollgauge import tables
from scrollgauge.operators.cleaning import clean_usage
from scrollgauge.operators.summaries import record_count, summarize_users
from scrollgauge.operators.tiers import Cutoffs
from scrollgauge.sources import folding
from scrollgauge.sources.folding import MergeOnReadTable
from scrollgauge.streaming import bronze, daily, risk, silver, streaks, summaries
from scrollgauge.streaming.runner import stream_arrivals
from tests import made_up
from tests.made_up import (
    HEADER,
    make_arrival,
    csv_line,
    date_for_day,
    morning_after,
    make_record,
)
from tests.support import assert_same_rows, collect_sorted_rows, count_parquet_rows


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that writes one landing file per batch of arrivals and runs a stream."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def run_stream(start_stream, *batches, **options):
        for rows in batches:
            file_index = len(list(landing_dir.iterdir()))
            made_up.write_parquet(
                landing_dir / f"{file_index}.parquet",
                rows,
                made_up.ARRIVALS_ARROW_SCHEMA,
            )
        arrivals_df = stream_arrivals(spark, str(landing_dir), files_per_batch=1)
        start_stream(warehouse, arrivals_df, **options).awaitTermination()

    return run_stream


@pytest.fixture
def stop_after_one_write(monkeypatch, feed):
    """Like ``feed``, but fail the stream after its first table update, then restart it."""

    def run_with_restart(start_stream, rows):
        original_append = MergeOnReadTable.append

        def append_then_fail(*args):
            original_append(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(MergeOnReadTable, "append", append_then_fail)
            feed(start_stream, rows)
        feed(start_stream)

    return run_with_restart


def make_heavy_usage_arrival(arrival_id, day, minutes=90.0, **overrides):
    return make_arrival(arrival_id, day, time_on_reels_per_day=minutes, **overrides)


def test_csv_files_are_ingested_exactly_once_across_restarts(warehouse, tmp_path):
    for user_id in (1, 2):
        lines = [HEADER, *[csv_line(make_record(user_id=user_id))] * 3, ""]
        input_dir = made_up.write_csv(tmp_path / "in" / f"{user_id}.csv", lines)
        for _ in range(2):
            bronze.start_bronze_ingestion(warehouse, input_dir).awaitTermination()
        counts_df = (
            warehouse.read(tables.BRONZE).groupBy("user_id", "ingestion_ts").count()
        )
        assert_same_rows(
            counts_df.dropna().drop("ingestion_ts"), [(1, 3), (2, 3)][:user_id]
        )


def test_upsert_keeps_latest_record_regardless_of_arrival_order(
    warehouse, feed, stop_after_one_write
):
    later_ts = morning_after(3)
    feed(
        silver.start_silver_upsert,
        [
            make_arrival(1, received_ts=later_ts, age=None, gender=" mALE"),
            make_arrival(2, on=1),
            make_arrival(9, on=2),
            make_arrival(3, user_id=None),
        ],
    )
    stop_after_one_write(
        silver.start_silver_upsert,
        [
            make_arrival(4),
            make_arrival(5, on=1),
            make_arrival(6, on=1, age=5),
            make_arrival(7, on=2),
            make_arrival(9, on=2),
            make_arrival(8, activity_date=None),
        ],
    )
    latest_df = silver.read_latest_usage(warehouse)
    expected = [
        (date_for_day(0), 1, None, "Male"),
        (date_for_day(1), 6, None, "Female"),
        (date_for_day(2), 9, 30, "Female"),
    ]
    assert_same_rows(
        latest_df.select("activity_date", "arrival_id", "age", "gender"), expected
    )
    assert_same_rows(
        warehouse.read(tables.ARRIVAL_QUARANTINE).select("arrival_id"), [(3,), (8,)]
    )


def test_streaming_summaries_match_batch_summaries(
    spark, warehouse, feed, stop_after_one_write
):
    arrivals = made_up.generate_edge_case_arrivals(300, seed=4)
    feed(summaries.start_user_summary, arrivals[:100], [], arrivals[100:101])
    stop_after_one_write(summaries.start_user_summary, arrivals[101:])
    cleaned_df = clean_usage(
        made_up.frame(spark, arrivals, made_up.ARRIVALS_ARROW_SCHEMA)
    )
    expected_df = summarize_users(cleaned_df, record_count(), F.max("received_ts"))
    assert_same_rows(summaries.read_live_summaries(warehouse), expected_df)


def test_late_records_are_aggregated_by_activity_date(
    warehouse, feed, stop_after_one_write
):
    minutes_col = "daily_active_minutes_instagram"
    last_on_time_ts = morning_after(0) + timedelta(hours=18, microseconds=-1)
    feed(
        daily.start_daily_country_usage,
        [
            make_arrival(1, received_ts=last_on_time_ts),
            make_arrival(2, on=1, country=None, **{minutes_col: nan}),
        ],
        [make_arrival(3, activity_date=None)],
    )
    stop_after_one_write(
        daily.start_daily_country_usage,
        [
            make_arrival(4, received_ts=morning_after(400), **{minutes_col: 40.0}),
            make_arrival(
                5, user_id=None, time_on_reels_per_day=None, **{minutes_col: 2000.0}
            ),
            make_arrival(
                6, user_id=2, time_on_reels_per_day=10.0, **{minutes_col: None}
            ),
        ],
    )
    assert_same_rows(
        daily.read_daily_country_usage(warehouse),
        [
            (date_for_day(0), "Arn", 4, 2, 1, 70.0, 30.0),
            (date_for_day(1), None, 1, 1, 0, None, 40.0),
        ],
    )


def test_late_records_extend_and_merge_streaks(warehouse, feed, stop_after_one_write):
    start_stream = streaks.start_heavy_reels_streaks
    other_arrivals = [
        *(make_heavy_usage_arrival(20 + day, day, user_id=2) for day in (1, 2)),
        *(make_heavy_usage_arrival(30 + day, day, user_id=None) for day in range(3)),
        make_heavy_usage_arrival(40, 3, minutes=60.0, user_id=2),
    ]
    arrivals_with_gap = [
        make_heavy_usage_arrival(day, day) for day in (0, 1, 2, 4, 5, 6)
    ]
    feed(
        start_stream,
        [*arrivals_with_gap, *other_arrivals],
        [make_heavy_usage_arrival(7, 1, minutes=5.0)],
    )
    separate_streaks = [
        (1, date_for_day(0), date_for_day(2), 3, 90.0),
        (1, date_for_day(4), date_for_day(6), 3, 90.0),
    ]
    assert_same_rows(streaks.read_streaks(warehouse), separate_streaks)

    stop_after_one_write(
        start_stream,
        [
            make_heavy_usage_arrival(8, 3),
            make_heavy_usage_arrival(9, 3),
            make_heavy_usage_arrival(10, 0, minutes=nan, user_id=2),
        ],
    )
    feed(start_stream, [make_heavy_usage_arrival(11, 1, minutes=200.0)])
    merged_streaks = [
        (1, date_for_day(0), date_for_day(6), 7, 200.0),
        (2, date_for_day(0), date_for_day(2), 3, nan),
    ]
    assert_same_rows(streaks.read_streaks(warehouse), merged_streaks)


UPDATED_TABLES = {
    tables.LATEST_USAGE: silver.start_silver_upsert,
    tables.LIVE_SUMMARY: summaries.start_user_summary,
    tables.DAILY_COUNTRY_USAGE: daily.start_daily_country_usage,
    tables.HEAVY_STREAKS: streaks.start_heavy_reels_streaks,
}


@pytest.mark.parametrize("table", UPDATED_TABLES)
def test_small_batch_has_bounded_write_amplification(warehouse, feed, table):
    feed(
        UPDATED_TABLES[table],
        [make_heavy_usage_arrival(n, n % 4, user_id=n // 4) for n in range(4000)],
    )
    rows_before = count_parquet_rows(warehouse.root)
    feed(
        UPDATED_TABLES[table],
        [make_heavy_usage_arrival(5000 + n, n % 5, user_id=995 + n) for n in range(10)],
    )
    assert 0 < count_parquet_rows(warehouse.root) - rows_before <= 20
    assert warehouse.superseded_folders(tables.ARRIVAL_QUARANTINE) == []


@pytest.mark.parametrize("table", UPDATED_TABLES)
def test_compacted_batches_match_single_batch(
    warehouse, feed, monkeypatch, spark, tmp_path, table
):
    monkeypatch.setattr(folding, "FOLD_PARTS", 2)
    arrivals = made_up.generate_edge_case_arrivals(600, seed=8)
    start_stream = UPDATED_TABLES[table]
    feed(start_stream, arrivals[:100], arrivals[100:400], arrivals[400:])
    compacted_rows = collect_sorted_rows(warehouse.read(table))
    assert compacted_rows and warehouse.superseded_folders(table)

    warehouse.drop(table)
    start_stream(
        warehouse, stream_arrivals(spark, str(tmp_path / "landing"))
    ).awaitTermination()
    assert_same_rows(warehouse.read(table), compacted_rows)


def test_stream_reprocesses_all_input_after_sink_table_is_dropped(warehouse, feed):
    feed(daily.start_daily_country_usage, [make_arrival(1)], [make_arrival(2)])
    warehouse.drop(tables.DAILY_COUNTRY_USAGE)
    feed(daily.start_daily_country_usage)
    assert daily.read_daily_country_usage(warehouse).first().record_count == 2


def test_arrivals_are_tiered_exactly_once_with_fixed_cutoffs(warehouse, feed):
    scores = [nan, 7.0, 6.9, 4.0, 3.9, None]
    arrivals = [
        make_arrival(n, user_engagement_score=score) for n, score in enumerate(scores)
    ]
    for batches in ([arrivals[:2]], [], [arrivals[2:]]):
        feed(risk.start_tier_assignment, *batches, cutoffs=Cutoffs(7.0, 4.0))
    tiered_df = warehouse.read(tables.ARRIVAL_TIERS).select(
        "arrival_id", "addiction_risk_level"
    )
    assert_same_rows(
        tiered_df, enumerate(["High", "High", "Medium", "Medium", "Low", "Low"])
    )


def test_stream_with_processing_time_trigger_keeps_running(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    arrivals_df = stream_arrivals(spark, str(landing_dir))
    query = summaries.start_user_summary(
        warehouse, arrivals_df, every="100 milliseconds"
    )
    try:
        for count in (1, 2):
            batch_df = made_up.frame(
                spark, [make_arrival(count)], made_up.ARRIVALS_ARROW_SCHEMA
            )
            batch_df.write.parquet(str(landing_dir), "append")
            query.processAllAvailable()
            assert (
                summaries.read_live_summaries(warehouse).first().record_count == count
            )
    finally:
        query.stop()
