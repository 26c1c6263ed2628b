"""Test that streaming jobs match their specifications despite out-of-order input and a mid-batch failure."""

import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.models.queries import stg_holidays
from skyledger.sources.inputs import read_input, stream_input
from skyledger.storage.table import MAX_FOLDERS
from skyledger.streaming import ingest, marts
from tests.support.odd_tables import make_edge_case_tables
from tests.support.results import (
    assert_rows,
    assert_same_table,
    run_sql_specification,
    collect_values,
)
from tests.support.rows import reading, create_weather_df, write_parquet_file
from tests.support.stops import fail_before_commit


def run_micro_batches_with_failure(
    spark, data_dir, source_table, make_job, failing_table
):
    """Stream shuffled edge-case rows from three files, failing the second micro-batch just before its last commit."""
    rows = make_edge_case_tables()[source_table]
    landing_dir = data_dir / f"{source_table}.parquet"
    random.Random(4).shuffle(rows)
    landing_dir.mkdir()

    def process_available_files():
        make_job(
            stream_input(spark, str(data_dir), source_table, files_per_batch=1)
        ).catch_up()

    write_parquet_file(landing_dir / "0.parquet", source_table, rows[0::3])
    process_available_files()
    write_parquet_file(landing_dir / "1.parquet", source_table, rows[1::3])
    with fail_before_commit(failing_table), pytest.raises(StreamingQueryException):
        process_available_files()
    write_parquet_file(landing_dir / "2.parquet", source_table, rows[2::3])
    process_available_files()


def test_payload_ingest_writes_each_response_exactly_once(
    spark, warehouse, odd_data, tmp_path
):
    def make_job(payloads_df):
        return ingest.payload_ingest(
            warehouse, payloads_df, read_input(spark, odd_data, "city_config")
        )

    run_micro_batches_with_failure(
        spark, tmp_path, "weather_payloads", make_job, "rejected_responses"
    )
    assert_same_table(
        ingest.build_ingest_report(warehouse),
        run_sql_specification("stream_payload_ingest", odd_data),
    )


def test_payload_ingest_does_not_cache_response_bodies(spark, warehouse, odd_data):
    payloads_df = stream_input(spark, odd_data, "weather_payloads")
    cities_df = read_input(spark, odd_data, "city_config")
    job = ingest.payload_ingest(warehouse, payloads_df, cities_df)
    storage_levels = []
    replace(
        job, store=lambda batch_df, _: storage_levels.append(batch_df.storageLevel)
    ).catch_up()
    assert [(level.useMemory, level.useDisk) for level in storage_levels] == [
        (False, False)
    ]


@pytest.mark.parametrize(
    ("job", "needs_calendar", "table", "last_written"),
    [
        (
            ingest.silver_enrich,
            True,
            "silver_weather_holidays",
            "silver_weather_holidays",
        ),
        (marts.latest_readings, False, "latest_readings", "latest_readings"),
        (marts.weekly_extremes, False, "weekly_extremes", "weekly_extremes"),
        (marts.rain_probability, True, "rain_probability", "counted_readings"),
        (marts.holiday_rain_alerts, True, "holiday_rain_alerts", "holiday_rain_alerts"),
    ],
)
def test_streaming_table_matches_specification_after_recovery(
    spark, warehouse, odd_data, tmp_path, job, needs_calendar, table, last_written
):
    lookups = [stg_holidays(spark, odd_data)] if needs_calendar else []
    run_micro_batches_with_failure(
        spark,
        tmp_path,
        "weather_updates",
        lambda df: job(warehouse, df, *lookups),
        last_written,
    )
    expected = run_sql_specification(f"stream_{job.__name__}", odd_data)
    assert_same_table(
        warehouse.read(marts.LAYER, table).select(*expected.column_names), expected
    )


def test_stream_reads_each_batch_once_and_limits_folder_count(
    spark, warehouse, empty_data, tmp_path
):
    landing_dir = tmp_path / "weather_updates.parquet"
    landing_dir.mkdir()
    for week in range(20):
        days = (
            date(2021, 1, 4) + timedelta(days=7 * week + offset) for offset in range(7)
        )
        write_parquet_file(
            landing_dir / f"{week}.parquet",
            "weather_updates",
            [reading(str(day), rain=week % 2) for day in days],
        )
    updates_df = stream_input(
        spark, str(tmp_path), "weather_updates", files_per_batch=1
    )
    query = marts.rain_probability(
        warehouse, updates_df, stg_holidays(spark, empty_data)
    ).start()
    query.awaitTermination()
    assert [progress["numInputRows"] for progress in query.recentProgress] == [7] * 20
    assert len(warehouse.table(marts.LAYER, "counted_readings").paths()) <= MAX_FOLDERS
    assert_rows(
        warehouse.read(marts.LAYER, "rain_probability"),
        [("XA", "Regular Day", 140, 70, 0, 50.0)],
    )


def test_running_stream_processes_each_new_file(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "weather_updates.parquet"
    landing_dir.mkdir()
    query = marts.latest_readings(
        warehouse, stream_input(spark, str(tmp_path), "weather_updates")
    ).start("1 second")
    try:
        for input_day, expected_day in [(2, 2), (1, 2), (3, 3)]:
            create_weather_df(spark, reading(f"2024-01-0{input_day}")).write.mode(
                "append"
            ).parquet(str(landing_dir))
            # Wait twice: the first call can return after a trigger that listed the directory before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert collect_values(
                warehouse.read(marts.LAYER, "latest_readings"), "date_key"
            ) == [date(2024, 1, expected_day)]
    finally:
        query.stop()
