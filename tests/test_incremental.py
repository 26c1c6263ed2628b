"""Tests that incremental jobs produce the same tables regardless of batch order, grouping, interruptions or reruns."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from skyledger.config import DEFAULT_RUN
from skyledger.incremental import weekly
from skyledger.incremental.backfill import backfill, build_backfill_report
from skyledger.incremental.batches import append_batches
from skyledger.incremental.locations import merge_locations
from skyledger.incremental.readings import merge_readings, readings_table
from skyledger.incremental.restatement import restate_calendar
from skyledger.incremental.yearly_mart import (
    mart_table,
    refresh_yearly_mart,
    store_yearly_mart,
)
from skyledger.models.queries import stg_holidays
from skyledger.models.staging import clean_weather
from skyledger.models.star import dim_location
from skyledger.plans.build import MARTS, MODELS, BuildError, read_model
from skyledger.plans.queries import build_scratch_warehouse
from skyledger.sources.inputs import read_all_weather, read_input
from tests.support.results import (
    assert_rows,
    assert_same_table,
    collect_rows,
    run_sql_specification,
    collect_values,
)
from tests.support.rows import (
    configured,
    make_daily_weather_body,
    create_input_df,
    reading,
    create_weather_df,
    make_weather_response,
)
from tests.support.stops import fail_before_commit

LATER_LOAD_DATE = "2024-01-04"


@pytest.fixture
def table(warehouse):
    return warehouse.table("latest", "rows")


def test_batch_append_is_atomic_and_idempotent(spark, table):
    existing_row = reading("2021-01-01")
    new_rows = [reading("2021-01-02", loaded=LATER_LOAD_DATE)] * 2
    updates_df = create_weather_df(spark, reading("2021-01-03"), *new_rows)
    table.replace(create_weather_df(spark, existing_row))
    with fail_before_commit("rows"), pytest.raises(InterruptedError):
        append_batches(table, updates_df)
    assert_rows(table.read(), [existing_row])

    report_df = append_batches(table, updates_df)
    assert dict(collect_rows(report_df, "batch_id", "appended")) == {
        "20231207_000000": False,
        "20240104_000000": True,
    }
    assert not any(collect_values(append_batches(table, updates_df), "appended"))
    assert_rows(table.read(), [existing_row, *new_rows])


def test_merge_is_order_independent_and_idempotent(spark, warehouse, odd_data):
    table = readings_table(warehouse)
    weather_df = read_all_weather(spark, odd_data)
    batch_ids = sorted(set(collect_values(weather_df, "_batch_id")), reverse=True)
    for batch_id in [*batch_ids, batch_ids[1]]:
        merge_readings(table, weather_df.filter(F.col("_batch_id") == batch_id))
    assert_same_table(table.read(), run_sql_specification("weather_upsert", odd_data))


def test_correction_overwrites_entire_row(spark, warehouse):
    table = readings_table(warehouse)
    merge_readings(
        table, create_weather_df(spark, reading("2020-06-01"), reading("2021-06-01"))
    )
    merge_readings(
        table,
        create_weather_df(
            spark, reading("2021-06-01", high=None, loaded=LATER_LOAD_DATE)
        ),
    )
    assert collect_values(table.read().orderBy("date_key"), "temperature_2m_max") == [
        20,
        None,
    ]


def test_merge_writes_no_more_rows_than_batch_size(spark, warehouse, small_data):
    table = readings_table(warehouse)
    updates_df = read_input(spark, small_data, "weather_updates")
    batch_df = updates_df.filter(F.col("_batch_id") == updates_df.first()["_batch_id"])
    for source_df in (
        read_input(spark, small_data, "bronze_weather"),
        batch_df,
        batch_df,
    ):
        merge_readings(table, source_df)
    assert table.base.version().number == table.corrections.version().number == 1
    assert 0 < table.corrections.read().count() <= batch_df.count()


def test_yearly_mart_applies_corrections_and_writes_only_affected_groups(
    spark, warehouse
):
    table = mart_table(warehouse)
    readings = [
        reading("2020-06-01"),
        reading("2021-06-01", rain=4.0),
        reading("2021-06-02", rain=1.0),
    ]
    history_df = clean_weather(
        create_weather_df(spark, *readings, reading("2021-06-01", city="Birch"))
    )
    store_yearly_mart(table, history_df)
    for _ in range(2):
        refresh_yearly_mart(
            table,
            history_df,
            create_weather_df(
                spark, reading("2021-06-01", 30.0, rain=2.0, loaded=LATER_LOAD_DATE)
            ),
        )
    assert table.base.version().number == table.corrections.read().count() == 1
    assert_rows(
        table.read(),
        [
            (2020, "Ashby", "XA", 20.0, 10.0, 0.0, 1, False),
            (2021, "Ashby", "XA", 25.0, 10.0, 3.0, 2, True),
            (2021, "Birch", "XA", 20.0, 10.0, 0.0, 1, False),
        ],
    )


def test_location_merge_assigns_next_surrogate_keys_and_is_idempotent(spark, table):
    zones_df = create_input_df(spark, "country_zones", [])
    day = "2021-01-01"
    table.replace(
        dim_location(
            clean_weather(
                create_weather_df(spark, reading(day, city="Moor", country=None))
            ),
            zones_df,
        )
    )
    updates_df = create_weather_df(
        spark,
        reading(day, city="Moor", country=None),
        reading(day, loaded=LATER_LOAD_DATE),
        reading(day, city="Zell"),
    )
    merged_rows = collect_rows(
        merge_locations(table, updates_df, zones_df),
        "location_id",
        "city_name",
        "is_new",
    )
    assert sorted(merged_rows) == [
        (1, "Moor", False),
        (2, "Zell", True),
        (3, "Ashby", True),
    ]
    assert (
        collect_values(merge_locations(table, updates_df, zones_df), "is_new")
        == [False] * 3
    )


def test_backfill_adds_only_missing_days_and_is_idempotent(spark, table):
    existing_rows = [
        reading("2019-02-28 12:00", None, None, None, city="Ashby "),
        reading("2019-03-01", city="ASHBY"),
    ]
    body = make_daily_weather_body(
        "2019-02-28", "2019-03-01", "2019-03-01", "2019-03-03", None
    )
    payloads_df = create_input_df(
        spark,
        "weather_payloads",
        [make_weather_response(1, 1, body), make_weather_response(2, 2, "{")],
    )
    cities_df = create_input_df(
        spark, "city_config", [configured(1, " Ashby", "xa"), configured(2, "Birch")]
    )
    table.replace(create_weather_df(spark, *existing_rows))
    with fail_before_commit("rows"), pytest.raises(InterruptedError):
        backfill(table, payloads_df, cities_df, DEFAULT_RUN)
    for _ in range(2):
        backfill(table, payloads_df, cities_df, DEFAULT_RUN)
    assert sorted(collect_values(table.read(), "city")) == [
        *[" Ashby"] * 3,
        "ASHBY",
        "Ashby ",
    ]
    assert_rows(
        build_backfill_report(table, cities_df, DEFAULT_RUN),
        [
            ("Ashby", "XA", 1, 2, 1825, 3, date(2019, 3, 2)),
            ("Birch", "XA", 0, 0, 1828, 0, date(2019, 2, 28)),
        ],
    )


def test_resumed_restatement_matches_full_build_from_amended_calendar(spark, odd_data):
    warehouse = build_scratch_warehouse(spark, odd_data)
    input_dfs = [
        read_input(spark, odd_data, name)
        for name in ("holiday_payloads", "city_config")
    ]
    with fail_before_commit("mart_weather_summary"), pytest.raises(BuildError):
        restate_calendar(warehouse, *input_dfs, DEFAULT_RUN)
    changes_df = restate_calendar(warehouse, *input_dfs, DEFAULT_RUN).filter(
        "change_type != 'added'"
    )
    original_rows = collect_rows(
        run_sql_specification("mart_per_holiday", odd_data),
        "city",
        "holiday_name",
        "occurrences",
    )
    assert_rows(
        changes_df.select("city", "holiday_name", "old_occurrences"), original_rows
    )
    amended_holidays = warehouse.read("bronze", "holidays").toArrow()
    for model in MODELS:
        assert_same_table(
            read_model(warehouse, model),
            run_sql_specification(model, odd_data, bronze_holidays=amended_holidays),
        )
    assert warehouse.table("bronze", "weather").version().number == 1


def test_incremental_weekly_loads_with_retry_match_full_refresh(
    spark, warehouse, odd_data
):
    weather_df, updates_df, zones_df = (
        read_input(spark, odd_data, name)
        for name in ("bronze_weather", "weather_updates", "country_zones")
    )
    star = weekly.WeeklyStarSchema(warehouse)
    star.start(weather_df, stg_holidays(spark, odd_data), zones_df)
    star.take_in(updates_df.filter("_batch_id < '2024'"), zones_df)
    with fail_before_commit("monthly_totals_corrections"), pytest.raises(
        InterruptedError
    ):
        star.take_in(updates_df.filter("_batch_id > '2024'"), zones_df)
    star.take_in(updates_df.filter("_batch_id > '2024'"), zones_df)

    assert_same_table(
        star.fact.read().drop(*weekly.LINEAGE_COLUMNS),
        run_sql_specification("weekly_warehouse_refresh", odd_data),
    )
    assert (
        star.fact.base.version().number,
        star.fact.corrections.version().number,
    ) == (1, 2)
    latest_readings = [
        reading(
            str(day),
            *(None if value is None else float(value) for value in measures),
            city,
            country
        )
        for day, city, country, *measures, _, _ in collect_rows(
            run_sql_specification("weather_upsert", odd_data)
        )
    ]
    deduplicated_weather = create_weather_df(spark, *latest_readings).toArrow()
    for name in (*MARTS, "dim_date"):
        assert_same_table(
            warehouse.read(weekly.LAYER, name),
            run_sql_specification(name, odd_data, bronze_weather=deduplicated_weather),
        )
