"""Tests for the output, failure recovery and idempotency of the load, build, refresh, retention and archive jobs."""

from datetime import datetime

import duckdb
import pytest

from skyledger.config import DEFAULT_RUN, LoadRun
from skyledger.plans import lifecycle
from skyledger.plans.build import (
    MARTS,
    MODELS,
    BuildError,
    register_sources,
    register_models,
    build_warehouse,
    read_model,
)
from skyledger.plans.load import Landing, load_feeds, load_report
from skyledger.plans.refresh import refresh_warehouse
from skyledger.sources.inputs import read_input
from skyledger.storage import files
from skyledger.storage.warehouse import Warehouse
from tests.support.results import (
    assert_rows,
    assert_same_table,
    collect_rows,
    run_sql_specification,
    collect_values,
)
from tests.support.rows import holiday, create_holiday_df, reading, create_weather_df
from tests.support.stops import (
    stop_before,
    fail_before_catalog_update,
    fail_before_commit,
)


def get_table_versions(warehouse, *layers):
    return {
        table.path: table.version()
        for table in warehouse.tables()
        if table.path.split("/")[-2] in layers
    }


def test_empty_feed_preserves_existing_tables(spark, warehouse, odd_data):
    landing = Landing.read(spark, odd_data)
    outage_landing = Landing(
        landing.weather_payloads.filter("http_status != 200"),
        landing.holiday_payloads,
        landing.cities,
    )
    load_feeds(register_sources(warehouse, odd_data), outage_landing, DEFAULT_RUN)
    assert dict(
        collect_rows(load_report(warehouse, DEFAULT_RUN), "table_name", "replaced")
    ) == {
        "bronze.weather": False,
        "raw.weather": False,
        "bronze.holidays": True,
        "raw.holidays": True,
    }
    assert (
        warehouse.read("raw", "weather").count()
        == read_input(spark, odd_data, "bronze_weather").count()
    )
    assert (
        warehouse.read("audit", "cities_without_rows").count() == landing.cities.count()
    )


def test_interrupted_load_resumes_and_is_idempotent(spark, warehouse, odd_data):
    landing = Landing.read(spark, odd_data)
    with fail_before_commit("raw/weather"), pytest.raises(InterruptedError):
        load_feeds(warehouse, landing, DEFAULT_RUN)
    for _ in range(2):
        load_feeds(warehouse, landing, DEFAULT_RUN)
    assert [
        version.number
        for version in get_table_versions(warehouse, "bronze", "raw").values()
    ] == [1] * 4
    assert_same_table(
        warehouse.read("raw", "weather"),
        run_sql_specification("ingest_weather_payloads", odd_data),
    )
    missing_city_ids = collect_values(
        warehouse.read("audit", "cities_without_rows"), "city_id"
    )
    assert sorted(missing_city_ids) == [3, 4, 5, 6, 10, 11, 12, 13, 14]
    missing_calendars = collect_rows(
        warehouse.read("audit", "calendars_without_rows"),
        "country_code",
        "calendar_year",
        "outcome",
    )
    assert {
        ("XA", 2019, "not_offered"),
        ("XA", 2022, "failed"),
        ("XD", 2024, "missing"),
    } < set(missing_calendars)


def test_load_recovers_from_failure_between_commit_and_catalog_update(
    spark, warehouse, odd_data
):
    landing = Landing.read(spark, odd_data)
    register_sources(warehouse, odd_data)
    with fail_before_catalog_update("raw.weather"), pytest.raises(InterruptedError):
        load_feeds(warehouse, landing, DEFAULT_RUN)
    load_feeds(warehouse, landing, DEFAULT_RUN)
    assert_rows(
        warehouse.read("raw", "weather"),
        collect_rows(warehouse.read("bronze", "weather")),
    )


@pytest.mark.parametrize("model", MODELS)
def test_stored_model_matches_sql_specification(odd_warehouse, odd_data, model):
    assert_same_table(
        read_model(odd_warehouse, model), run_sql_specification(model, odd_data)
    )


def test_repeated_build_does_not_rewrite_tables(odd_warehouse):
    versions_before = get_table_versions(odd_warehouse, "silver", "gold")
    build_warehouse(odd_warehouse)
    assert get_table_versions(odd_warehouse, "silver", "gold") == versions_before


def test_failed_model_blocks_only_downstream_models_until_next_build(
    warehouse, odd_data
):
    with fail_before_commit("dim_holiday"), pytest.raises(BuildError) as exc_info:
        build_warehouse(register_sources(warehouse, odd_data))
    assert list(exc_info.value.errors) == ["dim_holiday"]
    assert set(exc_info.value.skipped) == {"fact_daily_weather", *MARTS}

    states = build_warehouse(warehouse)
    current_models = {name for name, state in states.items() if state == "current"}
    assert current_models == {"silver_weather_holidays", "dim_date", "dim_location"}
    assert_same_table(
        read_model(warehouse, "fact_daily_weather"),
        run_sql_specification("fact_daily_weather", odd_data),
    )


def test_source_change_rebuilds_only_downstream_models(spark, warehouse, odd_data):
    dimensions = ["dim_date", "dim_holiday"]
    build_warehouse(register_sources(warehouse, odd_data), dimensions)
    warehouse.table("bronze", "weather").append(
        create_weather_df(spark, reading("2030-01-01"))
    )
    states = build_warehouse(warehouse, dimensions)
    assert [states[name] for name in dimensions] == ["built", "current"]
    assert 2030 in collect_values(read_model(warehouse, "dim_date"), "year")


def test_build_rejects_unknown_models(warehouse):
    with pytest.raises(ValueError, match="Unknown models: dim_moon"):
        build_warehouse(warehouse, ["dim_moon"])


def test_refresh_resumed_after_build_failure_matches_uninterrupted_run(
    spark, warehouse, odd_data
):
    inputs = (
        Landing.read(spark, odd_data),
        read_input(spark, odd_data, "country_zones"),
        DEFAULT_RUN,
    )
    with fail_before_commit("fact_daily_weather"), pytest.raises(BuildError):
        refresh_warehouse(warehouse, *inputs)
    result = refresh_warehouse(warehouse, *inputs)
    bronze_tables = {
        f"bronze_{feed}": run_sql_specification(f"loaded_{feed}", odd_data)
        for feed in ("weather", "holidays")
    }
    assert not result.tests.passed
    assert_same_table(
        warehouse.read("audit", "test_results"),
        run_sql_specification("quality_test_run", odd_data, **bronze_tables),
    )
    assert_same_table(
        result.summary,
        run_sql_specification("mart_weather_summary", odd_data, **bronze_tables),
    )


def test_warehouse_can_be_reopened_under_new_catalog_prefix(
    spark, odd_warehouse, odd_data
):
    reopened = register_models(Warehouse(spark, odd_warehouse.location, "reopened_"))
    assert_same_table(
        lifecycle.inventory(reopened),
        run_sql_specification("warehouse_inventory", odd_data),
    )


def test_inventory_lists_catalog_objects_and_skips_missing_layers(warehouse):
    assert_rows(lifecycle.inventory(warehouse), [])
    warehouse.define_view("gold", "by_hand", "SELECT * FROM range(3)")
    assert_rows(lifecycle.inventory(warehouse), [("gold", "by_hand", 3, 1)])


def test_retention_is_idempotent_and_later_rewrites_only_oldest_partition(
    spark, warehouse
):
    retained_rows = [reading("2019-02-28"), reading("2024-02-29 23:00"), reading(None)]
    weather_table = warehouse.table("bronze", "weather")
    holidays_table = warehouse.table("bronze", "holidays")
    weather_table.replace(
        create_weather_df(
            spark, *retained_rows, reading("2019-02-27 23:00"), reading("2024-03-01")
        )
    )
    holidays_table.replace(
        create_holiday_df(spark, holiday("2018-12-31"), holiday("2019-01-01"))
    )

    lifecycle.enforce_retention(warehouse, DEFAULT_RUN)
    assert_rows(warehouse.read("bronze", "weather"), retained_rows)
    assert_rows(warehouse.read("bronze", "holidays"), [holiday("2019-01-01")])

    versions_before = get_table_versions(warehouse, "bronze")
    latest_partition_paths = [
        path for path in weather_table.paths() if path.endswith("=2024")
    ]
    assert "purged" not in collect_values(
        lifecycle.enforce_retention(warehouse, DEFAULT_RUN), "outcome"
    )
    assert get_table_versions(warehouse, "bronze") == versions_before

    lifecycle.enforce_retention(warehouse, LoadRun(datetime(2024, 3, 14)))
    assert_rows(weather_table.read(), retained_rows[1:])
    assert latest_partition_paths[0] in weather_table.paths()


def test_archive_has_no_duplicated_or_lost_rows_in_spark_or_duckdb(spark, tmp_path):
    old_rows = [
        *[reading("2020-12-31 23:59", city=" Ashby ")] * 2,
        reading("2018-01-01"),
    ]
    late_row = reading("2019-01-01", rain=None)
    archive_path = str(tmp_path / "archive")
    with stop_before(files, "move", lambda _, target: "=2020" in target), pytest.raises(
        InterruptedError
    ):
        lifecycle.archive_weather(
            create_weather_df(spark, *old_rows), archive_path, 2021
        )
    assert_rows(spark.read.parquet(archive_path).drop("data_year"), old_rows[2:])
    for rows in (
        [*old_rows, reading("2021-01-01"), reading(None)],
        old_rows,
        [late_row],
    ):
        lifecycle.archive_weather(create_weather_df(spark, *rows), archive_path, 2021)
    assert_rows(
        spark.read.parquet(archive_path).drop("data_year"), [*old_rows, late_row]
    )
    assert duckdb.sql(f"SELECT count(*) FROM '{tmp_path}/**/*.parquet'").fetchall() == [
        (4,)
    ]
