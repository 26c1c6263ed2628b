"""Tests for the physical plan properties that queries need to scale on a large cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from skyledger.incremental.readings import current_readings
from skyledger.models.staging import stg_weather
from skyledger.ready_made import discover_queries
from skyledger.reports import cities
from skyledger.serving.documents import insight_report
from skyledger.streaming.marts import filter_log_by_batch_days
from tests.support.results import (
    assert_same_table,
    run_sql_specification,
    collect_values,
)

QUERIES = discover_queries()


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith(("mart_", "raw_", "insight_"))]
)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    without_broadcasts, tiny_data, name
):
    plan = get_query_plan(QUERIES[name](without_broadcasts, tiny_data))
    assert not re.search("Broadcast|CartesianProduct|Python|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["fact_daily_weather", "weather_upsert", "holiday_weather_outlook"]
)
def test_results_do_not_rely_on_broadcasts(without_broadcasts, odd_data, name):
    assert_same_table(
        QUERIES[name](without_broadcasts, odd_data),
        run_sql_specification(name, odd_data),
    )


def test_marts_skip_surrogate_key_generation(spark, tiny_data):
    assert not re.search(
        "Window|Sort|SinglePartition",
        get_query_plan(QUERIES["mart_weather_summary"](spark, tiny_data)),
    )


def test_date_dimension_prunes_columns_and_skips_staging_deduplication(odd_warehouse):
    plan = get_query_plan(
        odd_warehouse.read("silver", "stg_weather").select("date_key").distinct()
    )
    assert "ReadSchema: struct<obs_time:timestamp_ntz,city:string>" in plan
    assert plan.count("hashpartitioning") == 1


def test_city_filter_is_pushed_down_to_fact_scan(odd_warehouse):
    assert "EqualTo(city,Ashby)" in get_query_plan(
        cities.daily(odd_warehouse.read("gold", "fact_daily_weather"), "Ashby")
    )


def test_only_two_insight_sections_scan_fact_table(odd_warehouse):
    sections = insight_report(odd_warehouse).items()
    assert [
        key
        for key, section in sections
        if "fact_daily_weather" in str(section.rows.inputFiles())
    ] == [8, 9]


def test_streaming_log_read_pushes_down_batch_days_and_prunes_partitions(
    spark, warehouse
):
    log_table = warehouse.table("live", "log")
    days_df = spark.range(2000).selectExpr(
        "date_add(DATE '2019-01-01', int(id)) AS day"
    )
    log_table.replace(days_df, year=F.year("day"))
    filtered_df = filter_log_by_batch_days(
        days_df.where("day IN ('2021-05-01', '2021-05-08')"), log_table, "day"
    )
    assert "PushedFilters: [In(day, [2021-05-01,2021-05-08])]" in get_query_plan(
        filtered_df
    )
    assert all("=2021/" in path for path in filtered_df.inputFiles())


@pytest.mark.parametrize(
    "name", ["city_wettest_holidays", "app_holiday_records", "insight_holiday_records"]
)
def test_top_n_applies_partial_limit_before_shuffle(spark, tiny_data, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(QUERIES[name](spark, tiny_data))
    )


@pytest.mark.parametrize("reduce_rows", [stg_weather, current_readings])
def test_single_city_input_does_not_skew_partitions(without_broadcasts, reduce_rows):
    weather_df = without_broadcasts.range(8000).selectExpr(
        "timestamp_ntz '2000-01-01' + make_dt_interval(int(id)) AS obs_time",
        *(
            f"1D AS {measure}"
            for measure in (
                "temperature_2m_max",
                "temperature_2m_min",
                "precipitation_sum",
            )
        ),
        *(
            f"'same' AS {column}"
            for column in ("city", "country_code", "_source_system", "_batch_id")
        ),
        "timestamp_ntz '2024-01-01' AS _ingested_at",
    )
    partition_sizes = collect_values(
        reduce_rows(weather_df).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 1200
