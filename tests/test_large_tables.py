"""Tests for large-table query plans, triggered on small data by lowering the row-count thresholds."""

import re
from datetime import date, timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyledger.config import DEFAULT_RUN
from skyledger.functions.weather import MEASURES
from skyledger.incremental.readings import current_readings
from skyledger.models import staging, star
from skyledger.operators import sizing
from skyledger.operators.bucket_numbers import add_bucketed_row_numbers
from skyledger.operators.counting import create_small_dataframe, count_table_rows
from skyledger.plans.queries import build_scratch_warehouse
from skyledger.ready_made import discover_queries
from skyledger.sources.weather_feed import bronze_weather_rows
from skyledger.storage.corrected import MergeOnReadTable
from skyledger.storage.scratch import materialize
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
    holiday,
    create_holiday_df,
    create_input_df,
    reading,
    create_weather_df,
    make_weather_response,
    write_tables,
)
from tests.test_plans import get_query_plan

QUERIES = discover_queries()

SIZED_QUERIES = [
    "weekly_warehouse_refresh",
    "calendar_restatement",
    "warehouse_inventory",
    "warehouse_build",
    "gold_publish",
    "dashboard_panel_check",
    "adhoc_gold_sql",
    "quality_test_run",
    "weather_upsert",
    "fact_daily_weather",
    "app_city_report",
    "app_city_daily",
    "stg_weather",
    "insights_report",
    "dq_orphan_keys",
    "silver_weather_holidays",
    "dq_calendar_fanout",
]


@pytest.fixture(autouse=True)
def low_limits(monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 100)
    monkeypatch.setattr(sizing, "BROADCAST_ROWS", 5)


@pytest.fixture(scope="module")
def no_auto_broadcast(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_year_of_readings():
    days = [str(date(2021, 1, 1) + timedelta(days=offset)) for offset in range(365)]
    return [reading(day, city=city) for city in "ABCD" for day in days]


def get_pre_shuffle_plan(df) -> str:
    plan_tree = get_query_plan(df).partition("\n\n")[0]
    assert plan_tree.count("Exchange") == 1
    return plan_tree.partition("Exchange")[2]


@pytest.mark.parametrize("name", SIZED_QUERIES)
def test_results_are_independent_of_sizing_thresholds(spark, odd_data, name):
    assert_same_table(
        QUERIES[name](spark, odd_data), run_sql_specification(name, odd_data)
    )


@pytest.mark.parametrize("rows", [101, 20_000, 20_001, 10**9])
def test_rows_per_partition_are_bounded(spark, rows):
    assert rows / sizing.estimate_partition_count(spark, rows) <= 800


def test_small_files_above_row_threshold_are_not_broadcast(spark):
    small_df, large_df = (
        sizing.with_join_hint(materialize(spark.range(size))) for size in (5, 6)
    )
    assert "Broadcast" in get_query_plan(
        spark.range(100).join(small_df, "id", "left_anti")
    )
    assert "Broadcast" not in get_query_plan(
        spark.range(100).join(large_df, "id", "left_anti")
    )


@pytest.mark.parametrize(("first_corrected", "broadcasts"), [(0, 0), (18, 1)])
def test_merge_on_read_broadcasts_only_when_few_existing_keys_are_updated(
    spark, warehouse, first_corrected, broadcasts
):
    table = MergeOnReadTable(warehouse, "latest", "values", ("key",), "2020")
    base = dict.fromkeys([None, *range(20)], "old")
    updates = dict.fromkeys([None, *range(first_corrected, 40)], "new")
    for batch in (base, updates, {39: "newest"}):
        table.put(create_small_dataframe(spark, batch.items(), "key int, value string"))
    view_df = warehouse.read("latest", "values")
    assert (
        len(re.findall(r"\) BroadcastExchange", get_query_plan(table.read())))
        == broadcasts
    )
    assert "Broadcast" not in get_query_plan(view_df)
    for current_df in (table.read(), view_df):
        assert_rows(current_df, (base | updates | {39: "newest"}).items())


def test_fact_numbering_uses_small_partitions_without_splitting_city_months(spark):
    weather_df = staging.clean_weather(
        create_weather_df(spark, *make_year_of_readings())
    )
    holidays_df = staging.stg_holidays(create_holiday_df(spark, holiday("2021-05-01")))
    dimensions = star.assign_location_ids(weather_df), star.dim_holiday(holidays_df)
    fact_df = star.fact_daily_weather(
        star.tag_holidays(weather_df, holidays_df), *dimensions
    )
    rows = collect_rows(
        fact_df.select("fact_id", "city", "month", F.spark_partition_id().alias("task"))
    )
    assert sorted(row[0] for row in rows) == list(range(1, 4 * 365 + 1))
    assert (
        len({row[1:] for row in rows}) == 4 * 12 and len({row[3] for row in rows}) > 4
    )


def test_staging_does_not_aggregate_before_shuffle(spark, tmp_path):
    data_dir = write_tables(tmp_path, bronze_weather=make_year_of_readings() * 2)
    view_df = build_scratch_warehouse(spark, data_dir, ["stg_weather"]).read(
        "silver", "stg_weather"
    )
    for staged_df in (view_df, QUERIES["stg_weather"](spark, data_dir)):
        assert "Aggregate" not in get_pre_shuffle_plan(staged_df)
        partition_sizes = collect_values(
            staged_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert sum(partition_sizes) == 4 * 365 and max(partition_sizes) < 250


def test_staging_shuffle_preserves_extreme_and_missing_measures(spark):
    values = [None, float("nan"), 0.0, -0.01, 999.99, -999.99, 9999.99]
    rows = [
        reading("2021-01-01", high, low, rain)
        for high in values
        for low in values
        for rain in values
    ]
    weather_df = create_weather_df(spark, *rows)
    staged_df = staging.stg_weather(weather_df)
    cleaned_df = staging.clean_weather(weather_df)
    assert_same_table(staged_df, cleaned_df.distinct().toArrow())


def test_sequential_key_compresses_well_in_parquet(spark, warehouse):
    table = warehouse.table("gold", "keys")
    table.replace(spark.range(100_000, numPartitions=1))
    (file,) = table.read().inputFiles()
    assert (
        pq.read_metadata(urlparse(file).path)
        .row_group(0)
        .column(0)
        .total_compressed_size
        < 200_000
    )


def test_current_readings_does_not_sort_before_shuffle(spark):
    correction = reading("2021-01-01", high=30.0, city="A", loaded="2024-01-01")
    current_df = current_readings(
        create_weather_df(spark, *make_year_of_readings(), correction)
    )
    assert "Sort" not in get_pre_shuffle_plan(current_df)
    assert sorted(collect_values(current_df, "temperature_2m_max")) == [20] * (
        4 * 365 - 1
    ) + [30]


def test_fact_numbering_does_not_rescan_bronze_weather(spark, odd_data):
    assert not any(
        "bronze_weather" in file
        for file in QUERIES["fact_daily_weather"](spark, odd_data).inputFiles()
    )


def test_full_refresh_with_small_partitions_summarises_loaded_data(
    spark, odd_data, monkeypatch
):
    bronze_tables = {
        f"bronze_{feed}": run_sql_specification(f"loaded_{feed}", odd_data)
        for feed in ("weather", "holidays")
    }
    monkeypatch.setattr(sizing, "TASK_ROWS", len(bronze_tables["bronze_weather"]) // 4)
    assert_same_table(
        QUERIES["full_refresh"](spark, odd_data),
        run_sql_specification("mart_weather_summary", odd_data, **bronze_tables),
    )


def build_fact_table(spark, *readings):
    weather_df = materialize(staging.clean_weather(create_weather_df(spark, *readings)))
    holidays_df = staging.stg_holidays(create_holiday_df(spark, holiday("2021-05-01")))
    dimensions = star.assign_location_ids(weather_df), materialize(
        star.dim_holiday(holidays_df)
    )
    return star.fact_daily_weather(
        star.tag_holidays(weather_df, holidays_df), *dimensions
    )


def test_fact_rows_are_numbered_by_day_and_location_without_a_window(spark):
    fact_df = build_fact_table(
        spark,
        *make_year_of_readings(),
        *(reading("1969-12-31", city=city) for city in "BA"),
    )
    assert "Window" not in get_query_plan(fact_df)
    keys = sorted(collect_rows(fact_df, "date_key", "location_id", "fact_id"))
    assert [fact_id for *_, fact_id in keys] == list(range(1, 4 * 365 + 3))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_row_numbers_are_contiguous_across_partitions_duplicates_and_oversized_buckets(
    spark, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [
        (4, 12, 500),
        *(
            (day, location, 1 + location % 3)
            for location in range(30)
            for day in range(9)
        ),
    ]
    input_df = create_small_dataframe(session, rows, "day int, place int, copies long")
    block, period, rank = map(F.expr, ("place div 10", "day div 2", "day * 30 + place"))
    numbered_df = add_bucketed_row_numbers(
        input_df, ["day", "place"], block, "number", period=period, rank=rank
    )
    expanded_rows = sorted(
        (day, location) for day, location, copies in rows for _ in range(copies)
    )
    expected = [(row_number, *row) for row_number, row in enumerate(expanded_rows, 1)]
    assert_rows(numbered_df, expected)
    assert_rows(
        numbered_df.filter("place = 23"), [row for row in expected if row[2] == 23]
    )


def test_table_row_counts_use_global_aggregation(spark):
    counts_df = count_table_rows(
        spark, {"full": spark.range(7), "empty": spark.range(0)}
    )
    assert "partial_count(1)" in get_query_plan(counts_df)
    assert_rows(counts_df.select("name", "row_count"), [("full", 7), ("empty", 0)])


def test_fact_shuffle_packs_measures_preserving_values_and_order(spark):
    values = [None, 0.0, -0.01, 999.99, -999.99, 9999.99]
    readings = [
        reading("2021-01-01", high, low, rain)
        for high in values
        for low in values
        for rain in values
    ]
    fact_df = build_fact_table(spark, *readings)
    (shuffle_columns,) = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*location_id.*)", get_query_plan(fact_df)
    )
    assert not any(measure in shuffle_columns for measure in MEASURES)

    cleaned_df = staging.clean_weather(create_weather_df(spark, *readings)).select(
        *MEASURES
    )
    expected = sorted(
        collect_rows(cleaned_df),
        key=lambda row: [(value is None, value) for value in row],
    )
    assert sorted(collect_rows(fact_df, "fact_id", *MEASURES)) == [
        (fact_id, *row) for fact_id, row in enumerate(expected, 1)
    ]
    assert fact_df.select(*MEASURES).dtypes == cleaned_df.dtypes


def get_shuffle_columns(df, column: str) -> list[str]:
    """Return the input columns of each shuffle that includes the given column."""
    return re.findall(
        rf"\) Exchange\nInput \[\d+\]: (.*\b{column}#.*)", get_query_plan(df)
    )


def test_numbered_fact_rows_are_not_shuffled_again(no_auto_broadcast):
    fact_df = build_fact_table(no_auto_broadcast, *make_year_of_readings())
    assert not get_shuffle_columns(fact_df, "_position")
    rows = collect_rows(
        fact_df.select("fact_id", "city", "month", F.spark_partition_id().alias("task"))
    )
    assert sorted(row[0] for row in rows) == list(range(1, 4 * 365 + 1))
    assert (
        len({row[1:] for row in rows}) == 4 * 12 and len({row[3] for row in rows}) > 4
    )


def make_city_readings(cities: str):
    return [
        reading(f"2021-05-{day:02}", city=city)
        for city in cities
        for day in range(1, 31)
    ]


def get_join_strategies(df, join_key: str) -> list[str]:
    """Return the strategy of each join whose first left key is `join_key`."""
    return re.findall(
        rf"\) (\w+Join)\nLeft keys \[\d+\]: \[{join_key}#", get_query_plan(df)
    )


@pytest.mark.parametrize(
    ("cities", "method"),
    [("ABCDE", "BroadcastHashJoin"), ("ABCDEF", "ShuffledHashJoin")],
)
def test_location_count_determines_hash_join_strategy(
    spark, no_auto_broadcast, cities, method
):
    for session in (spark, no_auto_broadcast):
        fact_df = build_fact_table(session, *make_city_readings(cities))
        assert get_join_strategies(fact_df, "city") == [method]
        expected = [
            (city, location_id, 30) for location_id, city in enumerate(cities, 1)
        ]
        assert_rows(fact_df.groupBy("city", "location_id").count(), expected)


def test_raw_responses_are_shuffled_once_without_presorting(no_auto_broadcast):
    # The first attempt's truncated body is synthetic test data.
    bodies = [
        '{"daily": {',
        make_daily_weather_body("2021-05-01", "2021-05-02"),
        make_daily_weather_body("2021-05-03"),
    ]
    responses = [
        make_weather_response(attempt, 1, body, attempt)
        for attempt, body in enumerate(bodies, 1)
    ]
    payloads_df = materialize(
        create_input_df(no_auto_broadcast, "weather_payloads", responses)
    )
    bronze_df = bronze_weather_rows(
        payloads_df,
        create_input_df(no_auto_broadcast, "city_config", [configured(1)]),
        DEFAULT_RUN,
    )
    assert (
        len(get_shuffle_columns(bronze_df, "body")) == 1
        and len(get_shuffle_columns(bronze_df, "city_id")) == 2
    )
    assert (
        "Sort"
        not in get_query_plan(bronze_df)
        .partition("Exchange")[2]
        .partition("Scan parquet")[0]
    )
    assert sorted(
        obs_time.day for obs_time in collect_values(bronze_df, "obs_time")
    ) == [1, 2]


def test_measures_are_packed_before_large_location_join(spark):
    fact_df = build_fact_table(spark, *make_city_readings("ABCDEF"))
    assert len(get_shuffle_columns(fact_df, "_measures")) == 2
    assert not any(get_shuffle_columns(fact_df, measure) for measure in MEASURES)
    assert collect_rows(fact_df, *MEASURES) == [(20, 10, 0)] * 180


def test_small_holiday_join_does_not_shuffle_fact_rows(no_auto_broadcast):
    weather_df = staging.clean_weather(
        create_weather_df(no_auto_broadcast, *make_city_readings("ABCD"))
    )
    holidays_df = staging.stg_holidays(
        create_holiday_df(no_auto_broadcast, holiday("2021-05-01"))
    )
    silver_df = materialize(star.silver_weather_holidays(weather_df, holidays_df))
    fact_df = star.fact_daily_weather(
        silver_df,
        star.assign_location_ids(weather_df),
        materialize(star.dim_holiday(holidays_df)),
    )
    assert len(get_shuffle_columns(fact_df, "city")) == 1
    assert_rows(fact_df.groupBy("holiday_id").count(), [(0, 4 * 29), (1, 4)])


@pytest.mark.parametrize(
    ("days", "method", "shuffles"),
    [(5, "BroadcastHashJoin", 1), (6, "ShuffledHashJoin", 2)],
)
def test_hash_join_reshuffles_staged_weather_only_for_large_calendar(
    no_auto_broadcast, days, method, shuffles
):
    weather_df = staging.stg_weather(
        create_weather_df(no_auto_broadcast, *make_city_readings("ABCD"))
    )
    calendar_df = create_holiday_df(
        no_auto_broadcast, *(holiday(f"2021-05-0{day + 1}") for day in range(days))
    )
    silver_df = star.silver_weather_holidays(
        weather_df, staging.stg_holidays(calendar_df)
    )
    assert (
        get_join_strategies(silver_df, "date_key") == [method]
        and len(get_shuffle_columns(silver_df, "city")) == shuffles
    )
    assert_rows(
        silver_df.groupBy("is_holiday").count(),
        [(True, 4 * days), (False, 4 * (30 - days))],
    )
