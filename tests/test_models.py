"""Tests for staging and star schema transformations, using inputs small enough to verify by hand."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

from skyledger.functions.weather import MAX_TEMP, PRECIPITATION
from skyledger.models import marts, staging, star
from tests.support.results import assert_rows, collect_rows, collect_values
from tests.support.rows import (
    holiday,
    create_holiday_df,
    create_input_df,
    reading,
    create_weather_df,
)

DAY = "2021-05-01"


def build_fact_table(spark, readings, holidays):
    weather_df = staging.stg_weather(create_weather_df(spark, *readings))
    calendar_df = staging.stg_holidays(create_holiday_df(spark, *holidays))
    locations_df = star.dim_location(
        weather_df, create_input_df(spark, "country_zones", [])
    )
    silver_df = star.silver_weather_holidays(weather_df, calendar_df)
    return star.fact_daily_weather(
        silver_df, locations_df, star.dim_holiday(calendar_df)
    )


def test_measures_are_rounded_half_up_after_scaling_by_100(spark):
    rng = random.Random(1)
    values = [
        1.005,
        2.675,
        -0.125,
        0.004999999999999999,
        *(rng.randrange(-99999, 99999) / 1000 for _ in range(2000)),
    ]
    cleaned_df = staging.clean_weather(
        create_weather_df(spark, *(reading(DAY, high=value) for value in values))
    )
    assert collect_values(cleaned_df, MAX_TEMP) == [
        Decimal(value * 100).quantize(1, ROUND_HALF_UP) / 100 for value in values
    ]


def test_negative_precipitation_is_clamped_and_invalid_values_become_null(spark):
    values = [-0.5, -math.inf, math.nan, None, 9999.994, 9999.996]
    cleaned_df = staging.clean_weather(
        create_weather_df(spark, *(reading(DAY, rain=value) for value in values))
    )
    assert collect_values(cleaned_df, PRECIPITATION) == [
        0,
        None,
        None,
        None,
        Decimal("9999.99"),
        None,
    ]


def test_temp_range_flag_compares_unrounded_values(spark):
    ranges = [(5.0, 5.0), (5.001, 5.002), (9999.9, 5.0), (None, 5.0), (math.nan, 5.0)]
    cleaned_df = staging.clean_weather(
        create_weather_df(spark, *(reading(DAY, high, low) for high, low in ranges))
    )
    assert collect_values(cleaned_df, "is_valid_temp_range") == [
        True,
        False,
        True,
        False,
        False,
    ]


def test_staging_deduplicates_only_rows_identical_after_cleaning(spark):
    weather_df = create_weather_df(
        spark,
        reading(DAY),
        reading(f"{DAY} 12:00", high=20.001, city=" Ashby ", country="xa "),
        reading(DAY, loaded="2023-12-08"),
        reading(DAY, city="ASHBY"),
        reading(DAY, city=None),
        reading(None),
    )
    assert sorted(
        collect_rows(staging.stg_weather(weather_df), "city", "_batch_id")
    ) == [
        ("ASHBY", "20231207_000000"),
        ("Ashby", "20231207_000000"),
        ("Ashby", "20231208_000000"),
    ]


def test_calendar_rows_and_holiday_variants_fan_out_fact_rows(spark):
    holidays = [
        holiday(DAY, "Lantern Day"),
        holiday(DAY, "May Fair"),
        holiday("2022-05-01", "May Fair", local="Maimarkt"),
        holiday("2021-05-02", None),
    ]
    fact_df = build_fact_table(
        spark,
        [reading(DAY), reading("2021-05-02"), reading(DAY, country=None)],
        holidays,
    )
    assert sorted(
        collect_rows(fact_df, "fact_id", "holiday_id", "holiday_name", "is_holiday")
    ) == [
        (1, 1, "Lantern Day", True),
        (2, 2, "May Fair", True),
        (3, 2, "May Fair", True),
        (4, 0, "Not a Holiday", False),
    ]


def test_marts_match_for_monthly_rollup_and_direct_aggregation(spark):
    readings = [
        reading(DAY, 21.0, rain=5.0),
        reading("2021-06-01", None, rain=5.01),
        reading("2022-05-02", rain=None),
    ]
    fact_df = build_fact_table(spark, readings, [])
    for totals_df in (
        marts.monthly_totals(fact_df),
        marts.totals(fact_df, "is_holiday"),
    ):
        assert_rows(
            marts.weather_summary(totals_df),
            [("Ashby", "XA", "Regular Day", 3, 20.5, 10.0, 5.01, 10.01)],
        )
        assert_rows(
            marts.rain_probability(totals_df),
            [("Ashby", "XA", "Regular Day", 3, 2, 1, 66.7, 33.3)],
        )
