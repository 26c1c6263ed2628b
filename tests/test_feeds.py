"""Tests for parsing landed API responses into bronze rows. All responses, including malformed ones, are synthetic."""

from datetime import datetime

from skyledger.config import DEFAULT_RUN
from skyledger.functions.weather import MAX_TEMP, MIN_TEMP, PRECIPITATION
from skyledger.sources.holiday_feed import bronze_holiday_rows, parse_calendar_responses
from skyledger.sources.weather_feed import bronze_weather_rows, classify_responses
from tests.support.results import assert_rows, collect_rows, collect_values
from tests.support.rows import (
    configured,
    make_daily_weather_body,
    make_holiday_record,
    make_holiday_response,
    create_input_df,
    make_weather_response,
)


def load_bronze_weather(spark, *responses):
    cities_df = create_input_df(
        spark, "city_config", [configured(1, " Ashby", "xa"), configured(2, "Birch")]
    )
    return bronze_weather_rows(
        create_input_df(spark, "weather_payloads", responses), cities_df, DEFAULT_RUN
    )


def load_calendars(spark, *responses):
    cities_df = create_input_df(
        spark,
        "city_config",
        [configured(1, country=" xa"), configured(2, country="XA")],
    )
    return parse_calendar_responses(
        create_input_df(spark, "holiday_payloads", responses), cities_df, DEFAULT_RUN
    )


def test_responses_are_classified_by_first_matching_rule(spark):
    valid_body = make_daily_weather_body("2021-01-01")
    expected_outcomes = {
        valid_body: "loaded",
        '{"daily": {"time": ["2021-01-01"]}}': "loaded",
        make_daily_weather_body("2021-01-01", precipitation_sum=[1, 2]): "ragged",
        make_daily_weather_body(precipitation_sum=[1]): "ragged",
        make_daily_weather_body(): "empty",
        "{}": "empty",
        '{"daily": 5}': "empty",
        valid_body[:-1]: "failed",
        valid_body + "}": "failed",
        valid_body + '],"x":[1': "failed",
        '{"daily": {"time": [], "time": ["2021-01-01"], "precipitation_sum": ["none"]}}': "loaded",
        f"[{valid_body}]": "failed",
        "<html></html>": "failed",
        None: "failed",
    }
    responses = [
        make_weather_response(payload_id, 1, body)
        for payload_id, body in enumerate(expected_outcomes)
    ]
    classified_df = classify_responses(
        create_input_df(spark.newSession(), "weather_payloads", responses)
    )
    assert dict(collect_rows(classified_df, "body", "outcome")) == expected_outcomes


def test_bronze_rows_include_configured_city_and_audit_columns(spark):
    bronze_df = load_bronze_weather(
        spark, make_weather_response(1, 1, make_daily_weather_body("2021-01-01"))
    )
    audit_fields = ("weather-archive", "20240307_040000", DEFAULT_RUN.run_time)
    assert_rows(
        bronze_df,
        [(datetime(2021, 1, 1), 20.5, 10.5, 1.5, " Ashby", "xa", *audit_fields)],
    )


def test_window_is_inclusive_and_keeps_null_dates(spark):
    body = make_daily_weather_body(
        "2019-02-27", "2019-02-28", "2024-02-29", "2024-03-01", "soon", None
    )
    timestamps = collect_values(
        load_bronze_weather(spark, make_weather_response(1, 1, body)), "obs_time"
    )
    assert timestamps == [datetime(2019, 2, 28), datetime(2024, 2, 29), None, None]


def test_earliest_valid_response_is_selected_even_if_empty(spark):
    bronze_df = load_bronze_weather(
        spark,
        make_weather_response(1, 1, make_daily_weather_body("2021-01-01"), attempt=3),
        make_weather_response(3, 1, make_daily_weather_body("2021-01-03"), attempt=2),
        make_weather_response(2, 1, make_daily_weather_body("2021-01-02"), attempt=2),
        make_weather_response(4, 1, make_daily_weather_body("2021-01-04"), status=502),
        make_weather_response(5, 2, make_daily_weather_body()),
        make_weather_response(6, 2, make_daily_weather_body("2021-01-06"), attempt=2),
    )
    assert collect_values(bronze_df, "obs_time") == [datetime(2021, 1, 2)]


def test_non_numeric_value_becomes_null_without_affecting_other_values(spark):
    body = make_daily_weather_body(
        "2021-01-01", "2021-01-02", temperature_2m_max=["7", 8], temperature_2m_min=None
    )
    bronze_df = load_bronze_weather(spark, make_weather_response(1, 1, body))
    assert collect_rows(bronze_df, MAX_TEMP, MIN_TEMP, PRECIPITATION) == [
        (None, None, 1.5),
        (8.0, None, 1.5),
    ]


def test_every_required_calendar_has_an_outcome(spark):
    calendars_df = load_calendars(
        spark,
        make_holiday_response(1, 2019, None, status=404),
        make_holiday_response(2, 2020, "[{"),
        make_holiday_response(3, 2021, []),
        make_holiday_response(4, 2022, [make_holiday_record("2022-01-01")]),
        make_holiday_response(
            5, 2023, [make_holiday_record("2023-01-01")], country="xa"
        ),
    )
    outcomes = [
        outcome
        for _, outcome in sorted(collect_rows(calendars_df, "calendar_year", "outcome"))
    ]
    assert outcomes == [
        "not_offered",
        "failed",
        "empty",
        "loaded",
        "missing",
        "missing",
    ]


def test_holiday_types_are_concatenated_or_passed_through(spark):
    records = [
        make_holiday_record("2021-01-01", types=types)
        for types in (["Public", "Bank"], [], "School", None)
    ]
    bronze_df = bronze_holiday_rows(
        load_calendars(spark, make_holiday_response(1, 2021, records)), DEFAULT_RUN
    )
    assert collect_values(bronze_df, "holiday_types") == [
        "Public,Bank",
        "",
        "School",
        None,
    ]
