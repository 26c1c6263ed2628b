"""Tests for report edge cases, using inputs small enough to verify by hand."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from skyledger.analysis import holiday_effect, trends
from skyledger.incremental.readings import current_readings
from skyledger.models import marts, staging, star
from skyledger.reports import cities, insights, pivots, raw
from tests.support.results import assert_rows, collect_rows
from tests.support.rows import holiday, create_holiday_df, reading, create_weather_df

DAYS = [str(date(2021, 1, 1) + timedelta(days=offset)) for offset in range(365)]


def build_fact_table(spark, readings, holiday_dates=()):
    calendar_df = staging.stg_holidays(
        create_holiday_df(spark, *map(holiday, holiday_dates))
    )
    tagged_df = star.tag_holidays(
        staging.stg_weather(create_weather_df(spark, *readings)), calendar_df
    )
    return star.fact_rows(tagged_df, star.dim_holiday(calendar_df))


def test_pivot_uses_unweighted_mean_of_rounded_values_for_same_name_cities(spark):
    fact_df = build_fact_table(
        spark,
        [
            reading(DAYS[0], 10.05, country="XB"),
            *(reading(day, 10.0) for day in DAYS[:9]),
        ],
    )
    monthly_df = marts.monthly_seasonality(marts.monthly_totals(fact_df))
    assert_rows(
        pivots.city_monthly_pivot(monthly_df), [("Ashby", "01-Jan", None, 10.1)]
    )


def test_null_max_temp_ranks_as_hottest(spark):
    highs = [*map(float, range(20)), None]
    fact_df = build_fact_table(spark, map(reading, DAYS, highs), [DAYS[20]])
    assert_rows(
        insights.extremes(fact_df), [("Holiday", 1, 0, 1), ("Regular Day", 1, 2, 20)]
    )


def test_difference_of_exactly_three_percentage_points_is_rainier(spark):
    rainfall = [1.0, 0.0, 0.0, *[1.0] * 91, *[None] * 209]
    fact_df = build_fact_table(
        spark, (reading(day, rain=rain) for day, rain in zip(DAYS, rainfall)), DAYS[:3]
    )
    assert_rows(
        cities.rain_compare(fact_df), [("Ashby", 100 / 3, 91 / 3, 0.0, 0.0, "rainier")]
    )


def test_kpi_cards_preserve_negative_zero_and_null_metrics(spark):
    fact_df = build_fact_table(
        spark, [reading(DAYS[0], -0.04, rain=None), reading(DAYS[1], -0.04)], DAYS[:1]
    )
    assert_rows(
        cities.kpi_cards(fact_df),
        [("Ashby", "2", "0.0", "-0.0°C", "+0.0°C vs regular", None, None)],
    )


def test_yearly_records_break_ties_by_earliest_year(spark):
    fact_df = build_fact_table(
        spark,
        [
            reading("2019-06-01", None, rain=None),
            reading("2020-06-01"),
            reading("2021-06-01"),
        ],
    )
    record_flags = collect_rows(
        cities.yearly_records(fact_df), "year", "is_hottest", "is_wettest"
    )
    assert sorted(record_flags) == [
        (2019, False, True),
        (2020, True, False),
        (2021, False, False),
    ]


def test_raw_reports_do_not_clean_input(spark):
    weather_df = create_weather_df(
        spark, reading(f"{DAYS[0]} 12:00", rain=-1.005), reading(DAYS[0], country="xa")
    )
    joined_df = raw.join_with_calendar(
        weather_df, create_holiday_df(spark, *[holiday(DAYS[0], None)] * 2)
    )
    assert_rows(
        raw.summary(joined_df),
        [
            ("Ashby", "Holiday", 2, 20.0, 10.0, -1.01, -2.01),
            ("Ashby", "Regular Day", 1, 20.0, 10.0, 0.0, 0.0),
        ],
    )


def test_raw_aggregates_do_not_materialize_join_fanout(spark):
    def duplicate_rows(df):
        return df.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(100_000))))

    weather_df = create_weather_df(spark, reading(DAYS[0], rain=0.1))
    calendar_df = create_holiday_df(spark, holiday(DAYS[0]))
    joined_df = raw.join_with_calendar(
        duplicate_rows(weather_df), duplicate_rows(calendar_df)
    )
    assert_rows(
        raw.summary(joined_df), [("Ashby", "Holiday", 10**10, 20.0, 10.0, 0.1, 1e9)]
    )
    assert raw.wettest_holidays(joined_df).count() == 10


def test_fact_aggregates_do_not_materialize_join_fanout(spark):
    def explode_variants(df, column, count):
        return df.withColumn(
            column, F.explode(F.sequence(F.lit(1), F.lit(count)).cast("array<string>"))
        )

    weather_df = staging.stg_weather(
        explode_variants(
            create_weather_df(spark, reading(DAYS[0], rain=0.1)), "_batch_id", 10_000
        )
    )
    calendar_df = staging.stg_holidays(
        explode_variants(create_holiday_df(spark, holiday(DAYS[0])), "local_name", 1000)
    )
    fact_df = star.fact_rows(
        star.tag_holidays(weather_df, calendar_df), star.dim_holiday(calendar_df)
    )
    assert_rows(
        insights.by_day_type(insights.insight_totals(fact_df)),
        [("Holiday", 10**10, 20.0, 10.0, 0.1, 1e9)],
    )
    assert_rows(insights.extremes(fact_df), [("Holiday", 0, 10**10, 10**10)])
    assert collect_rows(cities.yearly_records(fact_df), "num_days", "total_precip") == [
        (10**10, 1e9)
    ]
    assert pivots.city_wettest_holidays(marts.get_holiday_events(fact_df)).count() == 10


def test_holiday_effect_adjusts_for_seasonality(spark):
    readings = [
        reading("2021-01-10", 0.0),
        reading("2021-07-10", 30.0),
        reading("2021-07-11", 29.0),
    ]
    effect_df = holiday_effect.compute_season_adjusted_effect(
        build_fact_table(spark, readings, ["2021-07-11"])
    )
    assert ("temperature_2m_max", 14.0, -1.0) in collect_rows(
        effect_df, "measure", "plain_diff", "adjusted_diff"
    )


def test_outlook_window_spans_year_boundary(spark):
    readings = [
        reading("2021-12-24", 50.0),
        reading("2021-12-25", 2.0, rain=1.0),
        reading("2022-01-08", 4.0),
    ]
    calendar_df = staging.stg_holidays(
        create_holiday_df(
            spark, *map(holiday, ["2022-01-01", "2023-01-01", "2023-06-01"])
        )
    )
    outlook_df = trends.holiday_outlook(
        current_readings(create_weather_df(spark, *readings)), calendar_df
    )
    assert sorted(
        collect_rows(outlook_df, "date_key", "sample_days", "avg_max_temp", "pct_rainy")
    ) == [
        (date(2023, 1, 1), 2, 3.0, 50.0),
        (date(2023, 6, 1), 0, None, None),
    ]
