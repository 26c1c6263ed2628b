"""Test built-in queries on small inputs against hand-calculated results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from skyledger.ready_made import discover_queries
from tests.support.results import assert_rows, collect_rows
from tests.support.rows import (
    configured,
    make_daily_weather_body,
    holiday,
    make_holiday_record,
    make_holiday_response,
    reading,
    make_weather_response,
    write_tables,
)

LATER_LOAD_DATE = "2024-01-04"
MAY_DATES = [f"2021-05-{day:02}" for day in range(1, 32)]

# Two calendar rows and two holiday variants, so each reading on this date fans out to four fact rows.
FAN_OUT_HOLIDAYS = [holiday(MAY_DATES[0]), holiday(MAY_DATES[0], local="Laternentag")]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def day(iso_date):
    return date.fromisoformat(iso_date)


def test_null_profile_counts_duplicates_but_not_empty_strings(run):
    weather = [
        *[reading(None, city="")] * 2,
        reading(MAY_DATES[0], rain=None, loaded=LATER_LOAD_DATE),
    ]
    profile_df = run(
        "dq_null_profile",
        bronze_weather=weather,
        bronze_holidays=[holiday(MAY_DATES[0])],
    )
    assert profile_df.count() == 2 * 9 + 10
    assert_rows(
        profile_df.filter("NOT passed").drop("passed"),
        [
            ("bronze_weather", "20231207_000000", "obs_time", 2, 2),
            ("bronze_weather", "20240104_000000", "precipitation_sum", 1, 1),
            ("bronze_holidays", "20231207_000000", "local_name", 1, 1),
        ],
    )


def test_duplicate_check_distinguishes_reloads_from_conflicts(run):
    near_duplicates = [
        reading(MAY_DATES[0]),
        reading(MAY_DATES[0], 20.001, city=" Ashby"),
    ]
    reloaded = [
        reading(MAY_DATES[1], None),
        reading(MAY_DATES[1], None, loaded=LATER_LOAD_DATE),
    ]
    conflicting = [
        reading(MAY_DATES[2]),
        reading(MAY_DATES[2], 21.0),
        reading(MAY_DATES[2], loaded=LATER_LOAD_DATE),
    ]
    null_country = [
        reading(MAY_DATES[3], max_temp, country=None) for max_temp in (1.0, 2.0)
    ]
    assert_rows(
        run(
            "dq_duplicate_days",
            bronze_weather=near_duplicates + reloaded + conflicting + null_country,
        ),
        [
            (day(MAY_DATES[1]), "Ashby", "XA", 2, 2, 1, False),
            (day(MAY_DATES[2]), "Ashby", "XA", 3, 2, 2, True),
        ],
    )


def test_detects_all_four_orphan_key_types(run):
    weather = [
        reading(MAY_DATES[0]),
        reading(MAY_DATES[0], country=None),
        *(reading(d, country="xb") for d in MAY_DATES[:2] * 2),
    ]
    cities = [
        configured(1, " Ashby", "xa"),
        configured(2, "ASHBY"),
        configured(3, "ASHBY "),
    ]
    lookups = {
        "bronze_holidays": [holiday(MAY_DATES[0], None, "XB")],
        "country_zones": [("XA", "UTC", "Polar")],
    }
    assert_rows(
        run("dq_orphan_keys", bronze_weather=weather, city_config=cities, **lookups),
        [
            ("weather_not_configured", "Ashby", "XB", 2),
            ("configured_without_weather", "ASHBY", "XA", 2),
            ("country_without_calendar", None, "XA", 1),
            ("country_without_zone", None, "XB", 2),
        ],
    )


def test_reconciliation_and_fanout_track_row_counts_per_stage(run):
    weather = [
        *map(reading, [MAY_DATES[0], MAY_DATES[0], MAY_DATES[1], None]),
        *(reading(MAY_DATES[0], country=c) for c in (None, "xb")),
    ]
    tables = {"bronze_weather": weather, "bronze_holidays": FAN_OUT_HOLIDAYS}
    assert_rows(
        run("dq_fact_reconciliation", **tables),
        [
            ("XA", 4, 1, 1, 2, 3, 5, False),
            ("XB", 1, 0, 0, 1, 1, 1, True),
            (None, 1, 0, 0, 1, 1, 0, False),
        ],
    )
    assert_rows(
        run("dq_calendar_fanout", **tables), [("XA", day(MAY_DATES[0]), 1, 1, 2, 4)]
    )


def test_freshness_thresholds_are_inclusive(run):
    load_times = {
        "A": "2024-02-29 23:00",
        "B": "2024-02-28",
        "C": "2024-02-05",
        "D": "2024-02-04",
    }
    updates = [
        reading(MAY_DATES[0], city=city, loaded=loaded_at)
        for city, loaded_at in load_times.items()
    ]
    existing_rows = [reading(MAY_DATES[5], city=" A"), reading(None, city="E")]
    cities = [configured(city_id, city) for city_id, city in enumerate("ABCDEE")]
    freshness_df = run(
        "dq_freshness",
        bronze_weather=existing_rows,
        weather_updates=updates,
        city_config=cities,
    ).orderBy("city")
    assert collect_rows(freshness_df)[0] == (
        "A",
        "XA",
        day(MAY_DATES[5]),
        datetime(2024, 2, 29, 23),
        7,
        "weekly",
    )
    _, *remaining_rows = collect_rows(freshness_df, "age_days", "status")
    assert remaining_rows == [
        (8, "monthly"),
        (31, "monthly"),
        (32, "stale"),
        (None, "never"),
    ]


def test_first_valid_response_determines_fetch_outcome(run):
    valid_body = make_daily_weather_body(*MAY_DATES[:3])
    responses = [
        make_weather_response(1, 1, valid_body, status=502),
        make_weather_response(2, 1, valid_body, attempt=2),
        make_weather_response(
            3, 2, make_daily_weather_body(MAY_DATES[0], precipitation_sum=[])
        ),
        make_weather_response(4, 2, valid_body, attempt=2),
        make_weather_response(5, 3, "{}"),
        make_weather_response(6, 4, valid_body[:-1]),
        make_weather_response(7, 99, valid_body),
    ]
    assert_rows(
        run(
            "fetch_outcome_audit",
            weather_payloads=responses,
            city_config=map(configured, range(1, 6)),
        ).drop("city"),
        [
            (1, 2, 1, 2, "loaded", 3),
            (2, 2, 0, 1, "ragged", 0),
            (3, 1, 0, 1, "empty", 0),
            (4, 1, 1, None, "failed", 0),
            (5, 0, 0, None, "missing", 0),
        ],
    )


MOVED_HOLIDAY_TABLES = {
    "bronze_weather": [
        reading(MAY_DATES[0]),
        reading(MAY_DATES[0], 30.0),
        reading(MAY_DATES[2]),
        reading("2022-05-01", 10.0, rain=3.0),
    ],
    "bronze_holidays": [
        *map(holiday, [MAY_DATES[0], "2022-05-01"]),
        holiday(MAY_DATES[2], "Fair"),
        holiday(MAY_DATES[2], "Old"),
    ],
    "holiday_payloads": [
        make_holiday_response(
            1,
            2021,
            [
                make_holiday_record(MAY_DATES[1]),
                *(make_holiday_record(MAY_DATES[2], n) for n in (" Fair", "New")),
            ],
        ),
        make_holiday_response(2, 2022, [make_holiday_record("2022-06-01", None)]),
    ],
    "city_config": [configured(1)],
}


def test_amendments_remove_and_add_moved_holiday_and_skip_years_without_valid_data(run):
    assert_rows(
        run("calendar_amendments", **MOVED_HOLIDAY_TABLES).drop("country_code"),
        [
            (day(MAY_DATES[0]), "Lantern Day", "removed", 2),
            (day(MAY_DATES[1]), "Lantern Day", "added", 0),
            (day(MAY_DATES[2]), "Old", "removed", 1),
            (day(MAY_DATES[2]), "New", "added", 1),
        ],
    )


def test_restatement_reports_before_and_after_metrics_per_holiday(run):
    assert_rows(
        run("calendar_restatement", **MOVED_HOLIDAY_TABLES).drop(
            "city", "country_code"
        ),
        [
            ("Lantern Day", "restated", 3, 1, 20.0, 10.0, 1.0, 3.0),
            ("Fair", "same", 1, 1, 20.0, 20.0, 0.0, 0.0),
            ("Old", "removed", 1, None, 20.0, None, 0.0, None),
            ("New", "added", None, 1, None, 20.0, None, 0.0),
        ],
    )


def test_day_is_unchanged_only_if_reading_sets_match(run):
    fetched_values = (20.5, 10.5, 1.5)
    existing_rows = [
        reading(MAY_DATES[0]),
        *(reading(d, *fetched_values) for d in MAY_DATES[1:3]),
        reading(MAY_DATES[1], *fetched_values, loaded=LATER_LOAD_DATE),
    ]
    tables = {
        "weather_payloads": [
            make_weather_response(1, 1, make_daily_weather_body(*MAY_DATES[1:6]))
        ],
        "city_config": [configured(1)],
    }
    revisions_df = run(
        "refresh_revisions",
        bronze_weather=[*existing_rows, reading(MAY_DATES[2])],
        **tables,
    )
    assert_rows(revisions_df, [("Ashby", "XA", 3, 1, 1, 1)])


def test_refetch_plan_covers_window_boundaries_and_all_gaps(run):
    tables = {
        "bronze_weather": map(reading, ["2019-02-27", "2019-03-02", "2019-03-04"])
    }
    tables["weather_updates"] = [reading("2024-02-28", None)]
    cities = [configured(7), configured(5, "Ashby "), configured(9, "B")]
    plan_df = run("weather_refetch_plan", city_config=cities, **tables)
    assert_rows(
        plan_df.select("city_id", "start_date", "end_date", "missing_days"),
        [
            (5, day("2019-02-28"), day("2019-03-01"), 2),
            (5, day("2019-03-03"), day("2019-03-03"), 1),
            (5, day("2019-03-05"), day("2024-02-27"), 1821),
            (5, day("2024-02-29"), day("2024-02-29"), 1),
            (9, day("2019-02-28"), day("2024-02-29"), 1828),
        ],
    )


def test_anomalies_are_row_weighted_and_yoy_change_requires_previous_year(run):
    leap_year_rows = [
        reading(str(date(2020, 1, 1) + timedelta(n)), 10.0 if n == 0 else None)
        for n in range(366)
    ]
    weather = [*leap_year_rows, reading(MAY_DATES[0], 20.0), reading("2023-01-01", 0.0)]
    assert_rows(
        run(
            "yearly_anomalies", bronze_weather=weather, bronze_holidays=FAN_OUT_HOLIDAYS
        ).drop("city", "country_code"),
        [
            (2020, 10.0, -6.0, None, 366, False),
            (2021, 20.0, 15.0, 10.0, 1, True),
            (2023, 0.0, -18.0, None, 1, True),
        ],
    )


def test_computes_yearly_holiday_effects_and_yoy_changes(run):
    max_temps = {
        MAY_DATES[0]: 25.0,
        MAY_DATES[1]: 20.0,
        "2022-05-01": 21.0,
        "2022-05-02": 23.0,
        "2024-05-01": 9.0,
        "2024-05-02": 8.0,
    }
    weather = [
        reading(d, max_temp, rain=None if d == MAY_DATES[1] else max_temp / 10)
        for d, max_temp in max_temps.items()
    ]
    holidays = [*FAN_OUT_HOLIDAYS, holiday("2022-05-01"), holiday("2024-05-01")]
    assert_rows(
        run(
            "holiday_effect_by_year", bronze_weather=weather, bronze_holidays=holidays
        ).drop("city", "country_code"),
        [
            (2021, 4, 1, 5.0, None, None, None),
            (2022, 2, 1, -2.0, -0.2, -7.0, None),
            (2024, 2, 1, 1.0, 0.1, None, None),
        ],
    )


def test_significance_counts_duplicates_and_handles_zero_variance(run):
    varying_rows = list(map(reading, MAY_DATES, [20.0, 25.0, 10.0, 12.0, None]))
    edge_case_rows = [
        *(reading(d, 0.1, city="Flat") for d in MAY_DATES[:4]),
        *(reading(d, city="Brief") for d in MAY_DATES[:3]),
    ]
    holidays = [*FAN_OUT_HOLIDAYS, holiday(MAY_DATES[1], "Fair")]
    significance_df = run(
        "holiday_effect_significance",
        bronze_weather=varying_rows + edge_case_rows,
        bronze_holidays=holidays,
    )
    # The sample variance is 5 for holidays (20, 20, 20, 20, 25) and 2 for regular days (10, 12).
    assert_rows(
        significance_df.drop("country_code"),
        [
            ("Ashby", 5, 2, 10.0, math.sqrt(2), 10 / math.sqrt(2), True),
            ("Flat", 5, 2, 0.0, 0.0, None, False),
        ],
    )


def test_percentiles_and_extreme_days_count_duplicates(run):
    tables = {
        "bronze_weather": list(
            map(reading, MAY_DATES, [30.0, *map(float, range(1, 30)), None])
        )
    }
    assert_rows(
        run(
            "approx_temperature_percentiles", bronze_holidays=FAN_OUT_HOLIDAYS, **tables
        ),
        [("XA", "Holiday", 4, 30, 30, 30), ("XA", "Regular Day", 29, 2, 15, 28)],
    )
    extremes_df = run("approx_extreme_days", bronze_holidays=FAN_OUT_HOLIDAYS, **tables)
    assert_rows(extremes_df, [("Ashby", "XA", 33, 4, 2, 30, 2, 4, 0, 4)])


def test_coverage_includes_duplicates_only_in_row_counts(run):
    existing_rows = [
        reading(MAY_DATES[0]),
        reading(f"{MAY_DATES[0]} 12:00", city="Ashby "),
        reading(MAY_DATES[0], country="XB"),
        reading(None),
    ]
    updates = [
        reading(MAY_DATES[1]),
        reading(MAY_DATES[1], city="ASHBY"),
        reading("2022-01-01", country=None),
    ]
    assert_rows(
        run("approx_coverage", bronze_weather=existing_rows, weather_updates=updates),
        [(2021, "XA", 4, 2, 3), (2021, "XB", 1, 1, 1), (2021, None, 5, 3, 4)],
    )


def test_holidays_with_null_max_temp_rank_last_and_are_never_coldest(run):
    weather = [
        reading(MAY_DATES[0], 15.0),
        reading(MAY_DATES[1], 10.0, 2.0),
        reading(MAY_DATES[2], 20.0, rain=1.0),
    ]
    weather.append(reading(MAY_DATES[3], None))
    holidays = list(map(holiday, MAY_DATES, ["b", "B", "B", "A"]))
    assert_rows(
        run("app_holiday_stats", bronze_weather=weather, bronze_holidays=holidays).drop(
            "city"
        ),
        [
            ("B", 2, 15.0, 6.0, 0.5, 20, 2, 1, True, False),
            ("b", 1, 15.0, 10.0, 0.0, 15, 10, 2, False, True),
            ("A", 1, None, 10.0, 0.0, None, 10, 3, False, False),
        ],
    )


def test_city_directory_groups_by_name_and_includes_cities_without_facts(run):
    weather = [
        reading(MAY_DATES[0]),
        reading("2020-12-24", country="XB"),
        reading(MAY_DATES[0], city="Lost", country=None),
    ]
    holidays = [
        holiday("2020-12-24", country="XB"),
        holiday(MAY_DATES[0]),
        holiday("2021-01-01"),
    ]
    assert_rows(
        run("app_city_directory", bronze_weather=weather, bronze_holidays=holidays),
        [
            ("Ashby", "XA", day("2020-12-24"), day(MAY_DATES[0]), "May, Dec"),
            ("Lost", None, None, None, ""),
        ],
    )


WEATHER_RECORD_TABLES = {
    "bronze_weather": [
        reading(MAY_DATES[0], 18.0, rain=2.0),
        reading(MAY_DATES[1], 19.95, rain=2.04),
        reading(MAY_DATES[2], -0.04, -3.0, rain=-1.0),
        reading(MAY_DATES[3], None),
        reading(MAY_DATES[4], rain=None),
        reading("2022-01-01", 30.0, rain=1.0),
    ],
    "bronze_holidays": [
        *FAN_OUT_HOLIDAYS,
        *(holiday(d, "Fair") for d in MAY_DATES[1:5]),
    ],
}


def test_wettest_ranking_numbers_duplicates_separately_with_nulls_last(run):
    ranking_df = run("overview_wettest_ranking", **WEATHER_RECORD_TABLES)
    assert_rows(
        ranking_df.select("place", "date_key"),
        enumerate((day(MAY_DATES[n]) for n in (1, 0, 0, 0, 0, 2, 3, 4)), 1),
    )


def test_record_lists_rank_before_rounding_and_differ_on_null_max_temp(run):
    city_records_df = run("app_holiday_records", **WEATHER_RECORD_TABLES).select(
        "list_name", "place", "precip_mm", "max_temp_c"
    )
    duplicate_rows = [("wettest", rank, 2.0, 18.0) for rank in range(2, 6)]
    assert_rows(
        city_records_df,
        [("wettest", 1, 2.0, 20.0), *duplicate_rows, ("hot_dry", 1, 0.0, 0.0)],
    )
    overall_records_df = run("insight_holiday_records", **WEATHER_RECORD_TABLES).drop(
        "date_key", "city", "holiday_name"
    )
    driest_rows = [("driest", 1, 0, Decimal("-0.04")), ("driest", 2, 0, None)]
    assert_rows(
        overall_records_df,
        [
            ("wettest", 1, Decimal("2.04"), Decimal("19.95")),
            *duplicate_rows,
            *driest_rows,
        ],
    )


def test_key_finding_sentences_include_subject_and_figures(run):
    non_holiday_row = reading(MAY_DATES[9], None, rain=None, city="Birch")
    findings_df = run(
        "app_key_findings",
        **WEATHER_RECORD_TABLES
        | {
            "bronze_weather": [
                *WEATHER_RECORD_TABLES["bronze_weather"],
                non_holiday_row,
            ]
        },
    )
    assert_rows(
        findings_df.drop("sentence"),
        [
            ("Ashby", "overall", "cooler and wetter", "14.0|0.4|8|1|0.0"),
            ("Ashby", "rain", "less rainy", "63|100"),
            ("Ashby", "best_holiday", "Lantern Day", "18.0|18.0"),
            ("Ashby", "coldest_holiday", "Fair", "13.3|-3.0"),
            ("Ashby", "hottest_year", "2022", "30.0"),
            ("Ashby", "wettest_year", "2021", "10|8"),
            ("Ashby", "wettest", "Fair", "2021-05-02|2.0"),
            ("Ashby", "hot_dry", "Fair", "2021-05-03|-0.0"),
            ("Birch", "wettest_year", "2021", "0|1"),
        ],
    )
    for subject, figures, sentence in collect_rows(
        findings_df, "subject", "figures", "sentence"
    ):
        assert all(part in sentence for part in (subject, *figures.split("|")))
