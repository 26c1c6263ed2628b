"""Tests for column expressions, using Python's datetime, fractions and json modules as reference implementations."""

import json
import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from skyledger.functions import calendar, exact
from skyledger.functions.json_text import parse_document
from skyledger.functions.text import decimal_text
from skyledger.functions.weather import rain_category
from skyledger.operators.counting import create_small_dataframe
from skyledger.operators.exact_sums import Mean, Total, aggregate_exactly
from tests.support.results import assert_rows, collect_rows, collect_values


def evaluate_expression(spark, expression, dtype, values):
    df = create_small_dataframe(spark, zip(values), f"value {dtype}")
    return collect_values(
        df.select(expression(F.col("value")).alias("result")), "result"
    )


def round_half_away_from_zero(value: Fraction, scale: int) -> float:
    return math.copysign(
        math.floor(abs(value) * 10**scale + Fraction(1, 2)) / 10**scale, value
    )


def test_calendar_attributes_for_leap_year(spark):
    days = [date(2020, 1, 1) + timedelta(days=offset) for offset in range(366)]
    attributes_df = create_small_dataframe(spark, zip(days), "day date").select(
        calendar.iso_weekday("day"),
        calendar.is_weekend("day"),
        calendar.day_name("day"),
        calendar.week_start("day"),
        calendar.month_label(F.month("day")),
    )
    assert collect_rows(attributes_df) == [
        (
            day.isoweekday(),
            day.isoweekday() > 5,
            f"{day:%A}",
            day - timedelta(day.weekday()),
            f"{day:%m-%b}",
        )
        for day in days
    ]


def test_seasons_start_in_march_june_september_and_december(spark):
    seasons = evaluate_expression(
        spark, calendar.season, "date", [date(2021, month, 1) for month in range(1, 13)]
    )
    assert seasons == ["Winter"] * 2 + ["Spring"] * 3 + ["Summer"] * 3 + [
        "Autumn"
    ] * 3 + ["Winter"]


def test_parse_day_accepts_only_valid_full_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "2024-02",
        " 2024-02-29",
        "2024-02-29\n",
        "2024-02-29T00:00",
        "",
        None,
    ]
    days = evaluate_expression(
        spark, calendar.parse_day, "string", ["2024-02-29", *invalid_dates]
    )
    assert days == [date(2024, 2, 29), *[None] * len(invalid_dates)]


def test_timestamp_text_ignores_fractional_seconds_and_dst(spark):
    timestamps = [datetime(2021, 3, 14, 2, 30, 0, 999999), datetime(2021, 1, 1), None]
    formatted = evaluate_expression(
        spark, calendar.timestamp_text, "timestamp_ntz", timestamps
    )
    assert formatted == ["2021-03-14 02:30:00", "2021-01-01 00:00:00", None]


def test_distinct_day_count_covers_full_leap_year(spark):
    days_df = spark.range(2 * 366).selectExpr(
        "date_add(DATE '2020-01-01', int(id % 366)) AS day"
    )
    assert days_df.agg(calendar.count_distinct_days_in_year("day")).first()[0] == 366


def test_rain_categories_include_lower_bound(spark):
    categories = evaluate_expression(
        spark, rain_category, "double", [None, 0.0, 0.01, 9.99, 10.0, 19.99, 20.0]
    )
    light = "Light/Moderate Rain"
    heavy = "Heavy Rain (10-20mm)"
    assert categories == [
        "Dry",
        "Dry",
        light,
        light,
        heavy,
        heavy,
        "Extreme Downpour (>20mm)",
    ]


def test_decimal_text_preserves_sign_of_unrounded_value(spark):
    values = [Decimal("-0.04"), Decimal("0"), Decimal("1.25"), Decimal("-1.25"), None]
    formatted = evaluate_expression(
        spark, lambda value: decimal_text(value, signed=True), "decimal(5,2)", values
    )
    assert formatted == ["-0.0", "+0.0", "+1.3", "-1.3", None]


def test_mean_rounds_half_away_from_zero(spark):
    readings = [("up", "1.00"), ("up", "1.01"), ("down", "-1.00"), ("down", "-1.01")]
    df = create_small_dataframe(
        spark,
        [*((key, Decimal(x)) for key, x in readings), ("none", None)],
        "key string, x dec(5,2)",
    )
    means_df = (
        exact.ensure_weight_column(df)
        .groupBy("key")
        .agg(exact.round_half_up(exact.mean("x"), 2))
    )
    assert dict(collect_rows(means_df)) == {"up": 1.01, "down": -1.01, "none": None}


def compute_raw_aggregates(spark, groups: dict[int, Counter]):
    weighted_rows = (
        (key, x, weight)
        for key, counts in groups.items()
        for x, weight in [*counts.items(), (None, 1)]
    )
    aggregates = {"total": Total("x", 2), "tenths": Total("x", 1), "mean": Mean("x", 2)}
    return aggregate_exactly(
        create_small_dataframe(spark, weighted_rows, "key int, x double, copies long"),
        ["key"],
        aggregates,
    )


@pytest.mark.parametrize("copies", [1, 10**9])
def test_raw_sums_use_decimal_repr_of_doubles_at_any_magnitude(spark, copies):
    choices = random.Random(7).choices
    values = [
        0.1,
        0.2,
        1.005,
        -2.675,
        0.30000000000000004,
        0.29999999999999993,
        1e-7,
        99999.9,
        1234567.895,
        -0.005,
    ]
    values += [
        1e290,
        -1e290,
        2e23,
        -1e23,
        -1e23,
        5e-324,
        -1e-300,
        0.0005,
        0.0045,
        -123456789012.345,
    ]
    groups = {key: Counter(choices(values, k=1 + key % 6)) for key in range(1200)}
    groups = {
        key: Counter({x: count * copies for x, count in counts.items()})
        for key, counts in groups.items()
    }
    sums = {
        key: sum(Fraction(repr(x)) * count for x, count in counts.items())
        for key, counts in groups.items()
    }
    assert sorted(collect_rows(compute_raw_aggregates(spark, groups))) == [
        (
            key,
            *(round_half_away_from_zero(sums[key], scale) for scale in (2, 1)),
            round_half_away_from_zero(sums[key] / n, 2),
        )
        for key, n in ((key, counts.total()) for key, counts in groups.items())
    ]


def test_rounded_totals_are_exact_for_extreme_magnitudes(spark):
    groups = {1: Counter([1000000000000.065, -1e12]), 2: Counter([0.005, -1e-20])}
    groups[3] = Counter([1e300, 3e300, 3e300, 1.5])
    totals_df = compute_raw_aggregates(spark, groups | {4: Counter()}).select(
        "key", "total"
    )
    assert_rows(totals_df, [(1, 0.07), (2, 0.0), (3, 7e300), (4, None)])


def test_parse_document_accepts_only_well_formed_json(spark):
    json_strings = ['{"a": 1}', ' {"a":\n2, "b": []} ']
    # Synthetic examples of malformed JSON.
    json_strings += [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}, {"a": 2}',
        "{'a': 1}",
        '{"a": 1,}',
        "",
    ]
    json_strings += [
        '{"a": 1}],"x":[1',
        '{"a": 1}],"x":[',
        '{"a": 1}]}}',
        '{"a": 1}]},"x":{"y":[',
        '{"a": 1},"x":2',
    ]

    def parse_with_stdlib(text):
        try:
            return {"a": json.loads(text)["a"]}
        except ValueError:
            return None

    documents = evaluate_expression(
        spark,
        lambda text: parse_document(text, "struct<a: int>"),
        "string",
        json_strings,
    )
    assert documents == [parse_with_stdlib(text) for text in json_strings]
