"""Compare the distributed least-squares fits with NumPy fits on the full design matrix."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.analysis import queries, trends
from skyledger.functions.weather import MAX_TEMP, LOCATION
from skyledger.operators.counting import create_small_dataframe
from skyledger.operators.fixed_effects import fit_two_way_fixed_effects
from skyledger.operators.regression import fit_least_squares
from tests.support.results import assert_rows, run_sql_specification
from tests.support.rows import reading, write_tables


def fit(design: np.ndarray, target: pd.Series) -> tuple[np.ndarray, float]:
    values = target.to_numpy(dtype=float)
    coefficients = np.linalg.lstsq(design, values)[0]
    return coefficients, float(np.sqrt(np.mean((values - design @ coefficients) ** 2)))


@pytest.mark.parametrize("data", ["tiny_data", "odd_data", "empty_data"])
def test_controlled_effect_matches_dummy_variable_regression(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    fact_pdf = (
        run_sql_specification("fact_daily_weather", data_dir)
        .to_pandas()
        .dropna(subset=MAX_TEMP)
    )
    for country, group in fact_pdf.groupby("country_code"):
        dummies = [
            pd.get_dummies(group.groupby(["city", "month"]).ngroup()),
            pd.get_dummies(group["year"]),
        ]
        design = np.column_stack([*dummies, group["is_holiday"]]).astype(float)
        coefficients, rmse = fit(design, group[MAX_TEMP])
        is_identifiable = np.linalg.matrix_rank(design) > np.linalg.matrix_rank(
            design[:, :-1]
        )
        effect = coefficients[-1] if is_identifiable else None
        expected.append((country, len(group), group["is_holiday"].sum(), effect, rmse))
    assert_rows(queries.holiday_effect_controlled(spark, data_dir), expected)


def test_effect_is_null_when_collinear_with_unit_or_period(spark):
    panels = {
        "by_period": [
            (1, 2020, False, 1.0),
            (1, 2021, True, 5.0),
            (2, 2020, False, 2.0),
            (2, 2021, True, 6.0),
        ],
        "by_unit": [
            (1, 2020, False, 1.0),
            (1, 2020, False, 3.0),
            (2, 2020, True, 5.0),
            (2, 2020, True, 7.0),
        ],
        "free": [
            (1, 2020, False, 1.0),
            (1, 2020, True, 4.0),
            (2, 2021, False, 100.0),
            (2, 2021, True, 103.0),
        ],
    }
    rows = [(name, *row) for name, panel in panels.items() for row in panel]
    panel_df = create_small_dataframe(
        spark, rows, "name string, unit int, year int, is_set boolean, value double"
    )
    assert_rows(
        fit_two_way_fixed_effects(
            panel_df, "name", ["unit"], "year", "is_set", "value"
        ),
        [
            ("by_period", 4, 2, None, 0.0),
            ("by_unit", 4, 2, None, 1.0),
            ("free", 4, 2, 3.0, 0.0),
        ],
    )


@pytest.fixture
def long_series(tmp_path) -> str:
    """Write 730 daily highs for one city and 729 for another, plus nulls, duplicates and a correction."""
    highs = np.random.default_rng(2).normal(15, 8, 730).tolist()
    days = [
        str(date(2019, 6, 1) + timedelta(days=offset + offset // 50))
        for offset in range(730)
    ]
    rows = [
        reading(day, high, city=city)
        for day, high in zip(days, highs)
        for city in ("Ashby", "Birch")
    ][:-1]
    edge_cases = [
        reading("2023-01-01", None, city="Birch"),
        reading("2023-01-02", 9999.9),
        reading(None),
        *rows[:40],
    ]
    return write_tables(
        tmp_path,
        bronze_weather=rows + edge_cases,
        weather_updates=[reading(days[3], loaded="2024-01-04")],
    )


@pytest.mark.parametrize("data", ["tiny_data", "long_series", "odd_data"])
def test_seasonal_trend_matches_per_location_regression(request, spark, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    readings_pdf = (
        run_sql_specification("weather_upsert", data_dir)
        .to_pandas()
        .dropna(subset=MAX_TEMP)
    )
    for location, group in readings_pdf.groupby(list(LOCATION)):
        years = (
            np.array([(day - trends.TREND_ORIGIN).days for day in group["date_key"]])
            / 365.25
        )
        design = np.column_stack(
            [
                np.ones(len(group)),
                years,
                np.cos(2 * np.pi * years),
                np.sin(2 * np.pi * years),
            ]
        )
        (intercept, trend, cos_coef, sin_coef), rmse = fit(design, group[MAX_TEMP])
        if len(group) >= 730:
            expected.append(
                (
                    *location,
                    len(group),
                    intercept,
                    trend,
                    np.hypot(cos_coef, sin_coef),
                    rmse,
                )
            )
    assert_rows(queries.seasonal_trend_model(spark, data_dir), expected)


def test_constant_feature_has_zero_coefficient(spark):
    df = spark.range(10).selectExpr("1 AS key", "double(id) AS x")
    result_df = fit_least_squares(
        df, ["key"], 3 + 2 * F.col("x"), {"flat": F.lit(4.0), "slope": F.col("x")}
    )
    assert_rows(result_df, [(1, 10, 3.0, 0.0, 2.0, 0.0)])
