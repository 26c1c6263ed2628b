"""Evaluate the machine learning models on held-out data and against simple baselines."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from skyledger.analysis import climate, queries, rain_forecast
from skyledger.functions.weather import (
    MAX_TEMP,
    LOCATION,
    LOCATION_DAY_KEY,
    PRECIPITATION,
)
from skyledger.incremental.readings import current_readings
from skyledger.operators.counting import create_small_dataframe
from skyledger.operators.discriminant import fit_discriminant
from skyledger.sources.inputs import read_all_weather
from tests.support.results import (
    assert_rows,
    collect_rows,
    run_sql_specification,
    collect_values,
)
from tests.support.rows import reading, create_weather_df, write_tables


@pytest.fixture(scope="module")
def readings(small_data) -> pd.DataFrame:
    readings_pdf = (
        run_sql_specification("weather_upsert", small_data)
        .to_pandas()
        .dropna(subset="country_code")
    )
    return readings_pdf.astype({MAX_TEMP: float, PRECIPITATION: float})


@pytest.fixture(scope="module")
def clusters(spark, small_data) -> pd.DataFrame:
    return (
        queries.climate_clusters(spark, small_data)
        .toPandas()
        .set_index(list(LOCATION))
        .sort_index()
    )


def test_climate_profiles_match_pandas(readings, clusters):
    with_month = readings.assign(month=[day.month for day in readings["date_key"]])
    monthly = with_month.pivot_table(MAX_TEMP, list(LOCATION), "month").dropna()
    means = readings.groupby(list(LOCATION))[[MAX_TEMP, PRECIPITATION]].mean()
    expected = pd.DataFrame(
        {
            "mean_max": means[MAX_TEMP],
            "swing": monthly.max(axis=1) - monthly.min(axis=1),
            "mean_precip": means[PRECIPITATION],
        }
    )
    pd.testing.assert_frame_equal(
        clusters.drop(columns="cluster_id"), expected.dropna().sort_index(), rtol=1e-9
    )


def test_clusters_converge_with_lower_inertia_than_temperature_quantiles(clusters):
    features = clusters[list(climate.CLUSTER_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(clusters["cluster_id"]).mean()
    nearest_centroid = np.linalg.norm(
        scaled.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (
        list(centroids.index) == list(range(6))
        and centroids["mean_max"].is_monotonic_increasing
    )
    assert (nearest_centroid == clusters["cluster_id"]).mean() >= 0.98
    assert compute_inertia(clusters["cluster_id"]) <= 0.4 * compute_inertia(
        pd.qcut(clusters["mean_max"], 6, labels=False)
    )


def test_clusters_are_independent_of_partitioning(spark, small_data, clusters):
    repartitioned_df = (
        current_readings(read_all_weather(spark, small_data))
        .dropna(subset="country_code")
        .repartition(5)
    )
    result_df = climate.climate_clusters(repartitioned_df).select(
        *LOCATION, "cluster_id"
    )
    assert_rows(result_df, clusters["cluster_id"].reset_index().itertuples(index=False))


def test_identical_profiles_share_a_cluster_with_fewer_locations_than_clusters(spark):
    rows = [
        reading(f"2021-{month:02d}-01", city=city)
        for month in range(1, 13)
        for city in ("Ashby", "Birch")
    ]
    result_df = climate.climate_clusters(
        current_readings(
            create_weather_df(spark, *rows, reading("2021-01-01", city="New"))
        )
    )
    assert_rows(
        result_df,
        [("Ashby", "XA", 20.0, 0.0, 0.0, 0), ("Birch", "XA", 20.0, 0.0, 0.0, 0)],
    )


def test_zones_are_predicted_for_held_out_locations(spark, small_data):
    predictions = queries.climate_zone_classifier(spark, small_data).toPandas()
    day_counts = (
        run_sql_specification("stg_weather", small_data)
        .to_pandas()
        .groupby(list(LOCATION))["date_key"]
        .nunique()
    )
    train, held_out, unlabelled = (
        predictions[predictions["split"] == split]
        for split in ("train", "test", "unknown")
    )
    assert sorted(zip(predictions["city_name"], predictions["country_code"])) == sorted(
        day_counts[day_counts >= 365].index
    )
    assert (held_out["location_id"] % 5 == 0).all() and (
        train["location_id"] % 5 != 0
    ).all()
    assert len(unlabelled) == predictions["known_zone"].isna().sum()
    assert set(predictions["predicted_zone"]) <= set(train["known_zone"])
    assert (held_out["predicted_zone"] == held_out["known_zone"]).mean() >= 0.85


def test_zone_classifier_does_not_leak_held_out_labels(spark, tmp_path):
    def make_daily_readings(city, country, high, num_days=365):
        dates = (
            str(date(2021, 1, 1) + timedelta(days=offset)) for offset in range(num_days)
        )
        return [reading(day, high, None, city=city, country=country) for day in dates]

    # 'E' sorts fifth by name, so it is held out. Its country's zone label contradicts its weather.
    locations = [
        ("A", "XC", 1.0),
        ("B", "XC", 3.0),
        ("C", "XH", 29.0),
        ("D", "XH", 31.0),
        ("E", "XC", 30.0),
    ]
    locations += [
        ("F", "XU", 2.0),
        ("G", "XU", None),
        ("H", None, 2.0),
        ("I", "XC", 2.0, 364),
    ]
    weather_rows = [
        row for location in locations for row in make_daily_readings(*location) * 2
    ]
    zones = [("XC", "UTC", "Cold"), ("XH", "UTC", "Hot")]
    result_df = queries.climate_zone_classifier(
        spark, write_tables(tmp_path, bronze_weather=weather_rows, country_zones=zones)
    )
    *with_measures, without_measures = sorted(
        collect_rows(result_df, "city_name", "split", "predicted_zone")
    )
    assert with_measures[3:] == [
        ("D", "train", "Hot"),
        ("E", "test", "Hot"),
        ("F", "unknown", "Cold"),
    ]
    assert without_measures in [("G", "unknown", "Cold"), ("G", "unknown", "Hot")]


def test_discriminant_handles_single_example_classes_and_empty_training_set(spark):
    df = create_small_dataframe(
        spark,
        [("cold", -1.0, 0.0), ("it's hot", 1.0, 0.0)],
        "zone string, x double, flat double",
    )
    for train_df, expected in ((df, ["cold", "it's hot"]), (df.limit(0), [None, None])):
        prediction_col = fit_discriminant(train_df, "zone", ["x", "flat"])
        assert (
            collect_values(df.select(prediction_col.alias("predicted")), "predicted")
            == expected
        )


def test_rain_forecast_beats_per_location_base_rate(spark, small_data, readings):
    labelled = readings.dropna(subset=PRECIPITATION).assign(
        rained=lambda pdf: pdf[PRECIPITATION] > 0
    )
    examples = labelled.merge(
        labelled[list(LOCATION)].assign(
            date_key=labelled["date_key"] + timedelta(days=1)
        )
    )
    is_test = examples["date_key"] >= date(2023, 1, 1)
    base_rates = (
        examples[~is_test].groupby(list(LOCATION))["rained"].mean().rename("usual")
    )

    forecast = queries.rain_probability_model(spark, small_data).toArrow()
    columns = [*LOCATION_DAY_KEY, "rained"]
    assert_rows(
        forecast.select(columns), examples.loc[is_test, columns].itertuples(index=False)
    )
    scored = forecast.to_pandas().join(base_rates, on=list(LOCATION))
    baseline = scored["usual"].fillna(examples.loc[~is_test, "rained"].mean())
    brier_scores = [
        ((probability - scored["rained"]) ** 2).mean()
        for probability in (scored["rain_probability"], baseline)
    ]
    assert scored["rain_probability"].between(0, 1).all()
    assert brier_scores[0] <= 0.95 * brier_scores[1]


def test_rain_forecast_has_no_same_day_target_leakage(spark):
    history = [reading(f"2022-12-{day}", rain=float(day % 3)) for day in range(20, 32)]

    def run_backtest(rain):
        readings_df = current_readings(
            create_weather_df(spark, *history, reading("2023-01-01", rain=rain))
        )
        return collect_rows(
            rain_forecast.backtest(readings_df), "date_key", "rain_probability"
        )

    assert run_backtest(0.0) == run_backtest(9.0) != []


def test_rain_probability_defaults_to_half_without_training_data(spark):
    readings_df = current_readings(
        create_weather_df(spark, reading("2023-01-01"), reading("2023-01-02"))
    )
    assert collect_values(rain_forecast.backtest(readings_df), "rain_probability") == [
        0.5
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.climate_clusters,
        queries.climate_zone_classifier,
        queries.rain_probability_model,
    ],
)
def test_empty_input_returns_no_predictions(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []
