"""Analysis queries that run directly on the input tables in a data directory, without a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.analysis import (
    climate,
    distributions,
    holiday_effect,
    rain_forecast,
    trends,
)
from skyledger.incremental.readings import current_readings
from skyledger.models import queries as models
from skyledger.sources.inputs import read_all_weather, read_input


def _load_current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one reading per location and day, with the weekly updates applied."""
    return current_readings(read_all_weather(spark, data_dir)).filter(
        "country_code IS NOT NULL"
    )


def holiday_effect_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holiday and regular-day weather per location and year, including the year-over-year change."""
    return holiday_effect.compute_yearly_effect(models.fact_rows(spark, data_dir))


def holiday_effect_season_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each location's holiday effect relative to regular days in the same month."""
    return holiday_effect.compute_season_adjusted_effect(
        models.fact_rows(spark, data_dir)
    )


def holiday_effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each location's holiday effect on daily highs is statistically significant."""
    return holiday_effect.compute_significance(models.fact_rows(spark, data_dir))


def holiday_effect_controlled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's holiday effect on daily highs, controlling jointly for city, season and year."""
    return holiday_effect.compute_controlled_effect(models.fact_rows(spark, data_dir))


def yearly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the anomaly in each year's mean high relative to the location's other years."""
    return trends.yearly_anomalies(models.fact_rows(spark, data_dir))


def seasonal_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a warming trend and a seasonal curve to each location's daily highs."""
    return trends.fit_seasonal_trend(_load_current_readings(spark, data_dir))


def holiday_weather_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical average weather for each location's upcoming holidays."""
    return trends.holiday_outlook(
        _load_current_readings(spark, data_dir), models.stg_holidays(spark, data_dir)
    )


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of daily highs per country on holidays and regular days."""
    return distributions.temperature_percentiles(models.fact_rows(spark, data_dir))


def approx_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holidays among each location's hottest and coldest 5% of days."""
    return distributions.extreme_days(models.fact_rows(spark, data_dir))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct locations and location-days in the loaded weather per year and country."""
    return distributions.coverage(read_all_weather(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations into six climate types by their observed weather."""
    return climate.climate_clusters(_load_current_readings(spark, data_dir))


def climate_zone_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each location's climate zone with a classifier trained on the weather of labelled locations."""
    zones = read_input(spark, data_dir, "country_zones")
    return climate.classify_zones(
        models.read_cleaned_weather(spark, data_dir),
        models.dim_location(spark, data_dir),
        zones,
    )


def rain_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-day rain probabilities from 2023 onwards with a model trained on earlier years."""
    return rain_forecast.backtest(_load_current_readings(spark, data_dir))
