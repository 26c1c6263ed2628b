"""Queries that run a streaming job over a whole data directory in a scratch warehouse and return its output."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.weather import LOCATION_DAY_KEY, MEASURES
from skyledger.models.queries import stg_holidays
from skyledger.sources.inputs import read_input, stream_input
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import ingest, marts


def _stream_weather_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, "weather_updates")


def stream_payload_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the weather responses as a stream and report the outcome of each."""
    warehouse = Warehouse.scratch(spark)
    cities = read_input(spark, data_dir, "city_config")
    ingest.payload_ingest(
        warehouse, stream_input(spark, data_dir, "weather_payloads"), cities
    ).catch_up()
    return ingest.build_ingest_report(warehouse)


def stream_silver_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the weekly deliveries and return them cleaned, deduplicated and enriched with holidays."""
    warehouse = Warehouse.scratch(spark)
    ingest.silver_enrich(
        warehouse,
        _stream_weather_updates(spark, data_dir),
        stg_holidays(spark, data_dir),
    ).catch_up()
    detail_columns = (
        "year",
        "month",
        "day",
        "day_of_week",
        "local_name",
        "holiday_type",
        "is_global_holiday",
    )
    return (
        warehouse.table(*ingest.LIVE_SILVER)
        .read()
        .drop(*detail_columns, "_source_system")
    )


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date and reading for each location."""
    warehouse = Warehouse.scratch(spark)
    marts.latest_readings(
        warehouse, _stream_weather_updates(spark, data_dir)
    ).catch_up()
    return warehouse.read(marts.LAYER, "latest_readings").select(
        *LOCATION_DAY_KEY, *MEASURES, "_ingested_at"
    )


def stream_weekly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage and extreme readings per country and observation week."""
    warehouse = Warehouse.scratch(spark)
    marts.weekly_extremes(
        warehouse, _stream_weather_updates(spark, data_dir)
    ).catch_up()
    return warehouse.read(marts.LAYER, "weekly_extremes")


def stream_rain_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's rain probability on holidays and regular days, with corrections applied."""
    warehouse = Warehouse.scratch(spark)
    marts.rain_probability(
        warehouse,
        _stream_weather_updates(spark, data_dir),
        stg_holidays(spark, data_dir),
    ).catch_up()
    return warehouse.read(marts.LAYER, "rain_probability")


def stream_holiday_rain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each location and holiday on which heavy rain was reported."""
    warehouse = Warehouse.scratch(spark)
    marts.holiday_rain_alerts(
        warehouse,
        _stream_weather_updates(spark, data_dir),
        stg_holidays(spark, data_dir),
    ).catch_up()
    return warehouse.read(marts.LAYER, "holiday_rain_alerts")
