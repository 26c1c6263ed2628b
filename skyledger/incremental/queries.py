"""Run incremental jobs on a data directory: `bronze_weather` is the initial load, `weather_updates` the increment."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import DEFAULT_RUN, LoadRun
from skyledger.incremental import backfill, changes, readings, weekly, yearly_mart
from skyledger.incremental.batches import append_batches
from skyledger.incremental.locations import merge_locations
from skyledger.incremental.refetch import build_refetch_plan
from skyledger.incremental.restatement import restate_calendar
from skyledger.models import queries as models
from skyledger.models import staging
from skyledger.plans.queries import build_scratch_warehouse
from skyledger.sources.holiday_feed import bronze_holiday_rows, parse_calendar_responses
from skyledger.sources.inputs import register_inputs, read_all_weather, read_input
from skyledger.sources.weather_feed import bronze_weather_rows
from skyledger.storage.warehouse import Warehouse


def bronze_append_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each weekly batch to the bronze table exactly once and return a summary of every batch."""
    bronze = register_inputs(
        Warehouse.scratch(spark).table("bronze", "weather"), data_dir, "bronze_weather"
    )
    return append_batches(bronze, read_input(spark, data_dir, "weather_updates"))


def weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one reading per location and day, upsert the weekly updates, and return the table."""
    target = readings.readings_table(Warehouse.scratch(spark))
    readings.merge_readings(target, read_input(spark, data_dir, "bronze_weather"))
    readings.merge_readings(target, read_input(spark, data_dir, "weather_updates"))
    return target.read()


def incremental_yearly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly climate mart, refresh the groups affected by the weekly updates, and return it."""
    mart = yearly_mart.mart_table(Warehouse.scratch(spark))
    history = models.read_cleaned_weather(spark, data_dir)
    yearly_mart.store_yearly_mart(mart, history)
    yearly_mart.refresh_yearly_mart(
        mart, history, read_input(spark, data_dir, "weather_updates")
    )
    return mart.read()


def dim_location_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, insert new locations from the weekly updates, and return it."""
    dimension = Warehouse.scratch(spark).table("gold", "dim_location")
    dimension.replace(models.dim_location(spark, data_dir))
    updates = read_input(spark, data_dir, "weather_updates")
    return merge_locations(
        dimension, updates, read_input(spark, data_dir, "country_zones")
    )


def calendar_amendments(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Return the holidays that the landed calendars add or remove, with counts of affected observations."""
    payloads = read_input(spark, data_dir, "holiday_payloads")
    cities = read_input(spark, data_dir, "city_config")
    fetched = bronze_holiday_rows(parse_calendar_responses(payloads, cities, run), run)
    old_holidays = models.stg_holidays(spark, data_dir)
    new_holidays = staging.stg_holidays(fetched)
    return changes.calendar_amendments(
        old_holidays, new_holidays, read_input(spark, data_dir, "bronze_weather")
    )


def refresh_revisions(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Count the days per location that loading the landed weather would add, drop, revise or leave unchanged."""
    payloads = read_input(spark, data_dir, "weather_payloads")
    cities = read_input(spark, data_dir, "city_config")
    return changes.summarise_revisions(
        read_input(spark, data_dir, "bronze_weather"),
        bronze_weather_rows(payloads, cities, run),
    )


def weather_refetch_plan(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Return the weather API requests needed to fill each configured location's gaps in the rolling window."""
    return build_refetch_plan(
        read_input(spark, data_dir, "city_config"),
        read_all_weather(spark, data_dir),
        run,
    )


def weather_gap_backfill(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Backfill missing weather dates from the landed responses and report the remaining gaps per location."""
    bronze = Warehouse.scratch(spark).table("bronze", "weather")
    cities = read_input(spark, data_dir, "city_config")
    register_inputs(bronze, data_dir, "bronze_weather", "weather_updates")
    backfill.backfill(
        bronze, read_input(spark, data_dir, "weather_payloads"), cities, run
    )
    return backfill.build_backfill_report(bronze, cities, run)


def calendar_restatement(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Build the warehouse, apply the landed calendars, and report the changes to each location's holiday metrics."""
    payloads = read_input(spark, data_dir, "holiday_payloads")
    cities = read_input(spark, data_dir, "city_config")
    return restate_calendar(
        build_scratch_warehouse(spark, data_dir), payloads, cities, run
    )


def weekly_warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema and its marts, apply the weekly updates, and return the fact table."""
    star_schema = weekly.WeeklyStarSchema(Warehouse.scratch(spark))
    country_zones = read_input(spark, data_dir, "country_zones")
    star_schema.start(
        read_input(spark, data_dir, "bronze_weather"),
        models.stg_holidays(spark, data_dir),
        country_zones,
    )
    star_schema.take_in(read_input(spark, data_dir, "weather_updates"), country_zones)
    return star_schema.fact.read().drop(*weekly.LINEAGE_COLUMNS)
