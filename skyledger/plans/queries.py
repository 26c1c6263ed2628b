"""Entry points that run each warehouse job end to end on a data directory, in an isolated scratch warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import DEFAULT_ARCHIVE_CUTOFF, DEFAULT_RUN, LoadRun
from skyledger.operators.counting import create_small_dataframe
from skyledger.plans import lifecycle, load
from skyledger.plans.build import (
    MODELS,
    register_sources,
    build_report,
    build_warehouse,
)
from skyledger.plans.refresh import run_warehouse_tests, refresh_warehouse
from skyledger.quality.assertions import WAREHOUSE_TESTS
from skyledger.sources.inputs import SCHEMAS, register_inputs, read_input
from skyledger.storage.scratch import scratch_path
from skyledger.storage.warehouse import Warehouse


def build_scratch_warehouse(
    spark: SparkSession, data_dir: str, models: Collection[str] = tuple(MODELS)
) -> Warehouse:
    """Build the given models and their dependencies in a scratch warehouse from the bronze tables in `data_dir`."""
    warehouse = register_sources(Warehouse.scratch(spark), data_dir)
    build_warehouse(warehouse, models)
    return warehouse


def ingest_weather_payloads(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Load the landed weather responses and return the bronze rows written by the run."""
    warehouse = Warehouse.scratch(spark)
    cities_df = read_input(spark, data_dir, "city_config")
    if load.load_weather(
        warehouse, read_input(spark, data_dir, "weather_payloads"), cities_df, run
    ):
        return warehouse.read("bronze", "weather")
    return create_small_dataframe(spark, [], SCHEMAS["bronze_weather"])


def ingest_holiday_payloads(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Load the landed holiday responses and return the bronze rows written by the run."""
    warehouse = Warehouse.scratch(spark)
    cities_df = read_input(spark, data_dir, "city_config")
    if load.load_holidays(
        warehouse, read_input(spark, data_dir, "holiday_payloads"), cities_df, run
    ):
        return warehouse.read("bronze", "holidays")
    return create_small_dataframe(spark, [], SCHEMAS["bronze_holidays"])


def extract_load_run(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Load both feeds, overwriting the existing bronze and raw tables, and return the load report."""
    warehouse = load.register_existing_load(Warehouse.scratch(spark), data_dir)
    load.load_feeds(warehouse, load.Landing.read(spark, data_dir), run)
    return load.load_report(warehouse, run)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all thirteen models and report their row counts."""
    return build_report(build_scratch_warehouse(spark, data_dir))


def quality_test_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models under test and return the result of each data quality test."""
    return run_warehouse_tests(
        build_scratch_warehouse(spark, data_dir, WAREHOUSE_TESTS)
    ).results


def full_refresh(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Load, build and test, then return the refreshed weather summary for holidays and regular days."""
    warehouse = load.register_existing_load(Warehouse.scratch(spark), data_dir)
    zones_df = read_input(spark, data_dir, "country_zones")
    return refresh_warehouse(
        warehouse, load.Landing.read(spark, data_dir), zones_df, run
    ).summary


def warehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and list the tables and views in its four layers with their row counts."""
    return lifecycle.inventory(build_scratch_warehouse(spark, data_dir))


def cold_archive(
    spark: SparkSession, data_dir: str, cutoff_year: int = DEFAULT_ARCHIVE_CUTOFF
) -> DataFrame:
    """Archive bronze weather rows from before `cutoff_year` and return the archive report."""
    archive_path = scratch_path(spark, "archive")
    lifecycle.archive_weather(
        read_input(spark, data_dir, "bronze_weather"), archive_path, cutoff_year
    )
    return lifecycle.archive_report(spark, archive_path)


def retention_rollover(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Apply the rolling retention window to all loaded weather and holiday data, and return row counts by outcome."""
    warehouse = Warehouse.scratch(spark)
    register_inputs(
        warehouse.table("bronze", "weather"),
        data_dir,
        "bronze_weather",
        "weather_updates",
    )
    register_inputs(warehouse.table("bronze", "holidays"), data_dir, "bronze_holidays")
    return lifecycle.enforce_retention(warehouse, run)
