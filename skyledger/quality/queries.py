"""Queries that run each audit on the input tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import DEFAULT_RUN, LoadRun
from skyledger.models import queries as models
from skyledger.quality import audits, reconciliation
from skyledger.quality.quarantine import quarantine_weather
from skyledger.sources.holiday_feed import parse_calendar_responses
from skyledger.sources.inputs import read_all_weather, read_input
from skyledger.storage.warehouse import Warehouse


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column and batch in the loaded tables."""
    table_names = ("bronze_weather", "weather_updates", "bronze_holidays")
    return audits.profile_nulls(
        {name: read_input(spark, data_dir, name) for name in table_names}
    )


def dq_duplicate_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (location, date) keys that are still duplicated after staging."""
    return audits.find_duplicate_days(read_input(spark, data_dir, "bronze_weather"))


def dq_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations and countries with no match in a related table."""
    return audits.find_orphan_keys(
        models.stg_weather(spark, data_dir),
        models.stg_holidays(spark, data_dir),
        read_input(spark, data_dir, "city_config"),
        read_input(spark, data_dir, "country_zones"),
    )


def dq_range_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the bronze weather into accepted and quarantined rows, and return the latter with reasons."""
    quarantined = quarantine_weather(
        Warehouse.scratch(spark), read_input(spark, data_dir, "bronze_weather")
    )
    return quarantined.drop("_source_system", "_ingested_at")


def dq_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per country at every stage from bronze to the fact table."""
    weather = read_input(spark, data_dir, "bronze_weather")
    return reconciliation.reconcile_fact_rows(
        weather, models.stg_holidays(spark, data_dir)
    )


def dq_calendar_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (country, date) keys where the holiday calendar joins fan out the observations."""
    weather = read_input(spark, data_dir, "bronze_weather")
    return reconciliation.find_calendar_fanout(
        weather, models.stg_holidays(spark, data_dir)
    )


def dq_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's daily series."""
    return audits.missing_days(read_all_weather(spark, data_dir))


def dq_freshness(
    spark: SparkSession, data_dir: str, check_date: date = DEFAULT_RUN.run_date
) -> DataFrame:
    """Check each configured location against the weekly and monthly freshness targets."""
    cities = read_input(spark, data_dir, "city_config")
    return audits.check_freshness(cities, read_all_weather(spark, data_dir), check_date)


def fetch_outcome_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the weather fetch outcome for each configured city."""
    cities = read_input(spark, data_dir, "city_config")
    return audits.audit_weather_fetches(
        cities, read_input(spark, data_dir, "weather_payloads")
    )


def calendar_fetch_audit(
    spark: SparkSession, data_dir: str, run: LoadRun = DEFAULT_RUN
) -> DataFrame:
    """Report the holiday fetch outcome for each configured country and year."""
    cities = read_input(spark, data_dir, "city_config")
    calendars = parse_calendar_responses(
        read_input(spark, data_dir, "holiday_payloads"), cities, run
    )
    return calendars.selectExpr(
        "* EXCEPT (records)", "coalesce(array_size(records), 0) AS delivered_holidays"
    )
