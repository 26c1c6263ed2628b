"""Data quality audits that identify and locate problems in the loaded tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import clean_city, clean_country
from skyledger.functions.weather import LOCATION, MEASURES
from skyledger.models import staging
from skyledger.operators.counting import find_duplicate_integers, union_all
from skyledger.operators.gaps import find_missing_day_ranges
from skyledger.sources import weather_feed
from skyledger.storage.scratch import materialize

# Maximum days since the last ingestion allowed by the weekly and monthly freshness targets.
WEEKLY_TARGET_DAYS = 7
MONTHLY_TARGET_DAYS = 31


def _clean_weather_with_country(bronze_weather: DataFrame) -> DataFrame:
    return staging.clean_weather(bronze_weather).filter("country_code IS NOT NULL")


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls per column and batch, in a single pass over each table."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        counts = table.groupBy(F.col("_batch_id").alias("batch_id")).agg(
            F.count("*").alias("row_count"),
            *(F.count_if(F.isnull(column)).alias(column) for column in table.columns)
        )
        return counts.unpivot(
            ["batch_id", "row_count"], table.columns, "column_name", "null_count"
        ).select(
            F.lit(name).alias("table_name"),
            "batch_id",
            "column_name",
            "row_count",
            "null_count",
            (F.col("null_count") == 0).alias("passed"),
        )

    return union_all(profile_table(name, table) for name, table in tables.items())


def find_duplicate_days(bronze_weather: DataFrame) -> DataFrame:
    """Find (location, date) keys that are still duplicated after staging, and flag conflicting readings.

    A first pass reads only the key columns to find the few duplicates, so only those rows are compared in full.
    """
    weather = _clean_weather_with_country(bronze_weather).withColumn(
        "day", F.unix_date("date_key")
    )
    duplicate_keys = materialize(find_duplicate_integers(weather, LOCATION, "day"))
    return (
        weather.join(duplicate_keys, [*LOCATION, "day"], "left_semi")
        .distinct()
        .groupBy("date_key", *LOCATION)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("_batch_id").alias("batch_count"),
            F.count_distinct(F.struct(*MEASURES)).alias("reading_count"),
        )
        .filter("row_count > 1")
        .withColumn("is_conflict", F.col("reading_count") > 1)
    )


def find_orphan_keys(
    weather: DataFrame, holidays: DataFrame, cities: DataFrame, country_zones: DataFrame
) -> DataFrame:
    """Find unmatched join keys across staged weather, the city config, staged holidays and the zone lookup."""
    row_count = F.count("*").alias("row_count")
    observed = materialize(
        weather.filter("country_code IS NOT NULL").groupBy(*LOCATION).agg(row_count)
    )
    configured = cities.groupBy(clean_city(), clean_country()).agg(row_count)
    countries = observed.groupBy("country_code").agg(
        F.lit(None).cast("string").alias("city"), F.sum("row_count").alias("row_count")
    )
    orphans = {
        "weather_not_configured": observed.join(
            configured, list(LOCATION), "left_anti"
        ),
        "configured_without_weather": configured.join(
            observed, list(LOCATION), "left_anti"
        ),
        "country_without_calendar": countries.join(
            holidays, "country_code", "left_anti"
        ),
        "country_without_zone": countries.join(
            country_zones, "country_code", "left_anti"
        ),
    }
    return union_all(
        keys.select(F.lit(check).alias("check_name"), *LOCATION, "row_count")
        for check, keys in orphans.items()
    )


def missing_days(bronze_weather: DataFrame) -> DataFrame:
    """Find gaps in each location's daily series. A day counts as present even if its measures are null."""
    return find_missing_day_ranges(
        _clean_weather_with_country(bronze_weather), LOCATION, "date_key"
    )


def check_freshness(
    cities: DataFrame, bronze_weather: DataFrame, check_date: date
) -> DataFrame:
    """Return each configured location's latest observation date, latest ingestion time and freshness status."""
    latest = (
        staging.clean_weather(bronze_weather)
        .groupBy(*LOCATION)
        .agg(
            F.max("date_key").alias("last_date"),
            F.max("_ingested_at").alias("last_ingested_at"),
        )
    )
    age_days = F.datediff(F.lit(check_date), F.to_date("last_ingested_at"))
    status = (
        F.when(age_days.isNull(), "never")
        .when(age_days <= WEEKLY_TARGET_DAYS, "weekly")
        .when(age_days <= MONTHLY_TARGET_DAYS, "monthly")
        .otherwise("stale")
    )
    configured = cities.select(clean_city(), clean_country()).distinct()
    return configured.join(latest, list(LOCATION), "left").withColumns(
        {"age_days": age_days, "status": status}
    )


def audit_weather_fetches(cities: DataFrame, weather_payloads: DataFrame) -> DataFrame:
    """Summarize weather fetches per configured city: response count, failure count and the response used."""
    delivered_days = F.when(
        F.col("outcome") == "loaded", F.array_size("daily.time")
    ).alias("days")
    fetches = (
        weather_feed.classify_responses(weather_payloads)
        .select("city_id", "payload_id", "attempt", "outcome", delivered_days)
        .groupBy("city_id")
        .agg(
            F.count("*").alias("responses"),
            F.count_if(F.col("outcome") == "failed").alias("failed_responses"),
            weather_feed.first_non_failed_response("attempt", "outcome", "days").alias(
                "used"
            ),
        )
    )
    return cities.join(fetches, "city_id", "left").selectExpr(
        "city_id",
        "city",
        "coalesce(responses, 0) AS responses",
        "coalesce(failed_responses, 0) AS failed_responses",
        "used.attempt AS used_attempt",
        "coalesce(used.outcome, IF(responses IS NULL, 'missing', 'failed')) AS outcome",
        "coalesce(used.days, 0) AS delivered_days",
    )
