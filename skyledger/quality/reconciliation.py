"""Row count reconciliation between the bronze weather and the fact table.

The calendar joins fan out all rows of a country and date by the same factor, so they are reproduced on counts
pre-aggregated by country and date instead of on individual rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.text import clean_country
from skyledger.functions.weather import NOT_A_HOLIDAY
from skyledger.models import staging
from skyledger.models.star import COUNTRY_DAY_KEYS, dim_holiday

_STAGES = ("bronze_rows", "rejected_rows", "staged_rows", "silver_rows", "fact_rows")


def _count_rows_per_day(bronze_weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count distinct holidays and staging, silver and fact rows per country and date."""
    staged_counts = (
        staging.stg_weather(bronze_weather)
        .groupBy(*COUNTRY_DAY_KEYS)
        .agg(F.count("*").alias("rows"))
    )
    variants = dim_holiday(holidays).groupBy(
        "country_code", F.col("holiday_name").alias("label")
    )
    return (
        staged_counts.join(
            holidays.select(*COUNTRY_DAY_KEYS, "holiday_name"), COUNTRY_DAY_KEYS, "left"
        )
        .withColumn("label", F.coalesce("holiday_name", F.lit(NOT_A_HOLIDAY)))
        .join(
            variants.agg(F.count("*").alias("variants")),
            ["country_code", "label"],
            "left",
        )
        .groupBy("country_code", "date_key")
        .agg(
            F.count_distinct("holiday_name").alias("holidays"),
            F.max("rows").alias("staged_rows"),
            F.sum("rows").alias("silver_rows"),
            F.expr(
                "sum(IF(country_code IS NULL, 0, rows * coalesce(variants, 1))) AS fact_rows"
            ),
        )
    )


def reconcile_fact_rows(bronze_weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Reconcile bronze and fact counts per country, covering rejected, deduplicated, fanned-out and dropped rows."""
    bronze_counts = bronze_weather.groupBy(clean_country()).agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~F.expr(staging.WEATHER_RULES.keep)).alias("rejected_rows"),
    )
    stage_counts = bronze_counts.unionByName(
        _count_rows_per_day(bronze_weather, holidays), allowMissingColumns=True
    )
    totals = stage_counts.groupBy("country_code").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _STAGES)
    )
    return totals.selectExpr(
        "country_code",
        "bronze_rows",
        "rejected_rows",
        "bronze_rows - rejected_rows - staged_rows AS merged_rows",
        "staged_rows",
        "silver_rows",
        "fact_rows",
        "fact_rows = staged_rows AS is_balanced",
    )


def find_calendar_fanout(bronze_weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Find (country, date) keys where the holiday calendar joins fan out the observations.

    `silver_rows > staged_rows` indicates multiple calendar rows: several holidays on one date, or a duplicate
    load. `fact_rows > silver_rows` indicates a holiday with multiple rows in the holiday dimension.
    """
    return _count_rows_per_day(bronze_weather, holidays).filter(
        "fact_rows > staged_rows"
    )
