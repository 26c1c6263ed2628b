"""Quantiles and distinct counts from bounded-size partial aggregates that are merged before the shuffle.

Temperatures have two decimal places and a year has at most 366 days. Histograms and bitmaps are therefore as
compact as the usual approximate sketches while giving exact results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import count_distinct_days_in_year
from skyledger.functions.exact import row_count
from skyledger.functions.weather import EXTREME_PERCENT, MAX_TEMP, LOCATION, day_type
from skyledger.models.staging import clean_weather
from skyledger.operators.histogram import (
    at_or_above_percentile,
    build_ranked_histogram,
    at_or_below_percentile,
)

PERCENTILES = (5, 50, 95)


def temperature_percentiles(fact: DataFrame) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of each country's daily highs on holidays and regular days."""
    group_cols = ("country_code", "is_holiday")
    return (
        build_ranked_histogram(fact.filter(F.isnotnull(MAX_TEMP)), group_cols, MAX_TEMP)
        .groupBy(*group_cols)
        .agg(
            day_type(F.col("is_holiday")),
            F.sum("rows").alias("readings"),
            *(
                F.min(F.when(at_or_above_percentile(pct), F.col(MAX_TEMP))).alias(
                    f"p{pct:02d}"
                )
                for pct in PERCENTILES
            ),
        )
        .drop("is_holiday")
    )


def extreme_days(fact: DataFrame) -> DataFrame:
    """Compute each location's thresholds for the bottom and top 5% of highs, with day and holiday counts per tail.

    The histogram provides both the counts and the thresholds, so the fact table is scanned only once.
    """
    holiday_count = row_count(F.col("is_holiday")).alias("holidays")
    histogram = build_ranked_histogram(
        fact.filter(F.isnotnull(MAX_TEMP)), LOCATION, MAX_TEMP, holiday_count
    )
    is_cold = at_or_below_percentile(EXTREME_PERCENT)
    is_hot = at_or_above_percentile(100 - EXTREME_PERCENT)
    return histogram.groupBy(*LOCATION).agg(
        F.sum("rows").alias("total_days"),
        F.sum("holidays").alias("holiday_days"),
        F.max(F.when(is_cold, F.col(MAX_TEMP))).alias("cold_limit"),
        F.min(F.when(is_hot, F.col(MAX_TEMP))).alias("hot_limit"),
        F.sum(F.when(is_cold, F.col("rows"))).alias("cold_days"),
        F.sum(F.when(is_hot, F.col("rows"))).alias("hot_days"),
        F.sum(F.when(is_cold, F.col("holidays"))).alias("cold_holidays"),
        F.sum(F.when(is_hot, F.col("holidays"))).alias("hot_holidays"),
    )


def coverage(bronze_weather: DataFrame) -> DataFrame:
    """Count rows, distinct locations and distinct location-days per year and country.

    Each year also has a subtotal row across all countries, with a null country code.
    """
    location_years = (
        clean_weather(bronze_weather)
        .filter("country_code IS NOT NULL")
        .groupBy(F.year("date_key").alias("year"), *LOCATION)
        .agg(
            F.count("*").alias("rows"),
            count_distinct_days_in_year("date_key").alias("days"),
        )
    )
    return location_years.groupingSets(
        [["year", "country_code"], ["year"]], "year", "country_code"
    ).agg(
        F.sum("rows").alias("row_count"),
        F.count("*").alias("locations"),
        F.sum("days").alias("location_days"),
    )
