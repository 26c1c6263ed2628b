"""Partial aggregates that can be rolled up, so that one scan of the fact table serves many queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import row_count, subtotals, ensure_weight_column
from skyledger.functions.weather import (
    MAX_TEMP,
    MIN_TEMP,
    MEASURES,
    is_heavy_rain,
    is_rainy,
)


def totals(fact: DataFrame, *grain: str) -> DataFrame:
    """Aggregate by `grain`: day and rainy-day counts, measure sums and counts, temperature extremes and date range."""
    return (
        ensure_weight_column(fact)
        .groupBy(*grain)
        .agg(
            row_count().alias("days"),
            row_count(is_rainy()).alias("rainy_days"),
            row_count(is_heavy_rain()).alias("heavy_rain_days"),
            *subtotals(*MEASURES),
            F.max(MAX_TEMP).alias("hottest"),
            F.min(MIN_TEMP).alias("coldest"),
            F.min("date_key").alias("first_date"),
            F.max("date_key").alias("last_date"),
        )
    )
