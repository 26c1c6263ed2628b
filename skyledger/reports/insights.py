"""Insights on the whole fact table, aggregated across all cities.

These reports use the star schema's keys: a row is a holiday when its `holiday_id` is not the `NO_HOLIDAY_ID`
sentinel. All except `holiday_records` and `extremes` derive from `insight_totals`, so they can share one scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import (
    WEIGHT_COLUMN,
    mean_of_subtotals,
    means_of_subtotals,
    percent,
    round_half_up,
    row_count,
    sum_of_counts,
    ensure_weight_column,
)
from skyledger.functions.weather import (
    EXTREME_PERCENT,
    MAX_TEMP,
    HOLIDAY,
    MIN_TEMP,
    PRECIPITATION,
    REGULAR_DAY,
    day_type,
)
from skyledger.models.star import NO_HOLIDAY_ID
from skyledger.models.totals import totals
from skyledger.operators.histogram import build_ranked_histogram
from skyledger.operators.ranking import get_top_n_per_group


def _is_holiday() -> Column:
    return F.col("holiday_id") != NO_HOLIDAY_ID


def insight_totals(fact: DataFrame) -> DataFrame:
    """Aggregate by year, month, weekend flag and holiday. Output size scales with the calendar, not the city count."""
    return totals(fact, "year", "month", "is_weekend", "holiday_id")


def overall(subtotals: DataFrame) -> DataFrame:
    """Return one row with the fact table's row counts and date range."""
    return subtotals.agg(
        sum_of_counts("days").alias("total_days"),
        sum_of_counts("days", _is_holiday()).alias("holiday_days"),
        sum_of_counts("days", ~_is_holiday()).alias("non_holiday_days"),
        F.min("first_date").alias("earliest_date"),
        F.max("last_date").alias("latest_date"),
    )


def by_day_type(subtotals: DataFrame) -> DataFrame:
    """Compute weather averages for holidays and regular days."""
    return subtotals.groupBy(day_type(_is_holiday())).agg(
        F.sum("days").alias("num_days"),
        *means_of_subtotals(
            2,
            avg_max_temp_c=MAX_TEMP,
            avg_min_temp_c=MIN_TEMP,
            avg_precipitation_mm=PRECIPITATION,
        ),
        round_half_up(F.sum(f"{PRECIPITATION}_total"), 2).alias(
            "total_precipitation_mm"
        ),
    )


def per_holiday(subtotals: DataFrame, holiday_dimension: DataFrame) -> DataFrame:
    """Compute weather averages and extremes per holiday name, across all countries that use the name.

    A fact row is counted once per dimension row matching its `holiday_id`.
    """
    return (
        subtotals.filter(_is_holiday())
        .join(holiday_dimension, "holiday_id")
        .groupBy("holiday_name")
        .agg(
            F.sum("days").alias("occurrences"),
            *means_of_subtotals(
                1,
                avg_max_temp=MAX_TEMP,
                avg_min_temp=MIN_TEMP,
                avg_precip_mm=PRECIPITATION,
            ),
            round_half_up(F.max("hottest"), 1).alias("hottest_ever"),
            round_half_up(F.min("coldest"), 1).alias("coldest_ever"),
        )
    )


def seasonal(subtotals: DataFrame) -> DataFrame:
    """Compare holidays with regular days in each calendar month that has a holiday."""
    is_holiday = _is_holiday()
    monthly_metrics = subtotals.groupBy("month").agg(
        F.bool_or(is_holiday).alias("has_holiday"),
        round_half_up(mean_of_subtotals(MAX_TEMP, is_holiday), 1).alias(
            "holiday_avg_max_temp"
        ),
        round_half_up(mean_of_subtotals(MAX_TEMP, ~is_holiday), 1).alias(
            "regular_avg_max_temp"
        ),
        round_half_up(mean_of_subtotals(PRECIPITATION, is_holiday), 1).alias(
            "holiday_avg_precip"
        ),
        round_half_up(mean_of_subtotals(PRECIPITATION, ~is_holiday), 1).alias(
            "regular_avg_precip"
        ),
    )
    return monthly_metrics.filter("has_holiday").drop("has_holiday")


def rain(subtotals: DataFrame) -> DataFrame:
    """Compute rain and heavy rain probabilities for holidays and regular days. Null precipitation counts as dry."""
    total_days = F.sum("days")
    rainy_days = F.sum("rainy_days")
    heavy_rain_days = F.sum("heavy_rain_days")
    return subtotals.groupBy(day_type(_is_holiday())).agg(
        total_days.alias("total_days"),
        rainy_days.alias("rainy_days"),
        round_half_up(percent(rainy_days, total_days), 1).alias("pct_rainy"),
        heavy_rain_days.alias("heavy_rain_days"),
        round_half_up(percent(heavy_rain_days, total_days), 1).alias("pct_heavy_rain"),
    )


def yearly(subtotals: DataFrame) -> DataFrame:
    """Aggregate temperature and precipitation by year, weighting all fact rows equally."""
    return subtotals.groupBy("year").agg(
        *means_of_subtotals(
            2,
            avg_max_temp=MAX_TEMP,
            avg_min_temp=MIN_TEMP,
            avg_daily_precip=PRECIPITATION,
        ),
        round_half_up(F.sum(f"{PRECIPITATION}_total"), 1).alias("total_annual_precip"),
    )


def weekend_holidays(subtotals: DataFrame) -> DataFrame:
    """Compare weekend holidays with weekday holidays."""
    timing = F.when(F.col("is_weekend"), "Weekend Holiday").otherwise("Weekday Holiday")
    return (
        subtotals.filter(_is_holiday())
        .groupBy(timing.alias("holiday_timing"))
        .agg(
            F.sum("days").alias("num_days"),
            *means_of_subtotals(1, avg_max_temp=MAX_TEMP, avg_precip_mm=PRECIPITATION),
        )
    )


def holiday_records(
    fact: DataFrame, holiday_dimension: DataFrame, limit: int = 5
) -> DataFrame:
    """Return two top-N lists of holiday observations: the wettest ('wettest') and the hottest rain-free ('driest').

    A fact row is ranked once per dimension row matching its `holiday_id`.
    """
    output_columns = ("date_key", "city", "holiday_name", PRECIPITATION, MAX_TEMP)
    is_wettest = F.col("list_name") == "wettest"
    candidates = (
        ensure_weight_column(fact.filter(_is_holiday()))
        .join(holiday_dimension.groupBy("holiday_id").count(), "holiday_id")
        .withColumn(WEIGHT_COLUMN, F.col(WEIGHT_COLUMN) * F.col("count"))
        .select(
            *output_columns,
            WEIGHT_COLUMN,
            F.explode(F.lit(["wettest", "driest"])).alias("list_name"),
        )
        .filter(is_wettest | (F.col(PRECIPITATION) == 0))
        .withColumn(
            "score", F.when(is_wettest, F.col(PRECIPITATION)).otherwise(F.col(MAX_TEMP))
        )
    )
    order_by = ["-score", "date_key", "city", "holiday_name", MAX_TEMP]
    return get_top_n_per_group(candidates, ["list_name"], order_by, limit).select(
        "list_name", "place", *output_columns
    )


def extremes(fact: DataFrame) -> DataFrame:
    """Count holidays and regular days among the hottest and coldest 5% of all days.

    A day's percentile is its percent rank by daily high. Null highs rank above all other values, so those
    days can count as hot.
    """
    histogram = build_ranked_histogram(
        fact, [], MAX_TEMP, row_count(_is_holiday()).alias("holidays")
    )
    scaled_rank = F.col("below") * 100
    denominator = F.greatest(F.col("group_rows") - 1, F.lit(1))
    days_by_type = F.stack(
        F.lit(2),
        F.lit(HOLIDAY),
        F.col("holidays"),
        F.lit(REGULAR_DAY),
        F.col("rows") - F.col("holidays"),
    )

    def count_days_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("days")).otherwise(0))

    return (
        histogram.select("below", "group_rows", days_by_type.alias("day_type", "days"))
        .filter("days > 0")
        .groupBy("day_type")
        .agg(
            count_days_if(scaled_rank >= denominator * (100 - EXTREME_PERCENT)).alias(
                "top_5pct_hot_days"
            ),
            count_days_if(scaled_rank <= denominator * EXTREME_PERCENT).alias(
                "bottom_5pct_cold_days"
            ),
            F.sum("days").alias("total_days"),
        )
    )
