"""Reports computed directly from the raw tables.

The input is not trimmed, rounded or deduplicated: ' Ashby' and 'Ashby' are distinct cities, negative precipitation
is included, any calendar row marks a holiday even if it has no name, and a calendar loaded twice double-counts its
days. The metrics therefore differ from those in the marts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import is_weekend, timestamp_text
from skyledger.functions.exact import (
    WEIGHT_COLUMN,
    finite_or_null,
    percent,
    round_half_up,
    row_count,
)
from skyledger.functions.weather import (
    MAX_TEMP,
    HOLIDAY,
    LOCATION,
    MIN_TEMP,
    MEASURES,
    NOT_A_HOLIDAY,
    PRECIPITATION,
    REGULAR_DAY,
    day_type,
    is_heavy_rain,
    is_rainy,
)
from skyledger.operators.exact_sums import Mean, Total, aggregate_exactly
from skyledger.operators.fanout import salted_left_join
from skyledger.operators.ranking import get_top_n

_JOIN_KEYS = ["day", "country_code"]


def _prepare_join_inputs(
    weather: DataFrame, holidays: DataFrame
) -> tuple[DataFrame, DataFrame]:
    calendar_df = holidays.select(
        F.to_date("holiday_date").alias("day"), "country_code", "holiday_name"
    )
    return weather.withColumn("day", F.to_date("obs_time")), calendar_df


def _select_joined_columns(joined_df: DataFrame) -> DataFrame:
    return joined_df.select(
        "obs_time",
        F.month("day").alias("month"),
        *LOCATION,
        *MEASURES,
        "holiday_name",
        day_type(F.isnotnull("count")),
        F.coalesce("count", F.lit(1)).alias(WEIGHT_COLUMN),
    )


def join_with_calendar(weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Left join weather to holidays on date and exact country code, giving one row per matching holiday.

    Duplicate calendar rows are collapsed and counted in `copies`, which aggregations use as a weight.
    """
    weather_df, calendar_df = _prepare_join_inputs(weather, holidays)
    return _select_joined_columns(
        weather_df.join(
            calendar_df.groupBy(*calendar_df.columns).count(), _JOIN_KEYS, "left"
        )
    )


def _join_with_calendar_expanded(weather: DataFrame, holidays: DataFrame) -> DataFrame:
    weather_df, calendar_df = _prepare_join_inputs(weather, holidays)
    return _select_joined_columns(
        salted_left_join(
            weather_df, calendar_df.withColumn("count", F.lit(1)), _JOIN_KEYS
        )
    )


def _nullify_non_finite_measures(df: DataFrame) -> DataFrame:
    return df.withColumns({measure: finite_or_null(measure) for measure in MEASURES})


def _is_holiday() -> Column:
    return F.col("day_type") == HOLIDAY


def _means(decimals: int, **measures: str) -> dict[str, Mean]:
    return {name: Mean(measure, decimals) for name, measure in measures.items()}


def summary(pairs: DataFrame) -> DataFrame:
    """Compute average weather per city on holidays and regular days."""
    aggregations = {
        "num_days": row_count(),
        **_means(
            2,
            avg_max_temp=MAX_TEMP,
            avg_min_temp=MIN_TEMP,
            avg_precipitation=PRECIPITATION,
        ),
        "total_precipitation": Total(PRECIPITATION, 2),
    }
    return aggregate_exactly(
        _nullify_non_finite_measures(pairs), ["city", "day_type"], aggregations
    )


def per_holiday(pairs: DataFrame) -> DataFrame:
    """Compute average weather and record temperatures per city and holiday."""
    aggregations = {
        "occurrences": row_count(),
        **_means(
            1, avg_max_temp=MAX_TEMP, avg_min_temp=MIN_TEMP, avg_precip=PRECIPITATION
        ),
        "record_high": round_half_up(F.max(MAX_TEMP), 1),
        "record_low": round_half_up(F.min(MIN_TEMP), 1),
    }
    return aggregate_exactly(
        _nullify_non_finite_measures(pairs.filter(_is_holiday())),
        ["city", "holiday_name"],
        aggregations,
    )


def yearly(weather: DataFrame) -> DataFrame:
    """Compute average temperatures and total rainfall per city and year. Undated rows are grouped under a null year."""
    aggregations = {
        **_means(2, avg_max_temp=MAX_TEMP, avg_min_temp=MIN_TEMP),
        "total_precipitation": Total(PRECIPITATION, 1),
        "days_recorded": row_count(),
    }
    weather_df = _nullify_non_finite_measures(weather).withColumn(
        "year", F.year("obs_time")
    )
    return aggregate_exactly(weather_df, ["city", "year"], aggregations)


def monthly(pairs: DataFrame) -> DataFrame:
    """Compute the average high and precipitation per city, calendar month and day type."""
    aggregations = _means(1, avg_max_temp=MAX_TEMP, avg_precip=PRECIPITATION)
    return aggregate_exactly(
        _nullify_non_finite_measures(pairs), ["city", "month", "day_type"], aggregations
    )


def rain_probability(pairs: DataFrame) -> DataFrame:
    """Compute rain probability per city on holidays and regular days. A day without a reading counts as dry."""
    total_days = row_count()
    rainy_days = row_count(is_rainy())
    heavy_rain_days = row_count(is_heavy_rain())
    return (
        _nullify_non_finite_measures(pairs)
        .groupBy("city", "day_type")
        .agg(
            total_days.alias("total_days"),
            rainy_days.alias("rainy_days"),
            round_half_up(percent(rainy_days, total_days), 1).alias("pct_rainy"),
            round_half_up(percent(heavy_rain_days, total_days), 1).alias(
                "pct_heavy_rain"
            ),
        )
    )


def wettest_holiday_rows(pairs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the wettest holiday rows across all cities, unrounded. Each duplicate gets its own rank in `place`."""
    order_by = [f"-{PRECIPITATION}", "obs_time", "city", "holiday_name", MAX_TEMP]
    return get_top_n(
        _nullify_non_finite_measures(pairs.filter(_is_holiday())), order_by, limit
    ).select(
        "place",
        timestamp_text(F.col("obs_time")).alias("date_text"),
        "city",
        "holiday_name",
        F.col(PRECIPITATION).alias("precipitation_mm"),
        F.col(MAX_TEMP).alias("max_temp_c"),
    )


def wettest_holidays(pairs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the result of `wettest_holiday_rows`, rounded for display."""
    metric_columns = ("precipitation_mm", "max_temp_c")
    return wettest_holiday_rows(pairs, limit).withColumns(
        {name: round_half_up(F.col(name), 1) for name in metric_columns}
    )


def timeline(weather: DataFrame, holidays: DataFrame, *extra_columns: str) -> DataFrame:
    """Return every observation with a 0/1 holiday flag, a label and any `extra_columns`, for timeline charts."""
    return _join_with_calendar_expanded(weather, holidays).select(
        timestamp_text(F.col("obs_time")).alias("date_text"),
        "city",
        F.col(MAX_TEMP).alias("max_temp"),
        F.col(PRECIPITATION).alias("precipitation"),
        _is_holiday().cast("int").alias("is_holiday"),
        F.coalesce("holiday_name", F.lit(REGULAR_DAY)).alias("day_label"),
        *extra_columns,
    )


def flat_fact(weather: DataFrame, holidays: DataFrame) -> DataFrame:
    """Build a denormalized table for self-service charts, with string dates and 0/1 flags so any tool can read it."""
    return _join_with_calendar_expanded(weather, holidays).select(
        timestamp_text(F.col("obs_time")).alias("date_key"),
        *LOCATION,
        *MEASURES,
        F.year("obs_time").alias("year"),
        "month",
        F.when(is_weekend("obs_time"), 1).otherwise(0).alias("is_weekend"),
        F.coalesce("holiday_name", F.lit(NOT_A_HOLIDAY)).alias("holiday_name"),
        "day_type",
    )
