"""The six data marts, which summarise the fact table by location for dashboards.

Two read only the fact table's holiday rows. The other four roll up the additive aggregates from `totals`, so they
can share a single scan of the fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import month_label
from skyledger.functions.exact import (
    WEIGHT_COLUMN,
    means_of_subtotals,
    percent,
    round_half_up,
)
from skyledger.functions.weather import (
    MAX_TEMP,
    LOCATION,
    MIN_TEMP,
    PRECIPITATION,
    day_type,
    rain_category,
)
from skyledger.models.totals import totals as fact_totals
from skyledger.operators.fanout import explode_copies

# Maps each measure column in the events mart to its source column in the fact table.
EVENT_MEASURES = {
    "precipitation_mm": PRECIPITATION,
    "max_temp_c": MAX_TEMP,
    "min_temp_c": MIN_TEMP,
}


def totals(fact: DataFrame, *grain: str) -> DataFrame:
    """Aggregate the fact table by location and the `grain` columns."""
    return fact_totals(fact, *LOCATION, *grain)


def monthly_totals(fact: DataFrame) -> DataFrame:
    """Return `totals` by year, month and holiday flag, a grain fine enough for all four rollup marts."""
    return totals(fact, "year", "month", "is_holiday").drop(
        "hottest", "coldest", "first_date", "last_date"
    )


def _count(count_col: str) -> Column:
    return F.sum(count_col).cast("int")


def _aggregate_by_day_type(
    sums: DataFrame, *agg_exprs: Column, by: tuple[str, ...] = LOCATION
) -> DataFrame:
    grouped = sums.groupBy(*by, "is_holiday")
    return grouped.agg(day_type(F.col("is_holiday")), *agg_exprs).drop("is_holiday")


def weather_summary(sums: DataFrame) -> DataFrame:
    """Compute average weather per location for holidays and regular days, from `totals` by `is_holiday`."""
    return _aggregate_by_day_type(
        sums,
        _count("days").alias("num_days"),
        *means_of_subtotals(
            2,
            avg_max_temp=MAX_TEMP,
            avg_min_temp=MIN_TEMP,
            avg_precipitation=PRECIPITATION,
        ),
        round_half_up(F.sum(f"{PRECIPITATION}_total"), 2).alias("total_precipitation"),
    )


def rain_probability(sums: DataFrame) -> DataFrame:
    """Compute the probability of rain per location for holidays and regular days, from `totals` by `is_holiday`.

    Days with no precipitation reading count as dry.
    """
    return _aggregate_by_day_type(
        sums,
        _count("days").alias("total_days"),
        _count("rainy_days").alias("rainy_days"),
        _count("heavy_rain_days").alias("heavy_rain_days"),
        round_half_up(percent(F.sum("rainy_days"), F.sum("days")), 1).alias(
            "pct_rainy"
        ),
        round_half_up(percent(F.sum("heavy_rain_days"), F.sum("days")), 1).alias(
            "pct_heavy_rain"
        ),
    )


def monthly_seasonality(sums: DataFrame) -> DataFrame:
    """Compare holiday and regular-day weather per calendar month, from `totals` by `month` and `is_holiday`."""
    agg_exprs = means_of_subtotals(
        1, avg_max_temp=MAX_TEMP, avg_min_temp=MIN_TEMP, avg_precip=PRECIPITATION
    )
    monthly_df = _aggregate_by_day_type(sums, *agg_exprs, by=("month", *LOCATION))
    return monthly_df.select(
        "month",
        month_label(F.col("month")).alias("month_name"),
        *monthly_df.columns[1:],
    )


def yearly_climate_trends(sums: DataFrame) -> DataFrame:
    """Compute average temperatures and total rainfall per location and year, from `totals` by `year`."""
    return sums.groupBy("year", *LOCATION).agg(
        *means_of_subtotals(2, avg_max_temp=MAX_TEMP, avg_min_temp=MIN_TEMP),
        round_half_up(F.sum(f"{PRECIPITATION}_total"), 1).alias("total_precipitation"),
        _count("days").alias("days_recorded"),
    )


def per_holiday(fact: DataFrame) -> DataFrame:
    """Compute average weather and record high and low temperatures per holiday and location."""
    sums = totals(fact.filter("is_holiday"), "holiday_name")
    return sums.groupBy(*LOCATION, "holiday_name").agg(
        _count("days").alias("occurrences"),
        *means_of_subtotals(
            1, avg_max_temp=MAX_TEMP, avg_min_temp=MIN_TEMP, avg_precip=PRECIPITATION
        ),
        round_half_up(F.max("hottest"), 1).alias("record_high"),
        round_half_up(F.min("coldest"), 1).alias("record_low"),
    )


def get_holiday_events(fact: DataFrame) -> DataFrame:
    """Select the rows for `extreme_weather_events`, keeping the `copies` weight column if present."""
    measures = (F.col(measure).alias(name) for name, measure in EVENT_MEASURES.items())
    return fact.filter("is_holiday").select(
        "date_key",
        *LOCATION,
        "holiday_name",
        *measures,
        rain_category(F.col(PRECIPITATION)),
        *{WEIGHT_COLUMN} & {*fact.columns},
    )


def extreme_weather_events(fact: DataFrame) -> DataFrame:
    """Return every holiday observation with its rainfall category."""
    return explode_copies(get_holiday_events(fact))
