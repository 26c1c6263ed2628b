"""Long-term trends in each location's daily highs, and outlooks for upcoming holidays based on historical weather."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import count_distinct_days_in_year
from skyledger.functions.exact import count_non_null, total, ensure_weight_column
from skyledger.functions.weather import (
    MAX_TEMP,
    LOCATION,
    LOCATION_DAY_KEY,
    PRECIPITATION,
    is_rainy,
)
from skyledger.models.staging import get_distinct_holidays
from skyledger.operators.regression import fit_least_squares
from skyledger.storage.scratch import materialize

# The reference date for the trend's intercept (`level`), and the period of the seasonal cycle.
TREND_ORIGIN = date(2020, 1, 1)
DAYS_PER_YEAR = 365.25

# Number of days on either side of a holiday that are included in its outlook window.
OUTLOOK_DAYS = 7


def year_over_year_change(metric: str) -> Column:
    """Return the year-over-year change in `metric` at location-year grain, or null if the previous year is missing."""
    window = Window.partitionBy(*LOCATION).orderBy("year")
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1,
        F.col(metric) - F.lag(metric).over(window),
    )


def yearly_anomalies(fact: DataFrame) -> DataFrame:
    """Compare each year's mean high with the location's other years and with the previous year.

    Partial years can look extreme because they miss whole seasons, so they are flagged with `is_partial`.
    """
    by_year = ensure_weight_column(fact).groupBy(*LOCATION, "year")
    yearly_totals = by_year.agg(
        F.zeroifnull(total(MAX_TEMP)).alias("total"),
        count_non_null(MAX_TEMP).alias("readings"),
        count_distinct_days_in_year("date_key").alias("distinct_days"),
    )

    def sum_other_years(metric: str) -> Column:
        return F.sum(metric).over(Window.partitionBy(*LOCATION)) - F.col(metric)

    baseline = F.try_divide(
        sum_other_years("total").cast("double"), sum_other_years("readings")
    )
    return yearly_totals.withColumn(
        "avg_max_temp", F.expr("try_divide(double(total), readings)")
    ).select(
        *LOCATION,
        "year",
        "avg_max_temp",
        (F.col("avg_max_temp") - baseline).alias("anomaly"),
        year_over_year_change("avg_max_temp").alias("year_change"),
        "distinct_days",
        F.expr("distinct_days < dayofyear(make_date(year, 12, 31)) AS is_partial"),
    )


def fit_seasonal_trend(readings: DataFrame, min_days: int = 730) -> DataFrame:
    """Fit a linear trend and an annual harmonic to the highs of each location with at least `min_days` readings.

    Fitting both jointly avoids a spurious warming trend in a series that starts in winter and ends in summer.
    """
    years = F.datediff("date_key", F.lit(TREND_ORIGIN)) / DAYS_PER_YEAR
    regressors = {
        "trend_per_year": years,
        "cosine": F.cos(years * math.tau),
        "sine": F.sin(years * math.tau),
    }
    fits = fit_least_squares(
        readings.filter(F.isnotnull(MAX_TEMP)),
        LOCATION,
        F.col(MAX_TEMP).cast("double"),
        regressors,
    )
    return fits.filter(F.col("rows") >= min_days).selectExpr(
        *LOCATION,
        "rows AS fitted_days",
        "intercept AS level",
        "trend_per_year",
        "hypot(cosine, sine) AS amplitude",
        "rmse",
    )


def _day_of_year_window(date_col: str) -> Column:
    """Return the day-of-year values within `OUTLOOK_DAYS` of `date_col`, wrapping around year boundaries."""
    centres = (F.dayofyear(date_col) + offset for offset in (-365, 0, 365))
    candidate_days = F.concat(
        *(
            F.sequence(centre - OUTLOOK_DAYS, centre + OUTLOOK_DAYS)
            for centre in centres
        )
    )
    return F.filter(candidate_days, lambda day_of_year: day_of_year.between(1, 366))


def holiday_outlook(readings: DataFrame, holidays: DataFrame) -> DataFrame:
    """For each holiday after a location's last reading, average the historical weather for that time of year.

    Readings are pre-aggregated by day of year. Each holiday is then equi-joined to the roughly fifteen days in
    its window, which avoids a range join against the location's full history.
    """
    by_day_of_year = ensure_weight_column(readings).groupBy(
        *LOCATION, F.dayofyear("date_key").alias("day_of_year")
    )
    daily_totals = by_day_of_year.agg(
        F.max("date_key").alias("last_date"),
        F.count("*").alias("days"),
        total(MAX_TEMP).alias("high_total"),
        count_non_null(MAX_TEMP).alias("highs"),
        F.count_if(is_rainy()).alias("rainy_days"),
        count_non_null(PRECIPITATION).alias("rain_readings"),
    )
    daily_totals = materialize(daily_totals)
    last_dates = daily_totals.groupBy(*LOCATION).agg(
        F.max("last_date").alias("last_date")
    )
    # Most locations share the same few last dates, so join only the distinct dates to the full holiday calendar.
    candidates = (
        last_dates.select("country_code", "last_date")
        .distinct()
        .join(get_distinct_holidays(holidays), "country_code")
    )
    upcoming_holidays = last_dates.join(
        candidates.filter("date_key > last_date"), ["country_code", "last_date"]
    ).select(
        *LOCATION_DAY_KEY,
        "holiday_name",
        F.explode(_day_of_year_window("date_key")).alias("day_of_year"),
    )
    return (
        upcoming_holidays.join(daily_totals, [*LOCATION, "day_of_year"], "left")
        .groupBy(*LOCATION_DAY_KEY, "holiday_name")
        .agg(
            F.expr("coalesce(sum(days), 0) AS sample_days"),
            F.expr("try_divide(double(sum(high_total)), sum(highs)) AS avg_max_temp"),
            F.expr(
                "try_divide(100 * sum(rainy_days), sum(rain_readings)) AS pct_rainy"
            ),
        )
    )
