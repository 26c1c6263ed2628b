"""Pivots and rankings of the marts for dashboards.

Dashboards key cities by name only. When a name occurs in several countries, the result is the unweighted
average of the already rounded mart metrics, rounded again.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import mean_of_rounded, round_half_up
from skyledger.functions.weather import HOLIDAY, REGULAR_DAY
from skyledger.operators.ranking import add_row_numbers, get_top_n_per_group

_PRECIPITATION_ORDER = (
    "-precipitation_mm",
    "date_key",
    "city",
    "holiday_name",
    "max_temp_c",
)


def _pivot_cell(metric: str, **filters: str) -> Column:
    """Build an aggregate that averages `metric` over the rows matching `filters`, rounded to one decimal place."""
    condition = F.lit(True)
    for column, value in filters.items():
        condition &= F.col(column) == value
    return round_half_up(mean_of_rounded(metric, condition), 1)


def city_monthly_pivot(monthly: DataFrame) -> DataFrame:
    """Pivot average highs into holiday and regular-day columns, per city and month."""
    return monthly.groupBy("city", "month_name").agg(
        _pivot_cell("avg_max_temp", day_type=HOLIDAY).alias("holiday_max"),
        _pivot_cell("avg_max_temp", day_type=REGULAR_DAY).alias("regular_max"),
    )


def city_wettest_holidays(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the wettest holidays on record for each city."""
    wettest = get_top_n_per_group(events, ["city"], _PRECIPITATION_ORDER, limit)
    return wettest.select(
        "city", "place", "date_key", "holiday_name", "precipitation_mm", "max_temp_c"
    )


def day_type_pivot(summary: DataFrame, rain_probability: DataFrame) -> DataFrame:
    """Pivot average highs and rain probability into holiday and regular-day columns, one row per city."""
    metrics = summary.unionByName(rain_probability, allowMissingColumns=True)
    return metrics.groupBy("city").agg(
        _pivot_cell("avg_max_temp", day_type=HOLIDAY).alias("holiday_max_temp"),
        _pivot_cell("avg_max_temp", day_type=REGULAR_DAY).alias("regular_max_temp"),
        _pivot_cell("pct_rainy", day_type=HOLIDAY).alias("holiday_pct_rainy"),
        _pivot_cell("pct_rainy", day_type=REGULAR_DAY).alias("regular_pct_rainy"),
    )


def yearly_pivot(yearly: DataFrame, city_pair: tuple[str, str]) -> DataFrame:
    """Pivot two cities' highs and precipitation into columns, for every year with data for any city."""
    city_a, city_b = city_pair
    return yearly.groupBy(
        F.lpad(F.col("year").cast("string"), 4, "0").alias("year")
    ).agg(
        _pivot_cell("avg_max_temp", city=city_a).alias("a_max_temp"),
        _pivot_cell("avg_max_temp", city=city_b).alias("b_max_temp"),
        _pivot_cell("total_precipitation", city=city_a).alias("a_precipitation"),
        _pivot_cell("total_precipitation", city=city_b).alias("b_precipitation"),
    )


def monthly_pivot(monthly: DataFrame, city_pair: tuple[str, str]) -> DataFrame:
    """Pivot two cities' holiday and regular-day highs into columns, for every month with data for any city."""
    city_a, city_b = city_pair
    return monthly.groupBy("month_name").agg(
        _pivot_cell("avg_max_temp", city=city_a, day_type=HOLIDAY).alias("a_holiday"),
        _pivot_cell("avg_max_temp", city=city_a, day_type=REGULAR_DAY).alias(
            "a_regular"
        ),
        _pivot_cell("avg_max_temp", city=city_b, day_type=HOLIDAY).alias("b_holiday"),
        _pivot_cell("avg_max_temp", city=city_b, day_type=REGULAR_DAY).alias(
            "b_regular"
        ),
    )


def wettest_ranking(events: DataFrame) -> DataFrame:
    """Rank holiday observations across all cities by descending precipitation."""
    projected = events.select(
        "date_key", "city", "holiday_name", "precipitation_mm", "max_temp_c"
    )
    return add_row_numbers(projected, _PRECIPITATION_ORDER, "place")
