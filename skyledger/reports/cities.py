"""Metrics for the city app, computed for all cities in the fact table at once.

The app keys cities by name only, so same-named cities in different countries are aggregated together. Window
functions run over yearly or per-holiday aggregates, never over daily rows. The `exact_` functions return decimals.
A `subtotals` argument is the output of `city_totals`, or a coarser aggregate with the required grouping columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.calendar import MONTH_NAMES, month_name
from skyledger.functions.exact import (
    WEIGHT_COLUMN,
    mean_of_subtotals,
    percent,
    round_half_up,
    sum_of_counts,
    ensure_weight_column,
)
from skyledger.functions.text import decimal_text, phrase
from skyledger.functions.weather import (
    MAX_TEMP,
    HOLIDAY,
    LOCATION,
    MIN_TEMP,
    MEASURES,
    PRECIPITATION,
)
from skyledger.models.totals import totals
from skyledger.operators.ranking import sort_keys, get_top_n_per_group

# Rain probabilities that differ by fewer percentage points than this are treated as equal.
RAIN_TOLERANCE_POINTS = 3

_DAY_TYPE_FLAGS = {"holiday": True, "regular": False}


def _is_day_type(day_type: str) -> Column:
    return F.col("is_holiday") == _DAY_TYPE_FLAGS[day_type]


def _cast_to_double(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.col(name).cast("double") for name in columns})


def _rank_within_city(*order_by: str) -> Column:
    return F.row_number().over(Window.partitionBy("city").orderBy(*sort_keys(order_by)))


def city_directory(locations: DataFrame, fact: DataFrame) -> DataFrame:
    """List the available cities, each with one of its country codes, its date range and its months with holidays."""
    cities = locations.groupBy(F.col("city_name").alias("city")).agg(
        F.min("country_code").alias("country_code")
    )
    coverage = fact.groupBy("city").agg(
        F.min("date_key").alias("first_date"),
        F.max("date_key").alias("last_date"),
        F.expr(
            "bit_or(IF(is_holiday, shiftleft(1, month(date_key) - 1), 0)) AS month_bits"
        ),
    )
    holiday_months = F.filter(
        F.lit(MONTH_NAMES), lambda _, index: F.getbit("month_bits", index) == 1
    )
    return cities.join(coverage, "city", "left").select(
        *LOCATION,
        "first_date",
        "last_date",
        F.array_join(holiday_months, ", ").alias("holiday_months"),
    )


def daily(fact: DataFrame, city: str) -> DataFrame:
    """Return the full daily time series for one city."""
    return fact.filter(F.col("city") == city).select(
        "date_key",
        *LOCATION,
        *MEASURES,
        "year",
        "month",
        "is_weekend",
        "holiday_name",
        "is_holiday",
    )


def city_totals(fact: DataFrame) -> DataFrame:
    return totals(fact, "city", "year", "is_holiday")


def exact_kpis(subtotals: DataFrame) -> DataFrame:
    means = (
        mean_of_subtotals(measure, _is_day_type(day_type)).alias(
            f"avg_{name}_{day_type}"
        )
        for name, measure in {
            "max": MAX_TEMP,
            "min": MIN_TEMP,
            "precip": PRECIPITATION,
        }.items()
        for day_type in _DAY_TYPE_FLAGS
    )
    metrics = subtotals.groupBy("city").agg(
        F.sum("days").alias("total_days"),
        *(
            sum_of_counts("days", _is_day_type(day_type)).alias(f"{day_type}_days")
            for day_type in _DAY_TYPE_FLAGS
        ),
        F.expr("CAST(sum(days) AS DECIMAL(30, 15)) / 365.25 AS years_covered"),
        *means,
    )
    return metrics.selectExpr(
        "*",
        "avg_max_holiday - avg_max_regular AS temp_diff",
        "avg_precip_holiday - avg_precip_regular AS precip_diff",
        "IF(avg_max_holiday > avg_max_regular, 'warmer', 'cooler') AS temp_label",
        "IF(avg_precip_holiday > avg_precip_regular, 'wetter', 'drier') AS precip_label",
    )


def kpis(fact: DataFrame) -> DataFrame:
    """Compare holiday and regular-day temperature and precipitation per city, without rounding."""
    metrics = exact_kpis(totals(fact, "city", "is_holiday"))
    return _cast_to_double(
        metrics,
        *(name for name, dtype in metrics.dtypes if dtype.startswith("decimal")),
    )


def kpi_cards(fact: DataFrame) -> DataFrame:
    """Format each city's KPIs as display text. A null metric yields null text."""

    def format_metric(metric: str, unit: str, *, signed: bool = False) -> Column:
        return phrase(decimal_text(F.col(metric), signed=signed), unit)

    return exact_kpis(totals(fact, "city", "is_holiday")).select(
        "city",
        F.format_number("total_days", 0).alias("total_days_text"),
        format_metric("years_covered", "").alias("years_text"),
        format_metric("avg_max_holiday", "°C").alias("temp_text"),
        format_metric("temp_diff", "°C vs regular", signed=True).alias(
            "temp_delta_text"
        ),
        format_metric("avg_precip_holiday", " mm").alias("precip_text"),
        format_metric("precip_diff", " mm vs regular", signed=True).alias(
            "precip_delta_text"
        ),
    )


def exact_rain_compare(subtotals: DataFrame) -> DataFrame:
    percentages = subtotals.groupBy("city").agg(
        *(
            percent(
                sum_of_counts(count_column, _is_day_type(day_type)),
                sum_of_counts("days", _is_day_type(day_type)),
            ).alias(f"pct_{name}_{day_type}")
            for name, count_column in {
                "rainy": "rainy_days",
                "heavy": "heavy_rain_days",
            }.items()
            for day_type in _DAY_TYPE_FLAGS
        )
    )
    diff = F.col("pct_rainy_holiday") - F.col("pct_rainy_regular")
    verdict = (
        F.when(F.abs(diff) < RAIN_TOLERANCE_POINTS, "about the same")
        .when(diff > 0, "rainier")
        .otherwise("less rainy")
    )
    return percentages.withColumn("verdict", verdict)


def rain_compare(fact: DataFrame) -> DataFrame:
    """Compute holiday and regular-day rain probabilities per city, and classify the difference."""
    metrics = exact_rain_compare(totals(fact, "city", "is_holiday"))
    return _cast_to_double(metrics, *metrics.columns[1:-1])


def exact_holiday_stats(fact: DataFrame) -> DataFrame:
    ranked_holidays = (
        totals(fact.filter("is_holiday"), "city", "holiday_name")
        .groupBy("city", "holiday_name")
        .agg(
            F.sum("days").alias("occurrences"),
            mean_of_subtotals(MAX_TEMP).alias("avg_max"),
            mean_of_subtotals(MIN_TEMP).alias("avg_min"),
            mean_of_subtotals(PRECIPITATION).alias("avg_precip"),
            F.max("hottest").alias("hottest"),
            F.min("coldest").alias("coldest"),
        )
        .withColumn("place", _rank_within_city("-avg_max", "holiday_name"))
    )
    flags = {
        "is_best": (F.col("place") == 1) & F.isnotnull("avg_max"),
        "is_coldest": F.col("place")
        == F.count("avg_max").over(Window.partitionBy("city")),
    }
    return ranked_holidays.withColumns(flags)


def holiday_stats(fact: DataFrame) -> DataFrame:
    """Rank each city's holidays by descending average high, and flag the warmest (`is_best`) and the coldest."""
    return _cast_to_double(
        exact_holiday_stats(fact), "avg_max", "avg_min", "avg_precip"
    )


def monthly(fact: DataFrame) -> DataFrame:
    """Compute average highs and precipitation per city and month, separately for holidays and regular days."""
    day_kind = (
        F.when(F.col("is_holiday"), HOLIDAY).otherwise("Regular").alias("day_kind")
    )
    grouped = totals(fact, "city", "month", "is_holiday").groupBy(
        "city", "month", "is_holiday"
    )
    return grouped.agg(
        day_kind,
        month_name(F.col("month")).alias("month_name"),
        mean_of_subtotals(MAX_TEMP).cast("double").alias("avg_max"),
        mean_of_subtotals(PRECIPITATION).cast("double").alias("avg_precip"),
    ).drop("is_holiday")


def exact_yearly_records(subtotals: DataFrame) -> DataFrame:
    yearly_metrics = subtotals.groupBy("city", "year").agg(
        mean_of_subtotals(MAX_TEMP).alias("avg_max"),
        mean_of_subtotals(MIN_TEMP).alias("avg_min"),
        F.zeroifnull(F.sum(f"{PRECIPITATION}_total")).alias("total_precip"),
        F.sum("days").alias("num_days"),
    )
    flags = {
        "is_hottest": (_rank_within_city("-avg_max", "year") == 1)
        & F.isnotnull("avg_max"),
        "is_wettest": _rank_within_city("-total_precip", "year") == 1,
    }
    return yearly_metrics.withColumns(flags)


def yearly_records(fact: DataFrame) -> DataFrame:
    """Compute yearly metrics per city and flag the hottest and wettest years. Ties go to the earliest year."""
    return _cast_to_double(
        exact_yearly_records(totals(fact, "city", "year")),
        "avg_max",
        "avg_min",
        "total_precip",
    )


def holiday_records(fact: DataFrame, limit: int = 5) -> DataFrame:
    """Return two top-N holiday lists per city: the wettest ('wettest') and the hottest rain-free ('hot_dry')."""
    return record_rows(fact, limit).select(
        "city",
        "list_name",
        "place",
        "date_key",
        "holiday_name",
        round_half_up(F.col(PRECIPITATION), 1).alias("precip_mm"),
        round_half_up(F.col(MAX_TEMP), 1).alias("max_temp_c"),
    )


def record_rows(fact: DataFrame, limit: int) -> DataFrame:
    """Return the top-N fact rows for `holiday_records`, with the unrounded `score` used to rank them."""
    dry_max_temp = F.when(F.col(PRECIPITATION) == 0, F.col(MAX_TEMP)).cast(
        fact.schema[PRECIPITATION].dataType
    )
    scores = F.stack(
        F.lit(2), F.lit("wettest"), PRECIPITATION, F.lit("hot_dry"), dry_max_temp
    )
    candidates = ensure_weight_column(fact.filter("is_holiday")).select(
        "city",
        "date_key",
        "holiday_name",
        PRECIPITATION,
        MAX_TEMP,
        WEIGHT_COLUMN,
        scores.alias("list_name", "score"),
    )
    order_by = ["-score", "date_key", "holiday_name", MAX_TEMP]
    return get_top_n_per_group(
        candidates.dropna(subset="score"), ["city", "list_name"], order_by, limit
    )
