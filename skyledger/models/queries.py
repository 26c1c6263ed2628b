"""Compute each model directly from the input tables in a data directory, without a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import marts, staging, star
from skyledger.sources.inputs import read_input
from skyledger.storage.scratch import materialize


def read_cleaned_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cleaned weather without deduplicating, for queries that duplicates cannot affect."""
    return staging.clean_weather(read_input(spark, data_dir, "bronze_weather"))


def stg_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and deduplicate bronze weather."""
    return staging.stg_weather(read_input(spark, data_dir, "bronze_weather"))


def stg_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, cast and deduplicate bronze holidays."""
    return staging.stg_holidays(read_input(spark, data_dir, "bronze_holidays"))


def silver_weather_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich staged observations with calendar attributes and their country's holidays."""
    return star.silver_weather_holidays(
        stg_weather(spark, data_dir), stg_holidays(spark, data_dir)
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension: observed dates with their calendar attributes."""
    return star.dim_date(read_cleaned_weather(spark, data_dir))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension with surrogate keys, time zones and climate zones."""
    return star.dim_location(
        read_cleaned_weather(spark, data_dir),
        read_input(spark, data_dir, "country_zones"),
    )


def dim_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holiday dimension with surrogate keys and a default member for non-holidays."""
    return star.dim_holiday(stg_holidays(spark, data_dir))


def fact_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with a gapless surrogate key and foreign keys to the dimensions."""
    locations = star.assign_location_ids(read_cleaned_weather(spark, data_dir))
    tagged_weather = star.tag_holidays(
        materialize(stg_weather(spark, data_dir)), stg_holidays(spark, data_dir)
    )
    return star.fact_daily_weather(
        tagged_weather, locations, dim_holiday(spark, data_dir)
    )


def _build_fact_rows(weather: DataFrame, holidays: DataFrame) -> DataFrame:
    return star.fact_rows(
        star.tag_holidays(weather, holidays), star.dim_holiday(holidays)
    )


def fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows weighted by `copies`, omitting `fact_id` and `location_id`, which no mart or report uses."""
    return _build_fact_rows(stg_weather(spark, data_dir), stg_holidays(spark, data_dir))


def holiday_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build `fact_rows` for holiday-only queries, filtering to holiday candidates before deduplicating."""
    holidays = stg_holidays(spark, data_dir)
    weather = star.get_holiday_candidates(
        read_cleaned_weather(spark, data_dir), holidays
    )
    return _build_fact_rows(weather, holidays)


def mart_weather_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average weather per location on holidays and non-holidays."""
    return marts.weather_summary(marts.totals(fact_rows(spark, data_dir), "is_holiday"))


def mart_per_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical weather and extremes per location and holiday."""
    return marts.per_holiday(holiday_fact_rows(spark, data_dir))


def mart_yearly_climate_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures and total rainfall per location and year."""
    return marts.yearly_climate_trends(marts.totals(fact_rows(spark, data_dir), "year"))


def mart_monthly_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holidays with non-holidays per location and calendar month."""
    return marts.monthly_seasonality(
        marts.totals(fact_rows(spark, data_dir), "month", "is_holiday")
    )


def mart_rain_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of rain per location on holidays and non-holidays."""
    return marts.rain_probability(
        marts.totals(fact_rows(spark, data_dir), "is_holiday")
    )


def mart_extreme_weather_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed holiday with its rainfall band."""
    return marts.extreme_weather_events(holiday_fact_rows(spark, data_dir))
