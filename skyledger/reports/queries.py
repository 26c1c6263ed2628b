"""Queries that compute each report directly from the input tables in a data directory, without a warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import DEFAULT_CITY_PAIR
from skyledger.models import marts, star
from skyledger.models import queries as models
from skyledger.reports import cities, findings, insights, pivots, raw
from skyledger.sources.inputs import read_input
from skyledger.storage.scratch import materialize


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "bronze_weather"), read_input(
        spark, data_dir, "bronze_holidays"
    )


def _read_raw_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw.join_with_calendar(*read_raw_tables(spark, data_dir))


def raw_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize holiday and regular-day weather per city, from the raw tables."""
    return raw.summary(_read_raw_joined(spark, data_dir))


def raw_per_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather averages and extremes per city and holiday, from the raw tables."""
    return raw.per_holiday(_read_raw_joined(spark, data_dir))


def raw_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and total precipitation per city and year, from the raw weather table."""
    return raw.yearly(read_input(spark, data_dir, "bronze_weather"))


def raw_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holidays with regular days per city and month, from the raw tables."""
    return raw.monthly(_read_raw_joined(spark, data_dir))


def raw_rain_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holiday and regular-day rain probabilities per city, from the raw tables."""
    return raw.rain_probability(_read_raw_joined(spark, data_dir))


def raw_wettest_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten wettest holiday observations across all cities, from the raw tables."""
    return raw.wettest_holidays(_read_raw_joined(spark, data_dir))


def raw_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw observation with a holiday flag and label."""
    return raw.timeline(*read_raw_tables(spark, data_dir))


def export_flat_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the raw weather and holidays into one wide table."""
    return raw.flat_fact(*read_raw_tables(spark, data_dir))


def city_monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot average highs into holiday and regular-day columns, per city and month."""
    return pivots.city_monthly_pivot(models.mart_monthly_seasonality(spark, data_dir))


def city_wettest_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten wettest holidays of every city."""
    return pivots.city_wettest_holidays(
        marts.get_holiday_events(models.holiday_fact_rows(spark, data_dir))
    )


def overview_day_type_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot average highs and rain probability into holiday and regular-day columns, one row per city."""
    subtotals = materialize(
        marts.totals(models.fact_rows(spark, data_dir), "is_holiday")
    )
    return pivots.day_type_pivot(
        marts.weather_summary(subtotals), marts.rain_probability(subtotals)
    )


def _comparison_totals(
    spark: SparkSession, data_dir: str, city_pair: tuple[str, str], *grain: str
) -> DataFrame:
    """Return mart totals for two cities, plus placeholder rows for every year and month with data for any city.

    The other cities only determine which periods are listed, so their rows are never deduplicated or joined.
    """
    subtotals = marts.totals(
        models.fact_rows(spark, data_dir).filter(F.col("city").isin(*city_pair)), *grain
    )
    dates = star.dim_date(
        models.read_cleaned_weather(spark, data_dir).filter("country_code IS NOT NULL")
    )
    return subtotals.unionByName(
        dates.select("year", "month"), allowMissingColumns=True
    )


def overview_yearly_pivot(
    spark: SparkSession, data_dir: str, city_pair: tuple[str, str] = DEFAULT_CITY_PAIR
) -> DataFrame:
    """Compare two cities' highs and precipitation by year."""
    subtotals = _comparison_totals(spark, data_dir, city_pair, "year")
    return pivots.yearly_pivot(marts.yearly_climate_trends(subtotals), city_pair)


def overview_monthly_pivot(
    spark: SparkSession, data_dir: str, city_pair: tuple[str, str] = DEFAULT_CITY_PAIR
) -> DataFrame:
    """Compare two cities' holiday and regular-day highs by month."""
    subtotals = _comparison_totals(spark, data_dir, city_pair, "month", "is_holiday")
    return pivots.monthly_pivot(marts.monthly_seasonality(subtotals), city_pair)


def overview_wettest_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all holiday observations by descending precipitation."""
    return pivots.wettest_ranking(models.mart_extreme_weather_events(spark, data_dir))


def _insight_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.insight_totals(models.fact_rows(spark, data_dir))


def insight_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's row counts and date range."""
    return insights.overall(_insight_totals(spark, data_dir))


def insight_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather averages for holidays and regular days across all cities."""
    return insights.by_day_type(_insight_totals(spark, data_dir))


def insight_per_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weather averages and extremes per holiday name across all cities."""
    subtotals = insights.insight_totals(models.holiday_fact_rows(spark, data_dir))
    return insights.per_holiday(subtotals, models.dim_holiday(spark, data_dir))


def insight_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holidays with regular days in each month that has holidays."""
    return insights.seasonal(_insight_totals(spark, data_dir))


def insight_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holiday and regular-day rain probabilities across all cities."""
    return insights.rain(_insight_totals(spark, data_dir))


def insight_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature and precipitation by year across all cities."""
    return insights.yearly(_insight_totals(spark, data_dir))


def insight_weekend_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekend holidays with weekday holidays."""
    return insights.weekend_holidays(
        insights.insight_totals(models.holiday_fact_rows(spark, data_dir))
    )


def insight_holiday_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five wettest and the five hottest rain-free holiday observations."""
    return insights.holiday_records(
        models.holiday_fact_rows(spark, data_dir), models.dim_holiday(spark, data_dir)
    )


def insight_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holidays and regular days among the hottest and coldest 5% of all days."""
    return insights.extremes(models.fact_rows(spark, data_dir))


def app_city_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available cities. Duplicates do not affect date ranges, so the weather is not deduplicated."""
    weather = models.read_cleaned_weather(spark, data_dir)
    tagged_weather = star.tag_holidays(weather, models.stg_holidays(spark, data_dir))
    return cities.city_directory(
        star.locations(weather), tagged_weather.filter("country_code IS NOT NULL")
    )


def app_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holiday and regular-day temperature and precipitation per city."""
    return cities.kpis(models.fact_rows(spark, data_dir))


def app_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each city's KPIs as display text."""
    return cities.kpi_cards(models.fact_rows(spark, data_dir))


def app_rain_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holiday and regular-day rain probabilities per city."""
    return cities.rain_compare(models.fact_rows(spark, data_dir))


def app_holiday_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's holidays by descending average high."""
    return cities.holiday_stats(models.holiday_fact_rows(spark, data_dir))


def app_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly averages for holidays and regular days."""
    return cities.monthly(models.fact_rows(spark, data_dir))


def app_yearly_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly metrics per city and flag the hottest and wettest years."""
    return cities.yearly_records(models.fact_rows(spark, data_dir))


def app_holiday_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's five wettest and five hottest rain-free holidays."""
    return cities.holiday_records(models.holiday_fact_rows(spark, data_dir))


def app_key_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each city's key findings as sentences."""
    return findings.key_findings(
        models.fact_rows(spark, data_dir), models.holiday_fact_rows(spark, data_dir)
    )
