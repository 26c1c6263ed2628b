"""Detect changes between stored and newly fetched data before loading it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import LOCATION, LOCATION_DAY_KEY, MEASURES
from skyledger.models.staging import clean_weather, get_distinct_holidays
from skyledger.models.star import COUNTRY_DAY_KEYS
from skyledger.storage.scratch import materialize


def _flag_row_presence(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows of both DataFrames, with `in_old` and `in_new` flags showing where each appears."""
    combined = old_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
    return combined.groupBy(*old_df.columns).agg(
        F.bool_or(~F.col("is_new")).alias("in_old"), F.bool_or("is_new").alias("in_new")
    )


def calendar_amendments(
    old_holidays: DataFrame, new_holidays: DataFrame, bronze_weather: DataFrame
) -> DataFrame:
    """Return holidays 'added' to or 'removed' from a staged calendar, with counts of affected staged observations.

    Only country-years present in both calendars are compared, so a failed fetch is not reported as a removal.
    """
    holidays = _flag_row_presence(
        get_distinct_holidays(old_holidays), get_distinct_holidays(new_holidays)
    )
    holidays = holidays.withColumn("year", F.year("date_key"))
    common_country_years = (
        holidays.groupBy("country_code", "year")
        .agg((F.bool_or("in_old") & F.bool_or("in_new")).alias("on_both_sides"))
        .filter("on_both_sides")
    )
    # Materialize the small change set so Spark knows its size and can filter the weather before any shuffle.
    changes = materialize(
        holidays.filter("in_old != in_new")
        .join(common_country_years, ["country_code", "year"], "left_semi")
        .selectExpr(
            "country_code",
            "date_key",
            "holiday_name",
            "IF(in_new, 'added', 'removed') AS change_type",
        )
    )
    affected_rows = (
        clean_weather(bronze_weather)
        .join(changes, COUNTRY_DAY_KEYS, "left_semi")
        .distinct()
    )
    return changes.join(
        affected_rows.groupBy(*COUNTRY_DAY_KEYS).count(), COUNTRY_DAY_KEYS, "left"
    ).select(*changes.columns, F.zeroifnull("count").alias("affected_rows"))


def summarise_revisions(old_weather: DataFrame, new_weather: DataFrame) -> DataFrame:
    """Count the days per location that the new bronze rows would add, drop, revise or leave unchanged.

    A day is unchanged if both inputs have the same set of cleaned readings for it.
    """

    def select_readings(weather: DataFrame) -> DataFrame:
        return (
            clean_weather(weather)
            .filter("country_code IS NOT NULL")
            .select(*LOCATION_DAY_KEY, *MEASURES)
        )

    daily_flags = (
        _flag_row_presence(select_readings(old_weather), select_readings(new_weather))
        .groupBy(*LOCATION_DAY_KEY)
        .agg(
            F.bool_or("in_old").alias("in_old"),
            F.bool_or("in_new").alias("in_new"),
            F.bool_and(F.col("in_old") & F.col("in_new")).alias("is_same"),
        )
    )
    return daily_flags.groupBy(*LOCATION).agg(
        F.expr("count_if(NOT in_old) AS days_added"),
        F.expr("count_if(NOT in_new) AS days_dropped"),
        F.expr("count_if(in_old AND in_new AND NOT is_same) AS days_revised"),
        F.expr("count_if(is_same) AS days_same"),
    )
