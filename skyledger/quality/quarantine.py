"""Quarantine bronze weather rows that have a null key or fail a range check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import finite_or_null
from skyledger.functions.weather import MAX_TEMP, MIN_TEMP, PRECIPITATION
from skyledger.operators.concurrency import run_concurrently
from skyledger.storage.warehouse import Warehouse

# Smallest magnitudes that overflow the staging decimal types when rounded to two decimal places.
_TEMPERATURE_OVERFLOW = 999.995
_RAIN_OVERFLOW = 9999.995


def _rejection_reasons() -> Column:
    """Return a row's failed rules as a comma-separated string. Null and non-finite measures fail no rule."""
    max_temp = finite_or_null(MAX_TEMP)
    min_temp = finite_or_null(MIN_TEMP)
    precip = finite_or_null(PRECIPITATION)
    rules = {
        "no_time": F.isnull("obs_time"),
        "no_city": F.isnull("city"),
        "no_country": F.isnull("country_code"),
        "inverted_range": max_temp < min_temp,
        "negative_precipitation": precip < 0,
        "overflow": (
            F.greatest(F.abs(max_temp), F.abs(min_temp)) >= _TEMPERATURE_OVERFLOW
        )
        | (precip >= _RAIN_OVERFLOW),
    }
    return F.concat_ws(
        ",", *(F.when(is_violated, reason) for reason, is_violated in rules.items())
    )


def split_weather(weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid rows and invalid rows with their `reasons`. No rows are dropped."""
    validated = weather.withColumn("reasons", _rejection_reasons())
    return validated.filter("reasons = ''").drop("reasons"), validated.filter(
        "reasons != ''"
    )


def quarantine_weather(warehouse: Warehouse, weather: DataFrame) -> DataFrame:
    """Overwrite `audit.accepted_weather` and `audit.quarantined_weather`, then read back the quarantined rows."""
    tables = (
        warehouse.table("audit", "accepted_weather"),
        warehouse.table("audit", "quarantined_weather"),
    )
    run_concurrently(
        warehouse.spark,
        lambda pair: pair[0].replace(pair[1]),
        zip(tables, split_weather(weather)),
    )
    return tables[1].read()
