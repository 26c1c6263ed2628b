"""A yearly climate mart built from the current readings and refreshed incrementally by location and year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import LOCATION
from skyledger.incremental.readings import READING_COLUMNS, deduplicate_readings
from skyledger.models import marts
from skyledger.models.staging import clean_weather
from skyledger.operators.merge import semi_join, get_distinct_years
from skyledger.storage.corrected import MergeOnReadTable
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse

_GROUP_KEY = ("year", *LOCATION)


def mart_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse, "latest", "yearly_climate_trends", _GROUP_KEY, "year"
    )


def _with_year(readings: DataFrame) -> DataFrame:
    return readings.filter("country_code IS NOT NULL").select(
        *READING_COLUMNS, F.year("date_key").alias("year")
    )


def _build_mart_rows(readings: DataFrame, *, touched: bool) -> DataFrame:
    yearly_totals = marts.totals(_with_year(deduplicate_readings(readings)), "year")
    return marts.yearly_climate_trends(yearly_totals).withColumn(
        "touched", F.lit(touched)
    )


def store_yearly_mart(mart: MergeOnReadTable, history: DataFrame) -> None:
    """Build the full mart from `history`, which may be cleaned weather rows or current readings."""
    mart.put(_build_mart_rows(history, touched=False))


def refresh_yearly_mart(
    mart: MergeOnReadTable, history: DataFrame, updates: DataFrame
) -> None:
    """Recompute the location-year groups affected by `updates` and flag them as `touched`.

    Groups are recomputed from history rather than adjusted by deltas, so corrections are not double-counted
    and the refresh is idempotent. `history` may or may not already include the updates.
    Only changed groups are written.
    """
    incoming = _with_year(clean_weather(updates))
    year = F.col("year")
    affected_keys = materialize(incoming.select(*_GROUP_KEY).distinct())
    if years := get_distinct_years(affected_keys, year):
        affected_history = semi_join(
            _with_year(history).filter(year.isin(years)), affected_keys, _GROUP_KEY
        )
        recomputed_rows = _build_mart_rows(
            affected_history.unionByName(incoming), touched=True
        )
        mart.put(recomputed_rows.subtract(mart.read().filter("touched")))
