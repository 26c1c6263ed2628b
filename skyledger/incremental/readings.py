"""Maintain the latest reading per location and day. A newer record replaces the entire older row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import timestamp_literal
from skyledger.functions.weather import LOCATION, LOCATION_DAY_KEY, MEASURES
from skyledger.models.staging import clean_weather
from skyledger.operators.merge import (
    deduplicate_by_precedence,
    filter_higher_precedence,
)
from skyledger.operators.sizing import repartition_by_row_count
from skyledger.storage.corrected import MergeOnReadTable
from skyledger.storage.warehouse import Warehouse

# Deduplication keeps the row that ranks highest by these columns. The measures only break ties within a
# batch, so the result never depends on arrival order.
PRECEDENCE_COLUMNS = ("_ingested_at", "_batch_id", *MEASURES)

READING_COLUMNS = ("date_key", *LOCATION, *MEASURES, "_batch_id", "_ingested_at")


def readings_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse, "latest", "readings", LOCATION_DAY_KEY, "year(date_key)"
    )


def deduplicate_readings(cleaned_weather: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the highest-precedence row per location and day, retaining any `extra_columns`.

    Duplicates are rare, so sorting before the shuffle would save nothing. Rows are sorted only after the shuffle.
    """
    repartitioned = repartition_by_row_count(
        cleaned_weather.withColumn("_month", F.trunc("date_key", "month")),
        cleaned_weather.count(),
        *LOCATION,
        "_month",
    )
    return deduplicate_by_precedence(
        repartitioned,
        (*LOCATION_DAY_KEY, "_month"),
        (*PRECEDENCE_COLUMNS, *extra_columns),
    ).select(*READING_COLUMNS, *extra_columns)


def current_readings(weather: DataFrame) -> DataFrame:
    """Clean bronze weather rows and return the latest reading per location and day."""
    return deduplicate_readings(clean_weather(weather))


def merge_readings(target: MergeOnReadTable, updates: DataFrame) -> None:
    """Upsert bronze rows into the current readings table, creating it on first use.

    Only new or higher-precedence readings are written. Rows ingested before the earliest update cannot take
    precedence, so Parquet statistics prune most of the table. The merge is idempotent and handles out-of-order updates.
    """
    incoming = current_readings(updates)
    if not target.exists():
        target.put(incoming)
    elif min_ingested_at := updates.agg(F.min("_ingested_at")).first()[0]:
        recent_readings = target.read().filter(
            F.col("_ingested_at") >= timestamp_literal(min_ingested_at)
        )
        target.put(
            filter_higher_precedence(
                incoming, recent_readings, LOCATION_DAY_KEY, PRECEDENCE_COLUMNS
            )
        )
