"""Incrementally load the location dimension, preserving existing surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.models.staging import clean_weather
from skyledger.models.star import with_zones
from skyledger.operators.merge import anti_join
from skyledger.operators.ranking import add_row_numbers
from skyledger.storage.table import StoredTable

_NATURAL_KEY = ("city_name", "country_code")


def merge_locations(
    dimension: StoredTable, updates: DataFrame, country_zones: DataFrame
) -> DataFrame:
    """Insert new locations and return the full dimension, with the inserted rows flagged as `is_new`.

    New IDs continue from the current maximum and are assigned in order of first ingestion.
    """
    existing_locations = dimension.read()
    max_id = existing_locations.agg(F.max("location_id")).first()[0] or 0
    incoming_locations = (
        clean_weather(updates)
        .groupBy(F.col("city").alias("city_name"), "country_code")
        .agg(F.min("_ingested_at").alias("arrived_at"))
    )
    new_locations = anti_join(incoming_locations, existing_locations, _NATURAL_KEY)
    locations_with_ids = add_row_numbers(
        new_locations, ["arrived_at", *_NATURAL_KEY], "location_id", after=max_id
    )
    dimension.append(with_zones(locations_with_ids, country_zones))
    return dimension.read().withColumn("is_new", F.col("location_id") > max_id)
