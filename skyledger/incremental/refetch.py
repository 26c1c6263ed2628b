"""Plan weather API requests that fill gaps in the rolling window without refetching all of it."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import LoadRun
from skyledger.functions.text import clean_city, clean_country
from skyledger.functions.weather import LOCATION, LOCATION_DAY_KEY
from skyledger.models.staging import clean_weather
from skyledger.operators.gaps import find_missing_day_ranges


def build_refetch_plan(
    cities: DataFrame, bronze_weather: DataFrame, run: LoadRun
) -> DataFrame:
    """Return one request per configured location and contiguous range of missing dates in the run's window.

    Locations configured more than once are deduplicated, keeping the lowest `city_id`.
    """
    locations = (
        cities.groupBy(clean_city(), clean_country())
        .agg(F.min(F.struct("city_id", "lat", "lon")).alias("entry"))
        .select(*LOCATION, "entry.*")
    )
    # Add sentinel dates just outside the window to detect leading gaps, trailing gaps and locations with no data.
    sentinel_dates = F.lit(
        [run.first_day - timedelta(days=1), run.last_day + timedelta(days=1)]
    )
    sentinel_rows = locations.select(
        *LOCATION, F.explode(sentinel_dates).alias("date_key")
    )
    weather_in_window = clean_weather(bronze_weather).filter(
        F.col("date_key").between(run.first_day, run.last_day)
    )
    gaps = find_missing_day_ranges(
        weather_in_window.select(*LOCATION_DAY_KEY).unionByName(sentinel_rows),
        LOCATION,
        "date_key",
    )
    return locations.join(gaps, list(LOCATION)).selectExpr(
        "city_id",
        *LOCATION,
        "lat",
        "lon",
        "gap_start AS start_date",
        "gap_end AS end_date",
        "missing_days"
    )
