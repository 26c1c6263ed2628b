"""Shared warehouse definitions: keys, the three weather measures, day types and rain thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_TEMP = "temperature_2m_max"
MIN_TEMP = "temperature_2m_min"
PRECIPITATION = "precipitation_sum"
MEASURES = (MAX_TEMP, MIN_TEMP, PRECIPITATION)

# City names are not unique across countries, so the location key needs both columns.
LOCATION = ("city", "country_code")
LOCATION_DAY_KEY = (*LOCATION, "date_key")

# Day labels that dashboards depend on.
HOLIDAY = "Holiday"
REGULAR_DAY = "Regular Day"
NOT_A_HOLIDAY = "Not a Holiday"

# Rain thresholds in mm: the cutoff for heavy-rain percentages, and the lower bounds of the top two bands.
HEAVY_RAIN_MM = 5
HEAVY_BAND_MM = 10
EXTREME_BAND_MM = 20

# Percentage of days in each tail that are classified as extremely cold or extremely hot.
EXTREME_PERCENT = 5


def day_type(is_holiday: Column) -> Column:
    return F.when(is_holiday, HOLIDAY).otherwise(REGULAR_DAY).alias("day_type")


def is_rainy() -> Column:
    return F.col(PRECIPITATION) > 0


def is_heavy_rain() -> Column:
    return F.col(PRECIPITATION) > HEAVY_RAIN_MM


def rain_category(millimetres: Column) -> Column:
    """Categorize daily rainfall using the labels that dashboards expect. Null readings count as dry."""
    return (
        F.when(millimetres >= EXTREME_BAND_MM, "Extreme Downpour (>20mm)")
        .when(millimetres >= HEAVY_BAND_MM, "Heavy Rain (10-20mm)")
        .when(millimetres > 0, "Light/Moderate Rain")
        .otherwise("Dry")
        .alias("rain_category")
    )
