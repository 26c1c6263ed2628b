"""Location name normalization and number formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_city() -> Column:
    """Trim the `city` column, preserving its case."""
    return F.trim("city").alias("city")


def clean_country() -> Column:
    """Trim and uppercase the `country_code` column."""
    return F.upper(F.trim("country_code")).alias("country_code")


def decimal_text(value: Column, places: int = 1, *, signed: bool = False) -> Column:
    """Format a decimal to a fixed number of places, regardless of locale. `signed` adds '+' to non-negative values.

    The sign comes from the unrounded value, so a small negative number is formatted as '-0.0'.
    """
    sign = F.when(value < 0, "-").otherwise("+" if signed else "")
    return F.concat(sign, F.round(F.abs(value), places).cast("string"))


def phrase(*parts: Column | str) -> Column:
    """Concatenate columns and string literals, returning null if any column is null."""
    return F.concat(*(F.lit(part) for part in parts))
