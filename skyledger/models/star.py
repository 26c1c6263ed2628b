"""The silver table and the star schema built from it.

Duplicate calendar rows fan out the observations they join to. The models preserve this fan-out instead of picking
one row, and the quality checks report it. Only the stored tables materialize every match. Marts and reports also
accept `fact_rows`, which represents duplicates as one row weighted by `copies`.

A lookup is broadcast only if its row count or measured size is small enough. Otherwise it is shuffled, and
adaptive query execution (AQE) splits skewed keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import day_name, is_weekend, iso_weekday, season
from skyledger.functions.exact import WEIGHT_COLUMN, ensure_weight_column
from skyledger.functions.packing import pack_measures, unpack_measures
from skyledger.functions.weather import LOCATION, MEASURES, NOT_A_HOLIDAY
from skyledger.operators.bucket_numbers import add_bucketed_row_numbers
from skyledger.operators.counting import create_small_dataframe
from skyledger.operators.fanout import salted_left_join
from skyledger.operators.ranking import add_surrogate_keys, add_row_numbers
from skyledger.operators.sizing import lookup_side

COUNTRY_DAY_KEYS = ["date_key", "country_code"]

# Default member of the holiday dimension, referenced by all non-holidays.
NO_HOLIDAY_ID = 0
_NO_HOLIDAY_ROW = (NO_HOLIDAY_ID, "No Holiday", "No Holiday", "ALL", True, "None")

_DATE_PARTS = {
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "day_of_week": iso_weekday,
    "day_name": day_name,
    "is_weekend": is_weekend,
    "season_temperate": season,
}

# One month of data for this many locations fills only a small fraction of a partition.
_LOCATIONS_PER_BUCKET = 2_048

_FACT_ORDER = (
    "date_key",
    "location_id",
    "holiday_name",
    "_measures",
    "is_holiday",
    "holiday_id",
)
_FACT_KEYS = ("date_key", "location_id", "holiday_id")
_FACT_ATTRIBUTES = (*LOCATION, *MEASURES, "is_holiday", "holiday_name")
_FACT_DATE_PARTS = ("is_weekend", "year", "month")


def _date_part_columns(*names: str) -> list[Column]:
    return [_DATE_PARTS[name]("date_key").alias(name) for name in names]


def _holiday_columns() -> list[Column]:
    return [
        F.isnotnull("holiday_name").alias("is_holiday"),
        F.coalesce("holiday_name", F.lit(NOT_A_HOLIDAY)).alias("holiday_name"),
    ]


def silver_weather_holidays(
    weather: DataFrame, holidays: DataFrame, *extra: str
) -> DataFrame:
    """Left join staged observations to holidays on country and date, and add calendar attributes.

    An observation appears once per matching calendar row. Calendar rows with a null name do not count as holidays.
    `extra` lists additional weather columns to keep.
    """
    calendar = holidays.select(
        *COUNTRY_DAY_KEYS, "holiday_name", "local_name", "holiday_type", "is_global"
    )
    return salted_left_join(weather, calendar, COUNTRY_DAY_KEYS, counted=True).select(
        "date_key",
        *LOCATION,
        *MEASURES,
        "is_valid_temp_range",
        *_date_part_columns("year", "month", "day", "day_of_week", "is_weekend"),
        *_holiday_columns(),
        "local_name",
        "holiday_type",
        F.coalesce("is_global", F.lit(False)).alias("is_global_holiday"),
        *extra,
        "_batch_id",
        "_ingested_at",
    )


def get_holiday_candidates(
    cleaned_weather: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return the distinct observations that the fact table could mark as holidays via `is_holiday` or `holiday_id`.

    Candidates match the calendar on country and date. If a holiday's name collides with the non-holiday label,
    that country's non-holidays also get its key, so all of the country's observations are candidates.
    """
    name_collisions = holidays.filter(F.col("holiday_name") == NOT_A_HOLIDAY)
    calendar_matches = cleaned_weather.join(holidays, COUNTRY_DAY_KEYS, "left_semi")
    return calendar_matches.unionByName(
        cleaned_weather.join(name_collisions, "country_code", "left_semi")
    ).distinct()


def dim_date(weather: DataFrame) -> DataFrame:
    """Build the date dimension with one row per observed date. Gaps are not filled."""
    return (
        weather.select("date_key")
        .distinct()
        .select("date_key", *_date_part_columns(*_DATE_PARTS))
    )


def locations(weather: DataFrame) -> DataFrame:
    """Return the distinct `city_name` and `country_code` pairs. A null country counts as a separate location."""
    return weather.selectExpr("city AS city_name", "country_code").distinct()


def assign_location_ids(weather: DataFrame) -> DataFrame:
    """Return `locations` with a sequential `location_id`, ordered by city name and country."""
    return add_row_numbers(
        locations(weather), ["city_name", "country_code"], "location_id"
    )


def with_zones(numbered_locations: DataFrame, country_zones: DataFrame) -> DataFrame:
    """Add time and climate zones to locations. Countries missing from the lookup default to 'UTC' and 'Unknown'."""
    return numbered_locations.join(country_zones, "country_code", "left").select(
        F.col("location_id").cast("int"),
        "city_name",
        "country_code",
        F.coalesce("timezone", F.lit("UTC")).alias("timezone"),
        F.coalesce("climate_zone", F.lit("Unknown")).alias("climate_zone"),
    )


def dim_location(weather: DataFrame, country_zones: DataFrame) -> DataFrame:
    """Build the location dimension with time and climate zones, assigning IDs by city name and country."""
    return with_zones(assign_location_ids(weather), country_zones)


def dim_holiday(holidays: DataFrame) -> DataFrame:
    """Build the holiday dimension: one row per holiday variant, plus a default member for non-holidays.

    IDs are assigned by country and name, so variants (a different local name, scope or type) share an ID.
    """
    variants = holidays.select(
        "holiday_name", "local_name", "country_code", "is_global", "holiday_type"
    ).distinct()
    dimension = add_surrogate_keys(
        variants, "country_code", "holiday_name", "holiday_id"
    )
    return dimension.unionByName(
        create_small_dataframe(
            holidays.sparkSession, [_NO_HOLIDAY_ROW], dimension.schema.toDDL()
        )
    )


def tag_holidays(weather: DataFrame, holidays: DataFrame, *extra: str) -> DataFrame:
    """Tag observations with their holidays, keeping only the silver columns that the fact table needs.

    Calendar rows with the same country, date and name are collapsed and counted in `copies`.
    """
    calendar = holidays.groupBy(*COUNTRY_DAY_KEYS, "holiday_name").count()
    weight = F.coalesce("count", F.lit(1)).alias(WEIGHT_COLUMN)
    joined = weather.join(calendar, COUNTRY_DAY_KEYS, "left")
    return joined.select(
        "date_key", *LOCATION, *MEASURES, *_holiday_columns(), *extra, weight
    )


def _count_holiday_variants(holiday_dimension: DataFrame) -> DataFrame:
    """Count dimension rows per holiday name, country and ID.

    Only the default member can share its name with another ID. It is counted separately because grouping by
    the ID would force Spark to compute it even for queries that do not use it.
    """
    _, default_name, _, default_country, *_ = _NO_HOLIDAY_ROW
    has_default = F.col("holiday_name").eqNullSafe(default_name) & (
        F.col("country_code") == default_country
    )
    variant_counts = holiday_dimension.groupBy("holiday_name", "country_code").agg(
        F.max("holiday_id").alias("holiday_id"),
        (F.count("*") - has_default.cast("int")).alias("count"),
    )
    default_member = create_small_dataframe(
        variant_counts.sparkSession,
        [(default_name, default_country, NO_HOLIDAY_ID, 1)],
        variant_counts.schema.toDDL(),
    )
    return variant_counts.filter("count > 0").union(default_member)


def fact_rows(
    silver: DataFrame, holiday_dimension: DataFrame, *extra: str, counted: bool = False
) -> DataFrame:
    """Build weighted fact rows from silver rows or `tag_holidays` output, without `fact_id` and `location_id`.

    Holiday variants multiply `copies` instead of adding rows, so calendar duplicates do not increase aggregation
    cost. `extra` lists additional columns to keep. If `counted` is set, the holidays are counted eagerly to choose
    the join strategy: non-holidays share one name, so a shuffle would put most of a country's rows in one partition.
    """
    variant_counts = _count_holiday_variants(holiday_dimension)
    return (
        ensure_weight_column(silver.filter("country_code IS NOT NULL"))
        .join(
            lookup_side(variant_counts) if counted else variant_counts,
            ["holiday_name", "country_code"],
            "left",
        )
        .fillna({"holiday_id": NO_HOLIDAY_ID, "count": 1})
        .withColumn(WEIGHT_COLUMN, F.col(WEIGHT_COLUMN) * F.col("count"))
        .select(
            "date_key",
            "holiday_id",
            *_FACT_ATTRIBUTES,
            *_date_part_columns(*_FACT_DATE_PARTS),
            *extra,
            WEIGHT_COLUMN,
        )
    )


def with_location_ids(df: DataFrame, location_dimension: DataFrame) -> DataFrame:
    location_ids = location_dimension.selectExpr(
        "city_name AS city", "country_code", "int(location_id) AS location_id"
    )
    return df.join(lookup_side(location_ids), list(LOCATION))


def fact_daily_weather(
    silver: DataFrame,
    location_dimension: DataFrame,
    holiday_dimension: DataFrame,
    *extra: str,
) -> DataFrame:
    """Build the fact table with dimension keys: one row per silver row and holiday variant, excluding null countries.

    `fact_id` is gapless and ordered by date and location. The remaining attributes break ties, so keys are
    deterministic regardless of input partitioning. Each location's month stays in one partition so that the marts
    can partially aggregate it before shuffling. `silver` is read twice and should be materialized.
    """
    facts = fact_rows(silver, holiday_dimension, *extra, counted=True)
    output_cols = (*_FACT_KEYS, *_FACT_ATTRIBUTES, *extra)
    # Keep the columns that vary daily within a location adjacent, so the rest compress well in the shuffle.
    packed = facts.select(pack_measures().alias("_measures"), "*").drop(
        *MEASURES, *_FACT_DATE_PARTS
    )
    keyed_facts = with_location_ids(packed, location_dimension)
    block = F.expr(f"location_id div {_LOCATIONS_PER_BUCKET}")
    month = F.trunc("date_key", "month")
    sort_prefix = F.expr("shiftleft(bigint(unix_date(date_key)), 32) + location_id")
    numbered = add_bucketed_row_numbers(
        keyed_facts, _FACT_ORDER, block, "fact_id", period=month, rank=sort_prefix
    )
    unpacked = numbered.withColumns(unpack_measures("_measures", facts.schema))
    return unpacked.select(
        "fact_id", *output_cols, *_date_part_columns(*_FACT_DATE_PARTS)
    )
