"""Parse raw weather feed responses: JSON objects whose `daily` field holds parallel arrays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config import LoadRun
from skyledger.functions.calendar import parse_day, timestamp_literal
from skyledger.functions.json_text import evaluate_once, parse_document
from skyledger.functions.weather import LOCATION, MEASURES
from skyledger.sources.audit import audit_columns

SOURCE_SYSTEM = "weather-archive"

BODY_SCHEMA = """struct<daily: struct<
    time: array<string>,
    temperature_2m_max: array<double>,
    temperature_2m_min: array<double>,
    precipitation_sum: array<double>>>"""

_ARRAY_FIELDS = ("time", *MEASURES)
_UNTYPED_SCHEMA = (
    f"struct<daily: struct<{', '.join(f'{name}: variant' for name in _ARRAY_FIELDS)}>>"
)


def _number_or_null(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def _coerce_to_schema(body: Column) -> Column:
    """Coerce an untyped body to the schema. Non-array fields and non-numeric measures become null."""

    def cast_to_array(name: str, element_type: str) -> Column:
        return body["daily"][name].try_cast(f"array<{element_type}>")

    measures = (
        F.transform(cast_to_array(name, "variant"), _number_or_null).alias(name)
        for name in MEASURES
    )
    daily = F.struct(cast_to_array("time", "string").alias("time"), *measures)
    return F.when(body.isNotNull(), F.struct(daily.alias("daily")))


def classify_responses(payloads: DataFrame) -> DataFrame:
    """Classify each response independently, adding its parsed `daily` arrays and an `outcome`.

    The outcome is 'failed' (an error status, or a body that is not a JSON object), 'ragged' (arrays of unequal
    length), 'empty' (no days) or 'loaded'. Bodies are parsed with the declared schema; only those that do
    not match fall back to slower variant parsing. A `daily` value that is not an object is treated as empty.
    """
    body = F.when(F.col("http_status") == 200, F.col("body"))
    parsed = F.coalesce(
        parse_document(body, BODY_SCHEMA),
        evaluate_once(parse_document(body, _UNTYPED_SCHEMA), _coerce_to_schema),
        F.when(
            parse_document(body, "struct<daily: string>").isNotNull(),
            F.struct(F.lit(None)).cast(BODY_SCHEMA),
        ),
    )
    lengths = [F.array_size(f"parsed.daily.{name}") for name in _ARRAY_FIELDS]
    outcome = (
        F.when(F.col("parsed").isNull(), "failed")
        .when(F.greatest(*lengths) != F.least(*lengths), "ragged")
        .when(lengths[0] > 0, "loaded")
        .otherwise("empty")
    )
    return payloads.withColumn("parsed", parsed).select(
        *payloads.columns, "parsed.daily", outcome.alias("outcome")
    )


def first_non_failed_response(*columns: Column | str) -> Column:
    """Aggregate a city's classified responses into a struct of `columns` from the earliest non-failed one."""
    return F.min_by(
        F.struct(*columns),
        F.when(F.col("outcome") != "failed", F.struct("attempt", "payload_id")),
    )


def explode_days(responses: DataFrame) -> DataFrame:
    """Explode the `daily` arrays into one row per index, with `obs_time`, the measures and all other columns."""
    passthrough_columns = [name for name in responses.columns if name != "daily"]
    arrays = (
        F.coalesce(F.col(f"daily.{name}"), F.array()).alias(name)
        for name in _ARRAY_FIELDS
    )
    exploded_df = responses.select(
        F.inline(F.arrays_zip(*arrays)), *passthrough_columns
    )
    return exploded_df.select(
        parse_day(F.col("time")).cast("timestamp_ntz").alias("obs_time"),
        *MEASURES,
        *passthrough_columns,
    )


def bronze_weather_rows(
    payloads: DataFrame, cities: DataFrame, run: LoadRun, *extra_columns: str
) -> DataFrame:
    """Build a run's daily bronze rows from the first non-failed response for each configured city.

    If that response is ragged or empty, the city has no rows; there is no fallback to later attempts. Dates outside
    the run's window are dropped; null dates and duplicates are handled in staging. `extra_columns` lists
    additional columns to keep from `cities`.

    Each city has only a few responses, and the parsed arrays are much larger than the raw JSON. Repartitioning by
    city before parsing avoids shuffling the arrays or sorting them in file scan tasks.
    """
    loaded_df = (
        classify_responses(
            payloads.filter(F.col("http_status") == 200).repartition("city_id")
        )
        .groupBy("city_id")
        .agg(first_non_failed_response("outcome", "daily").alias("response"))
        .filter(F.col("response.outcome") == "loaded")
        .select("city_id", "response.daily")
    )
    obs_date = F.to_date("obs_time")
    return (
        explode_days(
            loaded_df.join(cities, "city_id").select("daily", *LOCATION, *extra_columns)
        )
        .filter(F.coalesce(obs_date.between(run.first_day, run.last_day), F.lit(True)))
        .select("*", *audit_columns(SOURCE_SYSTEM, timestamp_literal(run.run_time)))
    )
