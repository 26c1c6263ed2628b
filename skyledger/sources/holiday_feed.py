"""Parse raw holiday feed responses: one JSON array of holidays per country and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config import LoadRun
from skyledger.functions.calendar import parse_day, timestamp_literal
from skyledger.functions.json_text import evaluate_once, parse_document
from skyledger.functions.text import clean_country
from skyledger.sources.audit import audit_columns

SOURCE_SYSTEM = "holiday-calendar"

# Read the flags and `types` as variants: `types` can be an array or a string, and one malformed flag must
# not invalidate a country's entire calendar.
BODY_SCHEMA = """array<struct<
    date: string, localName: string, name: string, countryCode: string,
    fixed: variant, global: variant, types: variant>>"""

CALENDAR_KEYS = ("country_code", "calendar_year")


def _object_array_or_null(records: Column) -> Column:
    return F.when(F.forall(records, lambda record: record.isNotNull()), records)


def _boolean_or_null(column_name: str) -> Column:
    return F.when(
        F.schema_of_variant(column_name) == "BOOLEAN",
        F.col(column_name).cast("boolean"),
    )


def _concat_types() -> Column:
    types = F.col("types")
    return F.coalesce(
        F.array_join(types.try_cast("array<string>"), ","), types.try_cast("string")
    )


def parse_calendar_responses(
    payloads: DataFrame, cities: DataFrame, run: LoadRun
) -> DataFrame:
    """Parse responses into one row per configured country and year in the run's window.

    `responses` is the response count, and `records` holds the holidays from the first valid one. `outcome` is
    'missing' (no response), 'not_offered' (the feed has no such calendar), 'failed', 'empty' or 'loaded'.
    """
    expected_df = (
        cities.select(clean_country())
        .distinct()
        .withColumn("calendar_year", F.explode(F.lit([*run.years])))
    )
    body = F.when(F.col("http_status") == 200, F.col("body"))
    responses_df = (
        payloads.filter(F.col("calendar_year").between(run.years[0], run.years[-1]))
        .withColumn(
            "records",
            evaluate_once(parse_document(body, BODY_SCHEMA), _object_array_or_null),
        )
        .groupBy(*CALENDAR_KEYS)
        .agg(
            F.count("*").alias("responses"),
            F.bool_or(F.col("http_status") == 404).alias("is_not_offered"),
            F.min_by(
                "records", F.when(F.col("records").isNotNull(), F.col("payload_id"))
            ).alias("records"),
        )
    )
    outcome = (
        F.when(F.array_size("records") > 0, "loaded")
        .when(F.col("records").isNotNull(), "empty")
        .when(F.col("is_not_offered"), "not_offered")
        .when(F.col("responses").isNotNull(), "failed")
        .otherwise("missing")
    )
    return expected_df.join(responses_df, list(CALENDAR_KEYS), "left").select(
        *CALENDAR_KEYS,
        F.zeroifnull("responses").alias("responses"),
        outcome.alias("outcome"),
        "records",
    )


def bronze_holiday_rows(calendars: DataFrame, run: LoadRun) -> DataFrame:
    """Explode the output of `parse_calendar_responses` into one bronze row per record, leaving text unchanged."""
    return calendars.select(F.inline("records")).select(
        parse_day(F.col("date")).cast("timestamp_ntz").alias("holiday_date"),
        F.col("localName").alias("local_name"),
        F.col("name").alias("holiday_name"),
        F.col("countryCode").alias("country_code"),
        _boolean_or_null("fixed").alias("is_fixed"),
        _boolean_or_null("global").alias("is_global"),
        _concat_types().alias("holiday_types"),
        *audit_columns(SOURCE_SYSTEM, timestamp_literal(run.run_time)),
    )
