"""Streaming ingestion of weather responses into bronze, and enrichment of deliveries into silver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import timestamp_literal
from skyledger.functions.weather import LOCATION, is_rainy
from skyledger.models.staging import clean_weather
from skyledger.models.star import silver_weather_holidays
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.merge import anti_join
from skyledger.sources.audit import audit_columns
from skyledger.sources.weather_feed import (
    SOURCE_SYSTEM,
    explode_days,
    classify_responses,
)
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob

LANDED_DAYS = ("bronze", "landed_weather")
REJECTED_RESPONSES = ("audit", "rejected_responses")
LIVE_SILVER = ("live", "silver_weather_holidays")

_RESPONSE_KEY = ("payload_id", "city_id")


def payload_ingest(
    warehouse: Warehouse, payloads: DataFrame, cities: DataFrame
) -> StreamJob:
    """Append daily rows from valid responses to `bronze.landed_weather`, and other responses to a reject table.

    Each response is validated independently, so the job is stateless. Daily rows keep their response ID and
    derive their audit columns from its fetch time. Both writes read the source files directly, because caching
    the response bodies and parsed arrays would take about twenty times the space.
    """
    city_lookup = cities.select(
        "city_id", *LOCATION, F.lit(True).alias("is_configured")
    )
    outcome = F.when(F.col("is_configured"), F.col("outcome")).otherwise("unknown_city")
    responses = classify_responses(
        payloads.join(city_lookup, "city_id", "left")
    ).withColumn("outcome", outcome)
    is_loaded = F.col("outcome") == "loaded"

    def write_batch(batch: DataFrame, token: str) -> None:
        valid_responses = batch.filter(is_loaded).select(
            "daily",
            *LOCATION,
            *audit_columns(SOURCE_SYSTEM, F.col("fetched_at")),
            *_RESPONSE_KEY
        )
        rejected_responses = batch.filter(~is_loaded).select(
            *payloads.columns, "outcome"
        )
        outputs = {
            LANDED_DAYS: explode_days(valid_responses),
            REJECTED_RESPONSES: rejected_responses,
        }
        run_concurrently(
            warehouse.spark,
            lambda name: warehouse.table(*name).append(outputs[name], token=token),
            outputs,
        )
        for name in outputs:
            warehouse.table(*name).compact()

    return StreamJob(
        responses, write_batch, warehouse.checkpoint("payload_ingest"), cached=False
    )


def build_ingest_report(warehouse: Warehouse) -> DataFrame:
    """Report each response's outcome, stored and rainy row counts, and date range."""
    daily_rows = (
        warehouse.table(*LANDED_DAYS).read().withColumn("outcome", F.lit("loaded"))
    )
    rejected_responses = (
        warehouse.table(*REJECTED_RESPONSES).read().select(*_RESPONSE_KEY, "outcome")
    )
    return (
        daily_rows.unionByName(rejected_responses, allowMissingColumns=True)
        .groupBy(*_RESPONSE_KEY, "outcome")
        .agg(
            F.count_if(F.col("outcome") == "loaded").alias("stored_rows"),
            F.count_if(is_rainy()).alias("rainy_rows"),
            F.to_date(F.min("obs_time")).alias("first_date"),
            F.to_date(F.max("obs_time")).alias("last_date"),
        )
    )


def silver_enrich(
    warehouse: Warehouse, deliveries: DataFrame, holidays: DataFrame
) -> StreamJob:
    """Clean and deduplicate deliveries, join holidays, and append to `live.silver_weather_holidays`.

    Rows are deduplicated against the target table, which avoids unbounded streaming state. Duplicates share
    an ingestion timestamp, so each micro-batch is compared only with stored rows in its own time range, and
    Parquet statistics prune the rest.
    """
    silver = warehouse.table(*LIVE_SILVER)

    def write_batch(batch: DataFrame, token: str) -> None:
        new_rows = batch.distinct()
        if silver.exists() and not batch.isEmpty():
            bounds = map(
                timestamp_literal,
                batch.agg(F.min("_ingested_at"), F.max("_ingested_at")).first(),
            )
            new_rows = anti_join(
                new_rows,
                silver.read().filter(F.col("_ingested_at").between(*bounds)),
                batch.columns,
            )
        silver.append(
            silver_weather_holidays(new_rows, holidays, "_source_system"), token=token
        )
        silver.compact("_ingested_at")

    return StreamJob(
        clean_weather(deliveries), write_batch, warehouse.checkpoint("silver_enrich")
    )
