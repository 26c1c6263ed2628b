"""Load the landed weather and holiday responses into the bronze and raw layers.

Each table is overwritten atomically and records the run that loaded it, so restarting a run only
completes its unfinished writes.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import LoadRun
from skyledger.functions.weather import LOCATION
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import union_all
from skyledger.sources import holiday_feed, weather_feed
from skyledger.sources.inputs import register_inputs, read_input
from skyledger.storage.scratch import materialize
from skyledger.storage.table import StoredTable
from skyledger.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOADED_LAYERS = ("bronze", "raw")

# Each feed's target table, mapped to its event time column.
FEED_TIME_COLUMNS = {"weather": "obs_time", "holidays": "holiday_date"}


@dataclass(frozen=True)
class Landing:
    """Inputs to a load: the response payloads of both feeds and the configured cities."""

    weather_payloads: DataFrame
    holiday_payloads: DataFrame
    cities: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Landing":
        names = ("weather_payloads", "holiday_payloads", "city_config")
        return cls(*(read_input(spark, data_dir, name) for name in names))


def register_existing_load(warehouse: Warehouse, data_dir: str) -> Warehouse:
    """Initialize the bronze and raw layers from the bronze tables in `data_dir`, without copying them."""
    for layer in LOADED_LAYERS:
        for feed in FEED_TIME_COLUMNS:
            register_inputs(warehouse.table(layer, feed), data_dir, f"bronze_{feed}")
    return warehouse


def _idempotency_token(run: LoadRun) -> str:
    return f"load {run.batch_id} of {run.first_day} to {run.last_day}"


def _report_load_problems(
    table: StoredTable, problems_df: DataFrame, label: str
) -> None:
    table.replace(problems_df)
    if count := table.read().count():
        logger.warning("%d %s gave no rows; see %s", count, label, table.catalog_name)


def load_weather(
    warehouse: Warehouse, payloads_df: DataFrame, cities_df: DataFrame, run: LoadRun
) -> bool:
    """Replace `bronze.weather` with the run's rows, and say whether it did: no rows keep the old table.

    The entries of the city list that gave no rows are listed in `audit.cities_without_rows`. A location may be listed
    twice, so the files note which entry each row came from.
    """
    table = warehouse.table("bronze", "weather")
    weather_df = weather_feed.bronze_weather_rows(
        payloads_df, cities_df, run, "city_id"
    )
    table.replace(
        weather_df, token=_idempotency_token(run), unless_empty=True, hidden=["city_id"]
    )
    replaced = table.holds(_idempotency_token(run))
    if replaced:
        loaded_ids_df = warehouse.spark.read.schema("city_id long").parquet(
            *table.paths()
        )
        cities_df = cities_df.join(loaded_ids_df.distinct(), "city_id", "left_anti")
    missing_df = cities_df.select(
        "city_id", *LOCATION, F.lit(run.batch_id).alias("batch_id")
    )
    _report_load_problems(
        warehouse.table("audit", "cities_without_rows"), missing_df, "configured cities"
    )
    return replaced


def load_holidays(
    warehouse: Warehouse, payloads_df: DataFrame, cities_df: DataFrame, run: LoadRun
) -> bool:
    """Replace `bronze.holidays` with the run's rows, and say whether it did: no rows keep the old table.

    The countries and years that gave no rows are listed with the reason in `audit.calendars_without_rows`.
    """
    table = warehouse.table("bronze", "holidays")
    calendars_df = materialize(
        holiday_feed.parse_calendar_responses(payloads_df, cities_df, run)
    )
    table.replace(
        holiday_feed.bronze_holiday_rows(calendars_df, run),
        token=_idempotency_token(run),
        unless_empty=True,
    )
    missing_df = (
        calendars_df.filter("outcome != 'loaded'")
        .drop("records")
        .withColumn("batch_id", F.lit(run.batch_id))
    )
    _report_load_problems(
        warehouse.table("audit", "calendars_without_rows"),
        missing_df,
        "yearly calendars",
    )
    return table.holds(_idempotency_token(run))


def load_feeds(warehouse: Warehouse, landing: Landing, run: LoadRun) -> None:
    """Load both feeds as one batch, into bronze for the models and into raw for reports on uncleaned data."""

    def load_feed(feed: str) -> None:
        if feed == "weather":
            replaced = load_weather(
                warehouse, landing.weather_payloads, landing.cities, run
            )
        else:
            replaced = load_holidays(
                warehouse, landing.holiday_payloads, landing.cities, run
            )
        if replaced:
            warehouse.table("raw", feed).replace(
                warehouse.table("bronze", feed).read(), token=_idempotency_token(run)
            )
        else:
            logger.warning(
                "The %s feed gave no rows; its tables stay as they were", feed
            )

    logger.info(
        "Run of %s: loading %s to %s",
        run.run_time.isoformat(),
        run.first_day,
        run.last_day,
    )
    run_concurrently(warehouse.spark, load_feed, FEED_TIME_COLUMNS)


def load_zones(warehouse: Warehouse, zones_df: DataFrame, run: LoadRun) -> None:
    """Write this run's snapshot of the zone lookup for use by the location dimension."""
    warehouse.table("lookup", "country_zones").replace(
        zones_df, token=_idempotency_token(run)
    )


def load_report(warehouse: Warehouse, run: LoadRun) -> DataFrame:
    """Report each bronze and raw table's row count, date range and latest batch, and whether the run replaced it."""
    empty_df = warehouse.spark.sql(
        "SELECT date(NULL) AS day, string(NULL) AS _batch_id WHERE false"
    )

    def summarize_table(layer: str, feed: str) -> DataFrame:
        table = warehouse.table(layer, feed)
        df = (
            table.read().withColumn("day", F.to_date(FEED_TIME_COLUMNS[feed]))
            if table.exists()
            else empty_df
        )
        return df.agg(
            F.lit(f"{layer}.{feed}").alias("table_name"),
            F.lit(table.holds(_idempotency_token(run))).alias("replaced"),
            F.count("*").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.max("_batch_id").alias("batch_id"),
        )

    return union_all(
        summarize_table(layer, feed)
        for layer in LOADED_LAYERS
        for feed in FEED_TIME_COLUMNS
    )
