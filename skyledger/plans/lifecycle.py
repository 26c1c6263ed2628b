"""Warehouse maintenance: inventory, cold archiving and rolling retention."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.config import LoadRun
from skyledger.functions.calendar import timestamp_literal
from skyledger.functions.weather import MEASURES
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import (
    create_small_dataframe,
    count_table_rows,
    union_all,
)
from skyledger.operators.merge import get_distinct_years
from skyledger.plans.load import FEED_TIME_COLUMNS
from skyledger.sources.inputs import SCHEMAS
from skyledger.storage import files
from skyledger.storage.plain import append_to_folder
from skyledger.storage.scratch import materialize
from skyledger.storage.table import YEAR_COLUMN
from skyledger.storage.warehouse import Warehouse

MAIN_LAYERS = ("bronze", "raw", "silver", "gold")


def inventory(warehouse: Warehouse, layers: Sequence[str] = MAIN_LAYERS) -> DataFrame:
    """List each catalog table and view in the given layers with its row count and its layer's object count."""
    layer_objects = {layer: warehouse.objects(layer) for layer in layers}
    entries = [
        (f"{layer}.{name}", layer, name, len(names))
        for layer, names in layer_objects.items()
        for name in names
    ]
    counts_df = count_table_rows(
        warehouse.spark,
        {key: warehouse.read(layer, name) for key, layer, name, _ in entries},
    )
    objects_df = create_small_dataframe(
        warehouse.spark,
        entries,
        "name string, layer string, object_name string, layer_objects int",
    )
    return objects_df.join(counts_df, "name").select(
        "layer", "object_name", "row_count", "layer_objects"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archive with its year partition column. Return an empty DataFrame if nothing has been archived."""
    schema = f"{SCHEMAS['bronze_weather']}, {YEAR_COLUMN} int"
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return create_small_dataframe(spark, [], schema)


def archive_weather(weather_df: DataFrame, path: str, cutoff_year: int) -> None:
    """Copy bronze rows from before `cutoff_year` unchanged to a plain Parquet directory partitioned by year.

    Only rows missing from the archive are appended, preserving duplicate counts. Reruns are therefore
    idempotent, and running after the source has been purged loses no data.
    """
    old_df = weather_df.filter(
        F.col("obs_time") < timestamp_literal(datetime(cutoff_year, 1, 1))
    )
    old_df = old_df.withColumn(YEAR_COLUMN, F.year("obs_time"))
    year = F.col(YEAR_COLUMN)
    if files.list_names(weather_df.sparkSession, path):
        old_df = old_df.exceptAll(
            read_archive(weather_df.sparkSession, path).filter(
                year.isin(get_distinct_years(old_df, year))
            )
        )
    append_to_folder(old_df, path, YEAR_COLUMN)


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """Summarize the archive by year: row count, city count, time range and number of rows with a null measure."""
    city_stats_df = (
        read_archive(spark, path)
        .groupBy(F.year("obs_time").alias("year"), "city")
        .agg(
            F.count("*").alias("rows"),
            F.min("obs_time").alias("first_time"),
            F.max("obs_time").alias("last_time"),
            F.count_if(
                F.expr(" OR ".join(f"{measure} IS NULL" for measure in MEASURES))
            ).alias("incomplete"),
        )
    )
    return city_stats_df.groupBy("year").agg(
        F.sum("rows").alias("row_count"),
        F.count("city").alias("city_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("incomplete").alias("rows_with_nulls"),
    )


def _retention_outcome(day: Column, start_date: date, end_date: date) -> Column:
    return (
        F.when(day.isNull(), "undated")
        .when(day.between(start_date, end_date), "kept")
        .otherwise("purged")
    )


def enforce_retention(
    warehouse: Warehouse, run: LoadRun, layer: str = "bronze"
) -> DataFrame:
    """Purge rows outside the run's retention window and return row counts by table, year and outcome.

    Weather is retained for the window's dates and holidays for its full calendar years. Rows with a null date
    are kept. Retained rows are partitioned by year, so the next rollover rewrites only the affected partitions.
    """
    retention_windows = {
        "weather": (run.first_day, run.last_day),
        "holidays": (date(run.years[0], 1, 1), date(run.years[-1], 12, 31)),
    }

    def purge_feed(feed: str) -> DataFrame:
        table = warehouse.table(layer, feed)
        day = F.to_date(FEED_TIME_COLUMNS[feed])
        outcome = _retention_outcome(day, *retention_windows[feed])
        summary_df = materialize(
            table.read()
            .groupBy(F.year(day).alias("year"), outcome.alias("outcome"))
            .agg(
                F.count("*").alias("row_count"),
                F.min(day).alias("first_date"),
                F.max(day).alias("last_date"),
            )
        )
        if years := get_distinct_years(
            summary_df.filter("outcome = 'purged'"), F.col("year")
        ):
            table.replace_years(
                table.read(years).filter(outcome != "purged"), years, year=F.year(day)
            )
        return summary_df.select(F.lit(feed).alias("table_name"), "*")

    return union_all(run_concurrently(warehouse.spark, purge_feed, retention_windows))
