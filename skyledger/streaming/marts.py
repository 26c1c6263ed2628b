"""Streaming marts in the `live` layer. Results are independent of the order and batching of weather deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.calendar import week_start
from skyledger.functions.exact import percent, round_half_up
from skyledger.functions.weather import (
    HEAVY_BAND_MM,
    MAX_TEMP,
    LOCATION,
    LOCATION_DAY_KEY,
    MIN_TEMP,
    PRECIPITATION,
    day_type,
    is_heavy_rain,
    is_rainy,
    rain_category,
)
from skyledger.incremental.readings import (
    PRECEDENCE_COLUMNS,
    READING_COLUMNS,
    deduplicate_readings,
)
from skyledger.models.staging import clean_weather, get_distinct_holidays
from skyledger.models.star import COUNTRY_DAY_KEYS
from skyledger.operators.merge import (
    deduplicate_by_precedence,
    semi_join,
    anti_join,
    get_distinct_years,
)
from skyledger.storage.table import StoredTable
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.runner import StreamJob

LAYER = "live"

_COUNTRY_WEEK_KEY = ("country_code", "week_start")
_RAIN_COUNT_COLUMNS = ("total_days", "rainy_days", "heavy_rain_days")


def _clean_readings_with_country(deliveries: DataFrame) -> DataFrame:
    return (
        clean_weather(deliveries)
        .filter("country_code IS NOT NULL")
        .select(*READING_COLUMNS)
    )


def filter_log_by_batch_days(
    batch: DataFrame, log_table: StoredTable, date_column: str
) -> DataFrame:
    """Return the log rows whose `date_column` value appears in the batch.

    Logs are partitioned by year and compacted in date order, so partition pruning and Parquet statistics skip the rest.
    """
    year_by_epoch_day = dict(
        batch.select(F.unix_date(date_column), F.year(date_column)).distinct().collect()
    )
    dates_sql = (
        ", ".join(
            f"date_from_unix_date({epoch_day})" for epoch_day in year_by_epoch_day
        )
        or "NULL"
    )
    return log_table.read(set(year_by_epoch_day.values())).filter(
        f"{date_column} IN ({dates_sql})"
    )


def latest_readings(warehouse: Warehouse, deliveries: DataFrame) -> StreamJob:
    """Maintain the highest-precedence reading for each location's latest date in `live.latest_readings`."""
    mart = warehouse.table(LAYER, "latest_readings")

    def write_batch(batch: DataFrame, token: str) -> None:
        candidates = mart.read_or_empty(batch).unionByName(batch)
        mart.replace(
            deduplicate_by_precedence(
                candidates, LOCATION, ("date_key", *PRECEDENCE_COLUMNS)
            ),
            token=token,
        )

    return StreamJob(
        _clean_readings_with_country(deliveries),
        write_batch,
        warehouse.checkpoint("latest_readings"),
    )


def holiday_rain_alerts(
    warehouse: Warehouse, deliveries: DataFrame, holidays: DataFrame
) -> StreamJob:
    """Maintain one alert per location and holiday with heavy rain in `live.holiday_rain_alerts`.

    A later delivery can increase an alert's peak but never retracts the alert, so replays are idempotent.
    """
    mart = warehouse.table(LAYER, "holiday_rain_alerts")
    keys = (*LOCATION_DAY_KEY, "holiday_name")
    heavy_rain_readings = (
        _clean_readings_with_country(deliveries)
        .filter(F.col(PRECIPITATION) >= HEAVY_BAND_MM)
        .join(get_distinct_holidays(holidays), COUNTRY_DAY_KEYS)
        .select(
            *keys,
            F.col("_ingested_at").alias("first_reported_at"),
            F.col(PRECIPITATION).alias("peak_mm"),
        )
    )

    def write_batch(batch: DataFrame, _: str) -> None:
        year = F.year("date_key")
        affected_years = get_distinct_years(batch, year)
        if mart.exists() and not affected_years:
            return
        candidates = (
            mart.read_or_empty(batch, affected_years)
            .select(*batch.columns)
            .unionByName(batch)
        )
        alerts = candidates.groupBy(*keys).agg(
            F.min("first_reported_at").alias("first_reported_at"),
            F.max("peak_mm").alias("peak_mm"),
        )
        mart.replace_years(
            alerts.select("*", rain_category(F.col("peak_mm"))),
            affected_years,
            year=year,
        )

    return StreamJob(
        heavy_rain_readings, write_batch, warehouse.checkpoint("holiday_rain_alerts")
    )


def _merge_location_weeks(df: DataFrame) -> DataFrame:
    """Merge `weekdays` bitmaps and extremes per location and `week_start`. Duplicates do not affect the result."""
    return df.groupBy(*LOCATION, "week_start").agg(
        F.bit_or("weekdays").alias("weekdays"),
        F.max(MAX_TEMP).alias(MAX_TEMP),
        F.min(MIN_TEMP).alias(MIN_TEMP),
        F.max(PRECIPITATION).alias(PRECIPITATION),
    )


def weekly_extremes(warehouse: Warehouse, deliveries: DataFrame) -> StreamJob:
    """Maintain coverage and extreme readings per country and week in `live.weekly_extremes`.

    To avoid double-counting redelivered days, each location's weeks are logged in `live.delivered_weeks` with
    one bit per weekday. Weeks affected by a micro-batch are recomputed from that log.
    """
    mart = warehouse.table(LAYER, "weekly_extremes")
    log_table = warehouse.table(LAYER, "delivered_weeks")
    readings = _clean_readings_with_country(deliveries).withColumns(
        {
            "week_start": week_start("date_key"),
            "weekdays": F.expr("shiftleft(1, weekday(date_key))"),
        }
    )

    def write_batch(batch: DataFrame, token: str) -> None:
        log_table.append(
            _merge_location_weeks(batch), year=F.year("week_start"), token=token
        )
        log_table.compact("week_start")
        logged_weeks = semi_join(
            filter_log_by_batch_days(batch, log_table, "week_start"),
            batch,
            _COUNTRY_WEEK_KEY,
        )
        updates = (
            _merge_location_weeks(logged_weeks)
            .groupBy(*_COUNTRY_WEEK_KEY)
            .agg(
                F.sum(F.bit_count("weekdays")).alias("city_days"),
                F.max(MAX_TEMP).alias("highest_temp"),
                F.min(MIN_TEMP).alias("lowest_temp"),
                F.max(PRECIPITATION).alias("peak_precipitation"),
            )
        )
        mart.replace(
            anti_join(
                mart.read_or_empty(updates), batch, _COUNTRY_WEEK_KEY
            ).unionByName(updates),
            token=token,
        )

    return StreamJob(readings, write_batch, warehouse.checkpoint("weekly_extremes"))


def _compute_rain_count_deltas(
    logged_readings: DataFrame, new_readings: DataFrame
) -> DataFrame:
    """Return count deltas per location and day: -1 for the old highest-precedence reading, +1 for the new one."""
    reading = F.struct(*PRECEDENCE_COLUMNS, "day_type")
    candidates = logged_readings.withColumn("counted", reading).unionByName(
        new_readings, allowMissingColumns=True
    )
    changes = candidates.groupBy(*LOCATION_DAY_KEY).agg(
        F.max("counted").alias("before"), F.max(reading).alias("after")
    )
    signed_readings = changes.selectExpr(
        "country_code", "stack(2, -1, before, 1, after) AS (sign, reading)"
    )
    readings = signed_readings.filter("reading IS NOT NULL").select(
        "country_code", "sign", "reading.*"
    )
    sign = F.col("sign")
    return readings.select(
        "country_code",
        "day_type",
        sign.alias("total_days"),
        F.when(is_rainy(), sign).otherwise(0).alias("rainy_days"),
        F.when(is_heavy_rain(), sign).otherwise(0).alias("heavy_rain_days"),
    )


def rain_probability(
    warehouse: Warehouse, deliveries: DataFrame, holidays: DataFrame
) -> StreamJob:
    """Maintain each country's rain probability on holidays and regular days in `live.rain_probability`.

    Streaming aggregations do not support retractions, so readings are logged in `live.counted_readings`.
    For the days in a micro-batch, previously counted readings are retracted from the mart and the new
    highest-precedence readings are added. The log is written after the mart, so a replay sees its pre-batch state.
    """
    mart = warehouse.table(LAYER, "rain_probability")
    log_table = warehouse.table(LAYER, "counted_readings")
    holiday_days = (
        get_distinct_holidays(holidays)
        .select(*COUNTRY_DAY_KEYS, F.lit(True).alias("is_holiday"))
        .distinct()
    )
    readings = _clean_readings_with_country(deliveries).join(
        holiday_days, COUNTRY_DAY_KEYS, "left"
    )

    def write_batch(batch: DataFrame, token: str) -> None:
        logged_readings = (
            filter_log_by_batch_days(batch, log_table, "date_key")
            if log_table.exists()
            else batch.limit(0)
        )
        deltas = _compute_rain_count_deltas(
            semi_join(logged_readings, batch, LOCATION_DAY_KEY), batch
        )
        counts = mart.read_or_empty(deltas).select(*deltas.columns).unionByName(deltas)
        totals = counts.groupBy("country_code", "day_type").agg(
            *(F.sum(name).alias(name) for name in _RAIN_COUNT_COLUMNS)
        )
        pct_rainy = round_half_up(percent(F.col("rainy_days"), F.col("total_days")), 1)
        mart.replace(
            totals.filter("total_days > 0").withColumn("pct_rainy", pct_rainy),
            token=token,
        )
        log_table.append(
            deduplicate_readings(batch, "day_type"),
            year=F.year("date_key"),
            token=token,
        )
        log_table.compact("date_key")

    tagged_readings = readings.select(*READING_COLUMNS, day_type(F.col("is_holiday")))
    return StreamJob(
        tagged_readings, write_batch, warehouse.checkpoint("rain_probability")
    )
