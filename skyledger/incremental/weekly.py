"""A star schema and marts updated incrementally from weekly batches, with stable surrogate keys.

The tables are stored in the `weekly` layer. Unlike the gold layer, they are deduplicated by `PRECEDENCE_COLUMNS`
to one reading per location and day, so a correction replaces exactly one reading.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.weather import LOCATION, LOCATION_DAY_KEY
from skyledger.incremental.locations import merge_locations
from skyledger.incremental.readings import PRECEDENCE_COLUMNS, current_readings
from skyledger.models import marts, star
from skyledger.models.staging import clean_weather
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.fanout import explode_copies
from skyledger.operators.merge import (
    semi_join,
    anti_join,
    filter_higher_precedence,
    get_distinct_years,
)
from skyledger.operators.ranking import add_row_numbers
from skyledger.operators.sizing import with_join_hint
from skyledger.storage.corrected import MergeOnReadTable
from skyledger.storage.scratch import materialize
from skyledger.storage.table import StoredTable
from skyledger.storage.warehouse import Warehouse

LAYER = "weekly"

# Lineage columns kept in the fact table to determine whether an update supersedes a stored reading.
LINEAGE_COLUMNS = ("_batch_id", "_ingested_at")

_LOCATION_MONTH_KEY = (*LOCATION, "year", "month")
_ARRIVAL_ORDER = (
    "arrived_at",
    "date_key",
    *LOCATION,
    "holiday_name",
    "is_holiday",
    "holiday_id",
)
_ROLLUP_MARTS = {
    "mart_weather_summary": marts.weather_summary,
    "mart_yearly_climate_trends": marts.yearly_climate_trends,
    "mart_monthly_seasonality": marts.monthly_seasonality,
    "mart_rain_probability": marts.rain_probability,
}


@dataclass(frozen=True)
class WeeklyStarSchema:
    """Maintains the weekly star schema. Every step is idempotent, so an interrupted job is safe to retry."""

    warehouse: Warehouse

    @property
    def fact(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.warehouse, LAYER, "fact_daily_weather", ("fact_id",), "year"
        )

    @property
    def totals(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.warehouse, LAYER, "monthly_totals", _LOCATION_MONTH_KEY, "year"
        )

    @property
    def events(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            self.warehouse,
            LAYER,
            "mart_extreme_weather_events",
            LOCATION_DAY_KEY,
            "year(date_key)",
        )

    def table(self, name: str) -> StoredTable:
        return self.warehouse.table(LAYER, name)

    def start(
        self, bronze_weather: DataFrame, holidays: DataFrame, country_zones: DataFrame
    ) -> None:
        """Create any missing tables from bronze weather and staged holidays."""
        cleaned_weather = clean_weather(bronze_weather)
        dimension_builders = {
            "calendar": lambda: holidays,
            "dim_date": lambda: star.dim_date(cleaned_weather),
            "dim_location": lambda: star.dim_location(cleaned_weather, country_zones),
            "dim_holiday": lambda: star.dim_holiday(holidays),
        }
        missing_tables = [
            name for name in dimension_builders if not self.table(name).exists()
        ]
        run_concurrently(
            self.warehouse.spark,
            lambda name: self.table(name).replace(dimension_builders[name]()),
            missing_tables,
        )
        if not self.fact.exists():
            readings = materialize(current_readings(bronze_weather))
            tagged = star.tag_holidays(
                readings, self.table("calendar").read(), *LINEAGE_COLUMNS
            )
            dimensions = (
                self.table("dim_location").read(),
                self.table("dim_holiday").read(),
            )
            self.fact.put(
                star.fact_daily_weather(
                    tagged, *dimensions, *LINEAGE_COLUMNS
                ).withColumn("is_new", F.lit(False))
            )
        if not all(
            self.table(name).exists() for name in (*_ROLLUP_MARTS, "mart_per_holiday")
        ):
            self._store_marts(self.fact.read(), self.fact.read())

    def take_in(self, updates: DataFrame, country_zones: DataFrame) -> None:
        """Insert new dates, locations and fact rows, apply corrections, and refresh the marts.

        The fact table is read once, for the location-months that have updates. Only changed rows are written.
        Join inputs that grow with the updates are counted first, so a large broadcast cannot exhaust driver memory.
        """
        cleaned_weather = clean_weather(updates)
        merge_locations(self.table("dim_location"), updates, country_zones)
        self.table("dim_date").append(
            anti_join(
                star.dim_date(cleaned_weather),
                self.table("dim_date").read(),
                ["date_key"],
            )
        )
        incoming = materialize(
            cleaned_weather.filter("country_code IS NOT NULL")
            .groupBy(*LOCATION_DAY_KEY)
            .agg(
                F.max(F.struct(*PRECEDENCE_COLUMNS)).alias("winner"),
                F.min("_ingested_at").alias("arrived_at"),
            )
            .select(*LOCATION_DAY_KEY, "winner.*", "arrived_at")
        )
        fact = self.fact.read()
        affected_month_rows = materialize(_filter_to_affected_months(fact, incoming))
        matched_rows = materialize(
            semi_join(affected_month_rows, with_join_hint(incoming), LOCATION_DAY_KEY)
        )
        max_id = fact.agg(F.max("fact_id")).first()[0] or 0
        new_rows = self._numbered(
            anti_join(incoming, with_join_hint(matched_rows), LOCATION_DAY_KEY), max_id
        )
        corrected_rows = materialize(
            _get_corrected_rows(with_join_hint(matched_rows), incoming)
        )
        upserts = corrected_rows.unionByName(new_rows).select(fact.columns)
        hinted_corrections = with_join_hint(corrected_rows)
        self.fact.put(upserts)
        self._store_marts(
            *(
                anti_join(df, hinted_corrections, ["fact_id"]).unionByName(upserts)
                for df in (affected_month_rows, matched_rows)
            )
        )

    def _numbered(self, new_readings: DataFrame, max_id: int) -> DataFrame:
        """Build fact rows for new readings, assigning IDs after `max_id` in order of first ingestion."""
        extra_columns = (*LINEAGE_COLUMNS, "arrived_at")
        tagged = star.tag_holidays(
            new_readings, self.table("calendar").read(), *extra_columns
        )
        fact_rows = star.fact_rows(
            tagged, self.table("dim_holiday").read(), *extra_columns
        )
        exploded_rows = explode_copies(
            star.with_location_ids(fact_rows, self.table("dim_location").read())
        )
        rows_with_ids = add_row_numbers(
            exploded_rows, _ARRIVAL_ORDER, "fact_id", after=max_id
        )
        return rows_with_ids.drop("arrived_at").withColumn("is_new", F.lit(True))

    def _store_marts(self, month_facts: DataFrame, day_facts: DataFrame) -> None:
        """Upsert the monthly totals and daily events, then rebuild the small marts from them.

        The inputs must contain every fact row for the location-months and location-days they cover, respectively.
        """
        spark = self.warehouse.spark
        upserts_by_table = {
            self.totals: marts.monthly_totals(month_facts),
            self.events: marts.extreme_weather_events(day_facts),
        }
        run_concurrently(
            spark, lambda table: table.put(upserts_by_table[table]), upserts_by_table
        )
        monthly_totals = self.totals.read()
        holidays = (
            self.events.read()
            .withColumnsRenamed(marts.EVENT_MEASURES)
            .withColumn("is_holiday", F.lit(True))
        )
        mart_dfs = {
            name: build_mart(monthly_totals)
            for name, build_mart in _ROLLUP_MARTS.items()
        }
        mart_dfs["mart_per_holiday"] = marts.per_holiday(holidays)
        run_concurrently(
            spark, lambda name: self.table(name).replace(mart_dfs[name]), mart_dfs
        )


def _filter_to_affected_months(fact: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the fact rows for location-months that have incoming readings.

    Collecting months into one row per location keeps the lookup dimension-sized and avoids shuffling the fact table.
    """
    month = F.trunc("date_key", "month")
    months_by_location = materialize(
        incoming.groupBy(*LOCATION).agg(F.collect_set(month).alias("_months"))
    )
    affected_year_rows = fact.filter(
        F.col("year").isin(get_distinct_years(incoming, F.year("date_key")))
    )
    location_conditions = [
        F.col(f"fact.{key}") == F.col(f"delivered.{key}") for key in LOCATION
    ]
    join_conditions = [*location_conditions, F.array_contains("_months", month)]
    return affected_year_rows.alias("fact").join(
        with_join_hint(months_by_location).alias("delivered"),
        join_conditions,
        "left_semi",
    )


def _get_corrected_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the fact rows superseded by incoming readings, with their original keys and the new values."""
    corrections = filter_higher_precedence(
        incoming, existing, LOCATION_DAY_KEY, PRECEDENCE_COLUMNS
    ).drop("arrived_at")
    return existing.drop(*PRECEDENCE_COLUMNS).join(corrections, list(LOCATION_DAY_KEY))
