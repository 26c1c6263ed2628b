"""Saved SQL queries for dashboard panels, written against the published names, and a check that they still run.

City panels query all cities and include a `City` column. A dashboard filters on that column with a bound parameter,
while the check gets row counts for every city from a single execution of the panel.
"""

import logging
import time
from collections.abc import Mapping

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import create_small_dataframe, union_all
from skyledger.serving.publish import run_sql
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

PANEL_RUNS = ("audit", "panel_runs")

_YEAR_SQL = "lpad(string(year), 4, '0') AS `Year`"
_TEMPERATURE_COLUMNS_SQL = (
    "avg_max_temp AS `Mean High (°C)`, avg_min_temp AS `Mean Low (°C)`"
)
_SUMMARY_SQL = f"""
    SELECT city AS `City`, day_type AS `Day Type`, num_days AS `Days`, {_TEMPERATURE_COLUMNS_SQL},
           avg_precipitation AS `Mean Rain (mm)`
    FROM summary ORDER BY 1, 2"""
_RANKING_SQL = f"""
    SELECT city AS `City`, holiday_name AS `Holiday`, occurrences AS `Occurrences`, {_TEMPERATURE_COLUMNS_SQL},
           avg_precip AS `Mean Rain (mm)`, record_high AS `Record High (°C)`, record_low AS `Record Low (°C)`
    FROM per_holiday ORDER BY 1, 4 DESC, 2"""
_EVENT_COLUMNS_SQL = """city AS `City`, date_key AS `Date`, holiday_name AS `Holiday`, precipitation_mm AS `Rain (mm)`,
    max_temp_c AS `High (°C)`"""
_PRECIPITATION_ORDER = (
    "precipitation_mm DESC, date_key, city, holiday_name, max_temp_c NULLS LAST"
)


def _pivot_cell(metric: str, condition: str, title: str) -> str:
    return f"round(avg({metric}::DECIMAL(18, 2)) FILTER (WHERE {condition}), 1) AS `{title}`"


def _pivot_by_day_type(metric: str, title: str, condition: str = "true") -> str:
    day_types = {"Holiday": "Holiday", "Regular": "Regular Day"}
    cells = (
        _pivot_cell(
            metric, f"day_type = '{day_type}' AND {condition}", f"{label} {title}"
        )
        for label, day_type in day_types.items()
    )
    return ", ".join(cells)


def _pivot_by_city(metric: str, title: str) -> str:
    return ", ".join(
        _pivot_cell(metric, f"city = :city_{label.lower()}", f"City {label}: {title}")
        for label in "AB"
    )


# Overview panels can reference the two compared cities through the :city_a and :city_b parameters.
SAVED_PANELS = {
    ("city", 1): _SUMMARY_SQL,
    (
        "city",
        2,
    ): f"SELECT city AS `City`, day_type AS `Day Type`, {_TEMPERATURE_COLUMNS_SQL} FROM summary ORDER BY 1, 2",
    ("city", 3): """
        SELECT city AS `City`, day_type AS `Day Type`, pct_rainy AS `Rainy Days (%)`,
               pct_heavy_rain AS `Heavy Rain Days (%)`
        FROM rain_probability ORDER BY 1, 2""",
    ("city", 4): _RANKING_SQL,
    (
        "city",
        5,
    ): f"SELECT city AS `City`, {_YEAR_SQL}, {_TEMPERATURE_COLUMNS_SQL} FROM yearly_trend ORDER BY 1, 2",
    ("city", 6): f"""
        SELECT city AS `City`, {_YEAR_SQL}, total_precipitation AS `Total Rain (mm)`
        FROM yearly_trend ORDER BY 1, 2""",
    ("city", 7): f"""
        SELECT city AS `City`, month_name AS `Month`, {_pivot_by_day_type("avg_max_temp", "High (°C)")}
        FROM monthly_trend GROUP BY 1, 2 ORDER BY 1, 2""",
    ("city", 8): f"""
        SELECT {_EVENT_COLUMNS_SQL}
        FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY {_PRECIPITATION_ORDER}) AS place FROM wettest_holidays)
        WHERE place <= 10 ORDER BY 1, place""",
    ("overview", 1): _SUMMARY_SQL,
    ("overview", 2): f"""
        SELECT city AS `City`, {_pivot_by_day_type("avg_max_temp", "High (°C)")}
        FROM summary GROUP BY 1 ORDER BY 1""",
    ("overview", 3): f"""
        SELECT city AS `City`, {_pivot_by_day_type("pct_rainy", "Rainy Days (%)")}
        FROM rain_probability GROUP BY 1 ORDER BY 1""",
    ("overview", 4): _RANKING_SQL,
    ("overview", 5): f"""
        SELECT {_YEAR_SQL}, {_pivot_by_city("avg_max_temp", "Mean High (°C)")}
        FROM yearly_trend GROUP BY 1 ORDER BY 1""",
    ("overview", 6): f"""
        SELECT {_YEAR_SQL}, {_pivot_by_city("total_precipitation", "Total Rain (mm)")}
        FROM yearly_trend GROUP BY 1 ORDER BY 1""",
    ("overview", 7): f"""
        SELECT month_name AS `Month`,
               {_pivot_by_day_type("avg_max_temp", "High, City A (°C)", "city = :city_a")},
               {_pivot_by_day_type("avg_max_temp", "High, City B (°C)", "city = :city_b")}
        FROM monthly_trend GROUP BY 1 ORDER BY 1""",
    (
        "overview",
        8,
    ): f"SELECT {_EVENT_COLUMNS_SQL} FROM wettest_holidays ORDER BY {_PRECIPITATION_ORDER}",
}

_RUNS_SCHEMA = (
    "dashboard string, panel int, titles array<string>, seconds double, error string"
)
_COUNTS_SCHEMA = "dashboard string, panel int, city string, count long"


def _count_rows_per_city(panel_df: DataFrame, dashboard: str, panel: int) -> DataFrame:
    """Count a panel's rows per city. The unused hash stops Spark from pruning expressions and hiding their errors."""
    city = F.col("City") if dashboard == "city" else F.lit(None)
    keys = (
        F.lit(dashboard).alias("dashboard"),
        F.lit(panel).alias("panel"),
        city.cast("string").alias("city"),
    )
    hashed_df = panel_df.select(*keys, F.xxhash64("*").alias("hash"))
    return hashed_df.groupBy("dashboard", "panel", "city").agg(
        F.count("*").alias("count"), F.max("hash").alias("hash")
    )


def check_panels(
    warehouse: Warehouse,
    cities: DataFrame,
    compared_cities: tuple[str, str],
    panels: Mapping[tuple[str, int], str] = SAVED_PANELS,
) -> DataFrame:
    """Return the row count and `status` of each panel, for the overview and for every listed `city`.

    The status is 'PASS' if the query returns rows, 'WARN' if it returns none, and 'FAIL' with an `error` if it cannot run.
    A failure does not stop other panels. Each panel's column titles and duration are written to `audit.panel_runs`.
    """
    spark = warehouse.spark
    count_dfs = [create_small_dataframe(warehouse.spark, [], _COUNTS_SCHEMA)]

    def run_panel(key: tuple[str, int]) -> tuple:
        start = time.perf_counter()
        titles = None
        error_message = None
        try:
            panel_df = run_sql(
                warehouse, panels[key], dict(zip(("city_a", "city_b"), compared_cities))
            )
            titles = panel_df.columns
            count_dfs.append(materialize(_count_rows_per_city(panel_df, *key)))
        except (PySparkException, ValueError) as error:
            error_message = str(error).strip().partition("\n")[0]
            logger.error(
                "Panel %d of the %s dashboard failed: %s", key[1], key[0], error_message
            )
        return *key, titles, time.perf_counter() - start, error_message

    runs_df = create_small_dataframe(
        spark, run_concurrently(spark, run_panel, panels), _RUNS_SCHEMA
    )
    warehouse.table(*PANEL_RUNS).replace(runs_df)
    overview_df = create_small_dataframe(
        spark, [("overview", None)], "dashboard string, city string"
    )
    dashboards_df = overview_df.union(cities.select(F.lit("city"), "city").distinct())
    expected_df = dashboards_df.join(runs_df, "dashboard").select(
        "dashboard", "city", "panel", "seconds", "error"
    )
    grouped = union_all([expected_df, *count_dfs]).groupBy("dashboard", "city", "panel")
    outcomes_df = grouped.agg(
        *(F.max(name).alias(name) for name in ("count", "seconds", "error"))
    )
    row_count = F.when(F.isnull("error"), F.zeroifnull("count"))
    status = (
        F.when(row_count.isNull(), "FAIL").when(row_count > 0, "PASS").otherwise("WARN")
    )
    report_df = outcomes_df.filter("seconds IS NOT NULL")
    return report_df.select(
        "dashboard",
        "city",
        "panel",
        row_count.alias("row_count"),
        status.alias("status"),
        "error",
    )
