"""Multi-section reports: the insight report, the city report and the saved questions."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.plans.build import FACT, read_star
from skyledger.reports import cities, insights, raw
from skyledger.reports.findings import key_findings
from skyledger.serving.exports import read_export
from skyledger.serving.panels import Panel
from skyledger.storage.plain import overwrite_folder
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse

# City report sections that contain computed metrics; the others contain text, dates and observations.
CITY_FIGURE_SECTIONS = (
    "app_kpis",
    "app_rain_compare",
    "app_holiday_stats",
    "app_monthly",
    "app_yearly_records",
    "app_holiday_records",
)


def write_report(spark: SparkSession, sections: Mapping, location: str) -> dict:
    """Write each section to `<location>/<key>` as plain Parquet and return sections backed by the written files."""

    def write_section(key: int | str) -> Panel:
        df = sections[key].rows
        overwrite_folder(df, location, str(key))
        return replace(
            sections[key],
            rows=spark.read.schema(df.schema).parquet(f"{location}/{key}"),
        )

    return dict(zip(sections, run_concurrently(spark, write_section, sections)))


def insight_report(warehouse: Warehouse) -> dict[int, Panel]:
    """Build the nine sections covering all cities from one star schema snapshot, in three fact table scans."""
    fact_df, holidays_df = read_star(warehouse, FACT, "dim_holiday")
    totals_df = materialize(insights.insight_totals(fact_df))
    per_holiday_df = insights.per_holiday(totals_df, holidays_df)
    return {
        1: Panel("The data at a glance", insights.overall(totals_df)),
        2: Panel(
            "Holidays and regular days", insights.by_day_type(totals_df), ["day_type"]
        ),
        3: Panel(
            "Each holiday",
            per_holiday_df,
            ["holiday_name"],
            ["-avg_max_temp", "holiday_name"],
        ),
        4: Panel("Within the same month", insights.seasonal(totals_df), ["month"]),
        5: Panel("Chance of rain", insights.rain(totals_df), ["day_type"]),
        6: Panel("Year by year", insights.yearly(totals_df), ["year"]),
        7: Panel(
            "Weekend and weekday holidays",
            insights.weekend_holidays(totals_df),
            ["holiday_timing"],
        ),
        8: Panel(
            "Wettest and driest holidays",
            insights.holiday_records(fact_df, holidays_df),
            ["list_name", "place"],
        ),
        9: Panel("Extreme days", insights.extremes(fact_df), ["day_type"]),
    }


def city_report(warehouse: Warehouse, city: str) -> dict[str, Panel]:
    """Build all sections that the app shows for one city. An unknown city produces empty sections.

    The city's fact rows are materialized once so that the sections do not rescan the fact table.
    """
    fact_df, locations_df = read_star(warehouse, FACT, "dim_location")
    daily_df = materialize(cities.daily(fact_df, city))
    return {
        "app_city_directory": Panel(
            "City",
            cities.city_directory(
                locations_df.filter(F.col("city_name") == city), daily_df
            ),
        ),
        "app_key_findings": Panel(
            "Key findings",
            key_findings(daily_df).select("finding", "sentence"),
            ["finding"],
        ),
        "app_kpi_cards": Panel("Headlines", cities.kpi_cards(daily_df)),
        "app_kpis": Panel("Holidays and regular days", cities.kpis(daily_df)),
        "app_rain_compare": Panel("Chance of rain", cities.rain_compare(daily_df)),
        "app_holiday_stats": Panel(
            "Holidays by warmth",
            cities.holiday_stats(daily_df),
            ["holiday_name"],
            ["place"],
        ),
        "app_monthly": Panel(
            "Month by month", cities.monthly(daily_df), ["month", "day_kind"]
        ),
        "app_yearly_records": Panel(
            "Year by year", cities.yearly_records(daily_df), ["year"]
        ),
        "app_holiday_records": Panel(
            "Holiday records", cities.holiday_records(daily_df), ["list_name", "place"]
        ),
        "app_city_daily": Panel("Every day", daily_df, ["date_key", "holiday_name"]),
    }


def saved_questions(spark: SparkSession, location: str) -> dict[int, Panel]:
    """Build the results of the BI tool's eight saved questions, using only the export at `location`."""

    def build_panel_by_city(title: str, df: DataFrame, *label_columns: str) -> Panel:
        return Panel(title, df, label_columns, ["city", *label_columns])

    read_table = partial(read_export, spark, location)
    joined_df = raw.join_with_calendar(read_table("weather"), read_table("holidays"))
    summary_df, ranking_df, yearly_df = map(
        read_table,
        ("summary_holiday_vs_regular", "per_holiday_weather", "yearly_trend"),
    )
    return {
        1: build_panel_by_city("Holidays and regular days", summary_df, "day_type"),
        2: build_panel_by_city(
            "Highs", summary_df.select("city", "day_type", "avg_max_temp"), "day_type"
        ),
        3: Panel(
            "Holidays by warmth",
            ranking_df,
            ["holiday_name"],
            ["city", "-avg_max_temp", "holiday_name"],
        ),
        4: Panel(
            "The ten wettest holidays", raw.wettest_holiday_rows(joined_df), ["place"]
        ),
        5: build_panel_by_city(
            "Temperatures by year",
            yearly_df.select("city", "year", "avg_max_temp", "avg_min_temp"),
            "year",
        ),
        6: build_panel_by_city(
            "Rainfall by year",
            yearly_df.select("city", "year", "total_precipitation"),
            "year",
        ),
        7: build_panel_by_city(
            "Highs by month",
            raw.monthly(joined_df).drop("avg_precip"),
            "month",
            "day_type",
        ),
        8: build_panel_by_city(
            "Chance of rain",
            raw.rain_probability(joined_df).drop("pct_heavy_rain"),
            "day_type",
        ),
    }
