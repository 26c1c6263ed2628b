"""The city dashboard and the overview dashboard, with eight panels each.

A refresh computes the panels for all cities at once from the marts and stores them in one table, sorted by
city, so that opening a dashboard is a single job that reads a few rows.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import union_all
from skyledger.reports import pivots
from skyledger.serving import publish
from skyledger.serving.panels import Panel
from skyledger.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

LAYER = "dashboards"
CITY_PANELS = (LAYER, "city_panels")
EMPTY_CITY_PANELS = ("audit", "empty_city_panels")

_TEMPERATURE_COLUMNS = ("avg_max_temp", "avg_min_temp")
_RAIN_PCT_COLUMNS = ("pct_rainy", "pct_heavy_rain")
_SUMMARY_COLUMNS = ("day_type", "num_days", *_TEMPERATURE_COLUMNS, "avg_precipitation")
_RANKING_COLUMNS = (
    "holiday_name",
    "occurrences",
    *_TEMPERATURE_COLUMNS,
    "avg_precip",
    "record_high",
    "record_low",
)
_MONTHLY_COLUMNS = ("month_name", "holiday_max", "regular_max")
_WETTEST_COLUMNS = (
    "place",
    "date_key",
    "holiday_name",
    "precipitation_mm",
    "max_temp_c",
)
_TEMPERATURE_ORDER = ("-avg_max_temp", "holiday_name")


class _CityPanel(NamedTuple):
    """A panel definition: `columns` selected from `mart` after the `make` transform. The first is the row label."""

    title: str
    mart: str
    columns: Sequence[str]
    order: Sequence[str] = ()
    make: Callable[[DataFrame], DataFrame] = lambda df: df


_CITY_PANELS = {
    1: _CityPanel(
        "Holidays and regular days", "mart_weather_summary", _SUMMARY_COLUMNS
    ),
    2: _CityPanel(
        "Temperatures", "mart_weather_summary", ("day_type", *_TEMPERATURE_COLUMNS)
    ),
    3: _CityPanel(
        "Chance of rain", "mart_rain_probability", ("day_type", *_RAIN_PCT_COLUMNS)
    ),
    4: _CityPanel(
        "Holidays by warmth", "mart_per_holiday", _RANKING_COLUMNS, _TEMPERATURE_ORDER
    ),
    5: _CityPanel(
        "Temperatures by year",
        "mart_yearly_climate_trends",
        ("year", *_TEMPERATURE_COLUMNS),
    ),
    6: _CityPanel(
        "Rainfall by year",
        "mart_yearly_climate_trends",
        ("year", "total_precipitation"),
    ),
    7: _CityPanel(
        "Highs by month",
        "mart_monthly_seasonality",
        _MONTHLY_COLUMNS,
        make=pivots.city_monthly_pivot,
    ),
    8: _CityPanel(
        "The ten wettest holidays",
        "mart_extreme_weather_events",
        _WETTEST_COLUMNS,
        make=pivots.city_wettest_holidays,
    ),
}


def _build_overview_panels(
    read_view: Callable[[str], DataFrame], cities: tuple[str, str]
) -> dict[int, Panel]:
    summary_df = read_view("summary")
    ranking_df = read_view("per_holiday").select("city", *_RANKING_COLUMNS)
    day_type_df = pivots.day_type_pivot(summary_df, read_view("rain_probability"))
    yearly_df = pivots.yearly_pivot(read_view("yearly_trend"), cities)
    monthly_df = pivots.monthly_pivot(read_view("monthly_trend"), cities)
    metric_titles = {
        "max_temp": "Mean High (°C)",
        "precipitation": "Total Rain (mm)",
        "holiday": "Holiday High (°C)",
        "regular": "Regular High (°C)",
    }
    column_titles = {
        f"{prefix}_{metric}": f"{city}: {title}"
        for prefix, city in zip("ab", cities)
        for metric, title in metric_titles.items()
    }
    comparison_panel = partial(Panel, titles=column_titles)
    return {
        1: Panel(
            "Holidays and regular days",
            summary_df.select("city", *_SUMMARY_COLUMNS),
            ["day_type"],
            ["city", "day_type"],
        ),
        2: Panel(
            "Highs",
            day_type_df.select("city", "holiday_max_temp", "regular_max_temp"),
            order=["city"],
        ),
        3: Panel(
            "Chance of rain",
            day_type_df.select("city", "holiday_pct_rainy", "regular_pct_rainy"),
            order=["city"],
        ),
        4: Panel(
            "Holidays by warmth",
            ranking_df,
            ["holiday_name"],
            ["city", *_TEMPERATURE_ORDER],
        ),
        5: comparison_panel(
            "Highs by year",
            yearly_df.select("year", "a_max_temp", "b_max_temp"),
            ["year"],
        ),
        6: comparison_panel(
            "Rainfall by year",
            yearly_df.select("year", "a_precipitation", "b_precipitation"),
            ["year"],
        ),
        7: comparison_panel("Highs by month", monthly_df, ["month_name"]),
        8: Panel(
            "Holidays from wettest to driest",
            pivots.wettest_ranking(read_view("wettest_holidays")),
            ["place"],
        ),
    }


def empty_city_panels(panels_df: DataFrame) -> DataFrame:
    """Return each (`city`, `panel`) pair that has no rows, for cities that appear in at least one panel."""
    bitmask_df = panels_df.groupBy("city").agg(
        F.expr("bit_or(shiftleft(1, panel)) AS bits")
    )
    missing_panels = F.filter(
        F.lit(list(_CITY_PANELS)), lambda panel_id: F.getbit("bits", panel_id) == 0
    )
    return bitmask_df.select("city", F.explode(missing_panels).alias("panel"))


def refresh_city_dashboards(warehouse: Warehouse) -> dict[int, Panel]:
    """Rebuild every city's stored panels from the gold marts and record empty ones in `audit.empty_city_panels`."""
    panels_table = warehouse.table(*CITY_PANELS)
    audit_table = warehouse.table(*EMPTY_CITY_PANELS)
    panels_df = union_all(
        panel.make(warehouse.read("gold", panel.mart)).select(
            "city", F.lit(panel_id).alias("panel"), *panel.columns
        )
        for panel_id, panel in _CITY_PANELS.items()
    )
    panels_table.replace(
        panels_df.hint("rebalance", "city").sortWithinPartitions("city")
    )
    stored_df = panels_table.read()
    audit_table.replace(empty_city_panels(stored_df))
    if empty_count := audit_table.read().count():
        logger.warning(
            "%d city panels are empty; see %s", empty_count, audit_table.catalog_name
        )
    return {
        panel_id: Panel(
            title,
            stored_df.filter(F.col("panel") == panel_id).select("city", *columns),
            columns[:1],
            order_by,
        )
        for panel_id, (title, _, columns, order_by, _) in _CITY_PANELS.items()
    }


def read_city_panel_rows(warehouse: Warehouse, city: str) -> dict[int, pa.Table]:
    """Read one city's panel rows from the last refresh in a single job and return them in display order."""
    city_table = (
        warehouse.table(*CITY_PANELS).read().filter(F.col("city") == city).toArrow()
    )

    def get_panel_rows(panel_id: int, panel: _CityPanel) -> pa.Table:
        order_by = panel.order or panel.columns[:1]
        sort_keys = [
            (name.lstrip("-"), "descending" if name.startswith("-") else "ascending")
            for name in order_by
        ]
        return (
            city_table.filter(pc.field("panel") == panel_id)
            .select(panel.columns)
            .sort_by(sort_keys)
        )

    return {
        panel_id: get_panel_rows(panel_id, panel)
        for panel_id, panel in _CITY_PANELS.items()
    }


def city_dashboard(warehouse: Warehouse, city: str) -> dict[int, Panel]:
    """Wrap the result of `read_city_panel_rows` in titled panels. Displaying them needs no further file reads."""
    panel_tables = read_city_panel_rows(warehouse, city).items()
    return {
        panel_id: Panel(
            _CITY_PANELS[panel_id].title, warehouse.spark.createDataFrame(table)
        )
        for panel_id, table in panel_tables
    }


def find_empty_panels(panels: dict[int, Panel]) -> list[int]:
    return [panel_id for panel_id, panel in panels.items() if panel.rows.isEmpty()]


def refresh_overview_dashboard(
    warehouse: Warehouse, cities: tuple[str, str]
) -> dict[int, Panel]:
    """Rebuild the stored overview panels from the published marts, comparing two `cities`, and log empty ones."""
    computed_panels = _build_overview_panels(
        partial(warehouse.read, publish.LAYER), cities
    )

    def write_panel(panel_id: int) -> Panel:
        table = warehouse.table(LAYER, f"overview_panel_{panel_id}")
        table.replace(computed_panels[panel_id].rows)
        return replace(computed_panels[panel_id], rows=table.read())

    panels = dict(
        zip(
            computed_panels,
            run_concurrently(warehouse.spark, write_panel, computed_panels),
        )
    )
    for panel_id in find_empty_panels(panels):
        logger.warning(
            "Overview panel %d (%s) is empty", panel_id, panels[panel_id].title
        )
    return panels
