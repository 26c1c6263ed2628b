"""Entry points that run each serving job on a data directory, staging its inputs in a scratch warehouse."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from skyledger.config import DEFAULT_CITY, DEFAULT_CITY_PAIR
from skyledger.models import marts
from skyledger.models import queries as models
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import union_all
from skyledger.plans.build import FACT, MARTS, STAR_MODELS
from skyledger.plans.queries import build_scratch_warehouse
from skyledger.reports import cities
from skyledger.reports.queries import read_raw_tables
from skyledger.serving import dashboards, documents, exports, publish
from skyledger.serving.panels import unpivot_panels
from skyledger.serving.saved_panels import check_panels
from skyledger.sources.inputs import read_input
from skyledger.storage.scratch import materialize, scratch_path
from skyledger.storage.warehouse import Warehouse

# An example query that no mart covers: holiday rainfall by climate zone and season.
EXAMPLE_SQL = """
SELECT place.climate_zone AS `Climate Zone`,
       day.season_temperate AS `Season`,
       count(*) AS `# Holidays`,
       count_if(fact.precipitation_sum >= ?) AS `Wet Holidays`,
       max(fact.precipitation_sum) AS `Most Rain (mm)`
FROM fact_weather_holiday AS fact
JOIN gold_dim_location AS place USING (location_id)
JOIN dim_date AS day USING (date_key)
WHERE fact.is_holiday
GROUP BY ALL
ORDER BY `Climate Zone`, `Season`
"""
EXAMPLE_PARAMETERS = (1,)


def _create_gold_warehouse(spark: SparkSession, **gold: DataFrame) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark, lambda name: warehouse.table("gold", name).replace(gold[name]), gold
    )
    return warehouse


def _build_mart_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Build a scratch warehouse with only the marts, which avoids writing or sorting the fact table."""
    input_dfs = (
        marts.monthly_totals(models.fact_rows(spark, data_dir)),
        models.holiday_fact_rows(spark, data_dir),
    )
    totals_df, holiday_fact_df = run_concurrently(spark, materialize, input_dfs)
    return _create_gold_warehouse(
        spark,
        mart_weather_summary=marts.weather_summary(totals_df),
        mart_yearly_climate_trends=marts.yearly_climate_trends(totals_df),
        mart_monthly_seasonality=marts.monthly_seasonality(totals_df),
        mart_rain_probability=marts.rain_probability(totals_df),
        mart_per_holiday=marts.per_holiday(holiday_fact_df),
        mart_extreme_weather_events=marts.extreme_weather_events(holiday_fact_df),
    )


def _build_published_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = build_scratch_warehouse(spark, data_dir)
    publish.publish_gold(warehouse)
    return warehouse


def gold_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the gold tables, and count the rows in each of the 27 published views."""
    return publish.publication_report(_build_published_warehouse(spark, data_dir))


def adhoc_gold_sql(
    spark: SparkSession,
    data_dir: str,
    query: str | None = None,
    parameters: Mapping[str, Any] | Sequence[Any] = (),
) -> DataFrame:
    """Build and publish the gold tables and run a read-only query on them, by default `EXAMPLE_SQL`."""
    if query is None:
        query = EXAMPLE_SQL
        parameters = parameters or EXAMPLE_PARAMETERS
    return publish.run_sql(
        _build_published_warehouse(spark, data_dir), query, parameters
    )


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six tables for the BI tool and return their row and city counts."""
    location = scratch_path(spark, "export")
    exports.export_tables(*read_raw_tables(spark, data_dir), location)
    return exports.table_export_report(spark, location)


def json_endpoint_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven endpoints as gzipped JSON and return their record and city counts."""
    location = scratch_path(spark, "endpoints")
    exports.export_endpoints(*read_raw_tables(spark, data_dir), location, gzip=True)
    return exports.endpoint_report(spark, location)


def json_endpoint_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the six sorted endpoints as gzipped JSON and return each record with its position in the response."""
    location = scratch_path(spark, "endpoints")
    names = exports.SORTED_ENDPOINTS
    exports.export_endpoints(
        *read_raw_tables(spark, data_dir), location, names, gzip=True
    )
    return union_all(
        run_concurrently(
            spark, lambda name: exports.endpoint_response(spark, location, name), names
        )
    )


def saved_questions_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the BI tool's eight saved questions on a fresh export and return their metrics."""
    location = scratch_path(spark, "export")
    exports.export_tables(*read_raw_tables(spark, data_dir), location)
    return unpivot_panels(
        documents.saved_questions(spark, location), "question", ["city"]
    )


def insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine-section insight report from the stored star schema and return its metrics."""
    sections = documents.insight_report(
        build_scratch_warehouse(spark, data_dir, STAR_MODELS)
    )
    return unpivot_panels(
        documents.write_report(spark, sections, scratch_path(spark, "report")),
        "section",
    )


def app_city_report(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Write one city's full report from the stored star schema and return its metrics."""
    sections = documents.city_report(
        build_scratch_warehouse(spark, data_dir, STAR_MODELS), city
    )
    written_sections = documents.write_report(
        spark, sections, scratch_path(spark, "report")
    )
    return unpivot_panels(
        {name: written_sections[name] for name in documents.CITY_FIGURE_SECTIONS},
        "section",
    )


def app_city_daily(
    spark: SparkSession, data_dir: str, city: str = DEFAULT_CITY
) -> DataFrame:
    """Return one city's daily timeline from the stored fact table."""
    return cities.daily(
        build_scratch_warehouse(spark, data_dir, [FACT]).read("gold", FACT), city
    )


def city_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the eight dashboard panels for every city and return the stored metrics."""
    panels = dashboards.refresh_city_dashboards(_build_mart_warehouse(spark, data_dir))
    return unpivot_panels(panels, "panel", ["city"]).select(
        "city", "panel", "row_label", "metric", "metric_value"
    )


def overview_dashboard_refresh(
    spark: SparkSession, data_dir: str, compared: tuple[str, str] = DEFAULT_CITY_PAIR
) -> DataFrame:
    """Refresh the eight overview panels and return the stored metrics."""
    warehouse = _build_mart_warehouse(spark, data_dir)
    publish.publish_gold(warehouse, MARTS)
    panels = dashboards.refresh_overview_dashboard(warehouse, compared)
    return unpivot_panels(panels, "panel", ["city"], unlabelled=None)


def dashboard_panel_check(
    spark: SparkSession, data_dir: str, compared: tuple[str, str] = DEFAULT_CITY_PAIR
) -> DataFrame:
    """Run each panel's saved SQL against the published views and report which pass, are empty or fail."""
    return check_panels(
        _build_published_warehouse(spark, data_dir),
        read_input(spark, data_dir, "city_config"),
        compared,
    )
