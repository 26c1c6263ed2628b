"""Publish the gold tables as views for dashboards and run ad-hoc SQL against them."""

import re
from collections.abc import Collection, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.errors import ParseException
from pyspark.sql import DataFrame

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import create_small_dataframe, count_table_rows
from skyledger.plans.build import MODELS, STAR_LAYER, STAR_MODELS, register_star
from skyledger.storage.warehouse import Warehouse

LAYER = "published"
GOLD_MODELS = tuple(name for name, model in MODELS.items() if model.layer == "gold")
PREFIX = "gold_"

# Gold table aliases used by older dashboards.
LEGACY_ALIASES = {
    "summary": "mart_weather_summary",
    "per_holiday": "mart_per_holiday",
    "yearly_trend": "mart_yearly_climate_trends",
    "monthly_trend": "mart_monthly_seasonality",
    "rain_probability": "mart_rain_probability",
    "wettest_holidays": "mart_extreme_weather_events",
    "fact_weather_holiday": "fact_daily_weather",
}


class PublishedName(NamedTuple):
    name: str
    model: str
    kind: str


PUBLISHED_NAMES = (
    *(PublishedName(model, model, "table") for model in GOLD_MODELS),
    *(PublishedName(PREFIX + model, model, "prefixed") for model in GOLD_MODELS),
    *(PublishedName(alias, model, "alias") for alias, model in LEGACY_ALIASES.items()),
)


def publish_gold(warehouse: Warehouse, models: Collection[str] = GOLD_MODELS) -> None:
    """Create or replace all published views for the given models.

    Views always reflect the latest build. Dimension views change only together with the fact table.
    """

    def publish_view(view: PublishedName) -> None:
        source = warehouse.sql_name(
            STAR_LAYER if view.model in STAR_MODELS else "gold", view.model
        )
        warehouse.define_view(LAYER, view.name, f"SELECT * FROM {source}")

    register_star(warehouse)
    run_concurrently(
        warehouse.spark,
        publish_view,
        (view for view in PUBLISHED_NAMES if view.model in models),
    )


def list_published(warehouse: Warehouse) -> list[str]:
    """List the table names and aliases to show in a table picker, excluding the prefixed duplicates."""
    return [name for name in warehouse.objects(LAYER) if not name.startswith(PREFIX)]


def publication_report(warehouse: Warehouse) -> DataFrame:
    """Report each published view's model, kind and row count, and whether it is listed."""
    listed_names = list_published(warehouse)
    views_df = create_small_dataframe(
        warehouse.spark,
        ((*view, view.name in listed_names) for view in PUBLISHED_NAMES),
        "name string, model string, kind string, listed boolean",
    )
    counts_df = count_table_rows(
        warehouse.spark,
        {name: warehouse.read(LAYER, name) for name, *_ in PUBLISHED_NAMES},
    )
    return views_df.join(counts_df, "name").selectExpr(
        "name AS published_name", "model", "kind", "listed", "row_count"
    )


def run_sql(
    warehouse: Warehouse, query: str, parameters: Mapping[str, Any] | Sequence[Any] = ()
) -> DataFrame:
    """Run a query against the published views, binding `parameters` as values for `?` or `:name` placeholders.

    Quote display names with backticks, or with double quotes in a session from `build_session`. The query is wrapped
    in a subquery, where Spark's grammar disallows write statements, so those raise a `ParseException`.
    This only guards against mistakes; read permissions must be enforced by the cluster's access control.

    Queries use the Spark SQL dialect. Two constructs common in other databases, `SHOW TABLES` and character types
    without a length, raise a `ValueError` that suggests an alternative.
    """
    if re.match(r"(?i)\s*SHOW\s+(FULL\s+)?TABLES\b", query):
        names = ", ".join(list_published(warehouse))
        raise ValueError(
            f"Only queries can be run. `list_published` gives the tables: {names}"
        )
    referenced_views = set(re.findall(r"\w+", query.lower())).intersection(
        warehouse.objects(LAYER)
    )
    ctes = ", ".join(
        f"{name} AS (TABLE {warehouse.sql_name(LAYER, name)})"
        for name in sorted(referenced_views)
    )
    statement = f"SELECT * FROM (\n{query.strip().removesuffix(';')}\n)"
    sql_args = dict(parameters) if isinstance(parameters, Mapping) else list(parameters)
    try:
        return warehouse.spark.sql(
            f"WITH {ctes} {statement}" if ctes else statement, args=sql_args or None
        )
    except ParseException as error:
        if error.getCondition() == "DATATYPE_MISSING_SIZE":
            raise ValueError(
                "Spark's type for text of any length is STRING: write CAST(... AS STRING)"
            ) from error
        raise
