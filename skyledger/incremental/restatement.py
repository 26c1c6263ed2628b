"""Apply newly fetched holiday calendars to an existing warehouse and report the changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.config import LoadRun
from skyledger.functions.weather import LOCATION
from skyledger.models.staging import get_distinct_holidays, stg_holidays
from skyledger.plans.build import build_warehouse
from skyledger.plans.load import LOADED_LAYERS
from skyledger.sources.holiday_feed import bronze_holiday_rows, parse_calendar_responses
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse

PRE_RESTATEMENT_TABLE = ("audit", "holidays_before_restatement")

_MART = "mart_per_holiday"
_HOLIDAY_KEY = [*LOCATION, "holiday_name"]
_METRIC_COLUMNS = ("occurrences", "avg_max_temp", "avg_precip")


def amend_calendar(existing: DataFrame, fetched: DataFrame) -> DataFrame:
    """Replace the bronze holiday rows of each country-year that has at least one named holiday in `fetched`.

    Other country-years keep their existing rows, so a failed or empty fetch deletes nothing.
    """
    fetched_country_years = get_distinct_holidays(stg_holidays(fetched)).selectExpr(
        "country_code AS country", "year(date_key) AS year"
    )
    join_condition = F.expr(
        "upper(trim(country_code)) = country AND year(holiday_date) = year"
    )
    return existing.join(
        fetched_country_years, join_condition, "left_anti"
    ).unionByName(fetched.join(fetched_country_years, join_condition, "left_semi"))


def restate_calendar(
    warehouse: Warehouse, payloads: DataFrame, cities: DataFrame, run: LoadRun
) -> DataFrame:
    """Write the amended calendar and rebuild its downstream models, leaving the weather data unchanged.

    Returns the old and new metrics per location and holiday, labelled 'added', 'removed', 'restated' or 'same'.
    The old metrics are snapshotted first under the run's idempotency token, so retries and reruns give the same result.
    """
    token = f"calendar {run.batch_id}"
    snapshot_table = warehouse.table(*PRE_RESTATEMENT_TABLE)
    snapshot_table.replace(warehouse.table("gold", _MART).read(), token=token)
    fetched = materialize(
        bronze_holiday_rows(parse_calendar_responses(payloads, cities, run), run)
    )
    for layer in LOADED_LAYERS:
        calendar = warehouse.table(layer, "holidays")
        calendar.replace(amend_calendar(calendar.read(), fetched), token=token)
    build_warehouse(warehouse)

    def select_metrics(mart: DataFrame, alias: str) -> DataFrame:
        return mart.select(*_HOLIDAY_KEY, F.struct(*_METRIC_COLUMNS).alias(alias))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("restated")
    )
    metric_columns = (
        F.col(f"{side}.{metric}").alias(f"{side}_{metric}")
        for metric in _METRIC_COLUMNS
        for side in ("old", "new")
    )
    comparison = select_metrics(snapshot_table.read(), "old").join(
        select_metrics(warehouse.read("gold", _MART), "new"), _HOLIDAY_KEY, "full"
    )
    return comparison.select(
        *_HOLIDAY_KEY, change_type.alias("change_type"), *metric_columns
    )
