"""End-to-end warehouse refresh, from landed responses to tested marts."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from skyledger.config import LoadRun
from skyledger.plans.build import build_warehouse, read_model
from skyledger.plans.load import Landing, load_feeds, load_zones
from skyledger.quality.assertions import QualityReport, run_tests
from skyledger.storage.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The refreshed summary mart and the data quality test results."""

    summary: DataFrame
    tests: QualityReport


def run_warehouse_tests(warehouse: Warehouse) -> QualityReport:
    """Run the data quality tests on the stored models and write the results to `audit.test_results`."""
    report = run_tests(warehouse.spark, partial(read_model, warehouse))
    warehouse.table("audit", "test_results").replace(report.results)
    return report


def refresh_warehouse(
    warehouse: Warehouse, landing: Landing, zones_df: DataFrame, run: LoadRun
) -> RefreshResult:
    """Load, build and test the warehouse. Test failures are reported but do not block the refresh.

    Each stage skips output this run has already written, so an interrupted refresh can safely be rerun.
    """
    load_feeds(warehouse, landing, run)
    load_zones(warehouse, zones_df, run)
    build_warehouse(warehouse)
    return RefreshResult(
        read_model(warehouse, "mart_weather_summary"), run_warehouse_tests(warehouse)
    )
