"""Declarative data quality tests per model and column. Tests report failures without modifying the data."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import create_small_dataframe, find_duplicate_integers

logger = logging.getLogger(__name__)

ModelReader = Callable[[str], DataFrame]


def null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Return rows with a null in any of the columns. Parquet statistics let Spark skip files without nulls."""
    return rows.filter(reduce(or_, map(F.isnull, columns)))


def _value_counts(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.filter(F.isnotnull(column))
        .groupBy(column)
        .agg(F.count("*").alias("copies"))
    )


def find_duplicate_values(rows: DataFrame, column: str) -> DataFrame:
    """Return duplicated non-null values, with their counts in `copies`."""
    if isinstance(rows.schema[column].dataType, IntegralType):
        return find_duplicate_integers(rows, [], column)
    return _value_counts(rows, column).filter("copies > 1")


def find_orphan_values(rows: DataFrame, column: str, parent_df: DataFrame) -> DataFrame:
    """Return non-null values missing from the same column in `parent_df`, with their counts in `copies`.

    Values are aggregated before the join, so a skewed key is only joined once.
    """
    parent_keys_df = parent_df.select(column, F.lit(True).alias("is_known")).distinct()
    return (
        _value_counts(rows, column)
        .join(parent_keys_df, column, "left")
        .filter("is_known IS NULL")
        .drop("is_known")
    )


@dataclass(frozen=True)
class ColumnTest:
    """A column-level test. `failures(rows, columns, reader)` counts failures per column; `reader` loads other models."""

    name: str
    failures: Callable[[DataFrame, Sequence[str], ModelReader], Sequence[int]]


def _count_nulls(
    rows: DataFrame, columns: Sequence[str], _: ModelReader
) -> Sequence[int]:
    return (
        null_rows(rows, *columns)
        .agg(*(F.count_if(F.isnull(column)) for column in columns))
        .first()
    )


def _count_duplicates(
    rows: DataFrame, columns: Sequence[str], _: ModelReader
) -> Sequence[int]:
    return [find_duplicate_values(rows, column).count() for column in columns]


NOT_NULL = ColumnTest("not_null", _count_nulls)
UNIQUE = ColumnTest("unique", _count_duplicates)


def relationship(parent: str) -> ColumnTest:
    """Create a referential integrity test that requires every non-null value to exist in the `parent` model."""

    def count_orphans(
        rows: DataFrame, columns: Sequence[str], reader: ModelReader
    ) -> Sequence[int]:
        return [
            find_orphan_values(rows, column, reader(parent))
            .agg(F.sum("copies"))
            .first()[0]
            or 0
            for column in columns
        ]

    return ColumnTest("relationships", count_orphans)


Declarations = Mapping[str, Mapping[str, Sequence[ColumnTest]]]

WAREHOUSE_TESTS: Declarations = {
    "stg_weather": {
        "date_key": [NOT_NULL],
        "city": [NOT_NULL],
        "country_code": [NOT_NULL],
    },
    "stg_holidays": {
        "date_key": [NOT_NULL],
        "holiday_name": [NOT_NULL],
        "country_code": [NOT_NULL],
    },
    "silver_weather_holidays": {
        "date_key": [NOT_NULL],
        "city": [NOT_NULL],
        "is_holiday": [NOT_NULL],
    },
    "dim_date": {"date_key": [UNIQUE, NOT_NULL]},
    "dim_location": {"location_id": [UNIQUE, NOT_NULL], "city_name": [NOT_NULL]},
    "dim_holiday": {"holiday_id": [UNIQUE, NOT_NULL]},
    "fact_daily_weather": {
        "fact_id": [UNIQUE, NOT_NULL],
        "date_key": [NOT_NULL, relationship("dim_date")],
        "location_id": [NOT_NULL, relationship("dim_location")],
        "holiday_id": [NOT_NULL, relationship("dim_holiday")],
    },
    "mart_weather_summary": {"city": [NOT_NULL], "day_type": [NOT_NULL]},
    "mart_per_holiday": {"holiday_name": [NOT_NULL]},
}


@dataclass(frozen=True)
class QualityReport:
    """Test `results` with one row per test, and whether all tests `passed`."""

    results: DataFrame
    passed: bool


def _count_failures(
    reader: ModelReader, model: str, test: ColumnTest, columns: Sequence[str]
) -> dict[str, int]:
    """Return failure counts by column, omitting columns on which the test cannot run."""
    try:
        df = reader(model)
        existing_cols = [column for column in columns if column in df.columns]
        return (
            dict(zip(existing_cols, test.failures(df, existing_cols, reader)))
            if existing_cols
            else {}
        )
    except Exception:
        logger.exception("Test %s on %s could not run", test.name, model)
        return {}


def run_tests(
    spark: SparkSession,
    reader: ModelReader,
    declarations: Declarations = WAREHOUSE_TESTS,
) -> QualityReport:
    """Run every declared test and count its failures, using `reader` to load models by name.

    All not-null tests for a model share a single pass. A test whose model or column is missing or unreadable
    does not block other tests: it is reported as failed, with null `failures`.
    """
    test_cases = [
        (model, column, test)
        for model, columns in declarations.items()
        for column, tests in columns.items()
        for test in tests
    ]
    columns_by_test = defaultdict(list)
    for model, column, test in test_cases:
        columns_by_test[model, test].append(column)
    counts = run_concurrently(
        spark,
        lambda key: _count_failures(reader, *key, columns_by_test[key]),
        columns_by_test,
    )
    failures_by_test = dict(zip(columns_by_test, counts))

    results = []
    for model, column, test in test_cases:
        failures = failures_by_test[model, test].get(column)
        if failures != 0:
            logger.warning(
                "Test %s on %s.%s did not pass (failures: %s)",
                test.name,
                model,
                column,
                failures,
            )
        results.append((model, column, test.name, failures, failures == 0))
    schema = "model string, column_name string, test_name string, failures bigint, passed boolean"
    return QualityReport(
        create_small_dataframe(spark, results, schema),
        all(passed for *_, passed in results),
    )
