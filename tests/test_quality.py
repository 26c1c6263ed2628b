"""Verify that data quality checks detect violations and that quarantining preserves every input row."""

from skyledger.operators.counting import create_small_dataframe
from skyledger.quality.assertions import (
    NOT_NULL,
    UNIQUE,
    WAREHOUSE_TESTS,
    relationship,
    run_tests,
)
from skyledger.quality.quarantine import quarantine_weather
from tests.support.results import assert_rows, collect_rows
from tests.support.rows import reading, create_weather_df


def test_warehouse_declares_27_quality_checks():
    assert (
        sum(
            len(checks)
            for columns in WAREHOUSE_TESTS.values()
            for checks in columns.values()
        )
        == 27
    )


def test_each_check_type_reports_its_failure_count(spark):
    child_rows = [
        (1, "a"),
        (1, "a"),
        (1, None),
        (3, None),
        (3, "b"),
        (None, "c"),
        (None, "d"),
    ]
    models = {
        "child": create_small_dataframe(spark, child_rows, "id int, name string"),
        "parent": create_small_dataframe(spark, zip([3, 3, None]), "id int"),
    }
    checks = {
        "child": {"id": [NOT_NULL, UNIQUE, relationship("parent")], "name": [UNIQUE]}
    }
    report = run_tests(spark, models.get, checks)
    assert not report.passed
    assert collect_rows(report.results, "column_name", "test_name", "failures") == [
        ("id", "not_null", 2),
        ("id", "unique", 2),
        ("id", "relationships", 3),
        ("name", "unique", 1),
    ]


def test_erroring_check_fails_without_stopping_other_checks(spark):
    checks = {
        "unbuilt": {"id": [NOT_NULL]},
        "numbers": {"absent": [NOT_NULL], "id": [NOT_NULL, UNIQUE]},
    }
    report = run_tests(spark, lambda model: {"numbers": spark.range(3)}[model], checks)
    assert not report.passed
    assert collect_rows(report.results, "failures", "passed") == [
        (None, False),
        (None, False),
        (0, True),
        (0, True),
    ]


def test_valid_models_pass(spark):
    assert run_tests(
        spark,
        lambda _: spark.range(3),
        {"numbers": {"id": [NOT_NULL, relationship("numbers")]}},
    ).passed


def test_quarantine_splits_input_and_overwrites_previous_run(spark, warehouse):
    valid_rows = [
        reading("2021-01-01", None, city=" "),
        reading("2021-01-02", 999.99),
    ] * 2
    invalid_row = reading(None, -1000.0, 5.0, -0.1, None, None)
    quarantine_weather(
        warehouse, create_weather_df(spark, reading("2020-01-01"), reading(None))
    )
    quarantined_df = quarantine_weather(
        warehouse, create_weather_df(spark, *valid_rows, invalid_row, invalid_row)
    )
    reasons = (
        "no_time,no_city,no_country,inverted_range,negative_precipitation,overflow"
    )
    assert_rows(quarantined_df, [(*invalid_row, reasons)] * 2)
    assert_rows(warehouse.read("audit", "accepted_weather"), valid_rows)
