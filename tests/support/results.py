"""Helpers to collect results as tuples, run the SQL specifications and compare their outputs."""

from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from skyledger.sources.inputs import SCHEMAS, input_path
from skyledger.specs import build_specification_sql


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def collect_values(result: DataFrame | pa.Table, column: str) -> list:
    return [value for (value,) in collect_rows(result, column)]


def run_sql_specification(name: str, data_dir: str, **overrides: pa.Table) -> pa.Table:
    """Run the named SQL specification in DuckDB against `data_dir`, substituting any tables in `overrides`."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            stored_table = pq.read_table(input_path(data_dir, table_name))
            connection.register(
                table_name,
                overrides.get(table_name, stored_table).select(
                    stored_table.column_names
                ),
            )
        return connection.sql(build_specification_sql(name)).to_arrow_table()


def _sort_rows(row_counts: Counter) -> list[tuple]:
    """Sort rows by their rounded values so that floating-point noise does not affect the order."""

    def sort_key(row: tuple) -> str:
        return repr(
            [
                round(value, 7) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    return sorted(row_counts.elements(), key=sort_key)


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a small tolerance."""
    actual_counts = Counter(collect_rows(result))
    expected_counts = Counter(map(tuple, expected))
    unexpected = _sort_rows(actual_counts - expected_counts)
    missing = _sort_rows(expected_counts - actual_counts)
    assert len(unexpected) == len(
        missing
    ), f"surplus rows {unexpected[:5]}, missing rows {missing[:5]}"
    for actual_row, expected_row in zip(unexpected, missing):
        approx_row = tuple(
            (
                pytest.approx(v, rel=1e-9, abs=1e-9, nan_ok=True)
                if isinstance(v, float)
                else v
            )
            for v in expected_row
        )
        assert actual_row == approx_row, f"found {actual_row}, expected {expected_row}"


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, expected {expected_schema}"
    assert_rows(actual, collect_rows(expected))
