"""Helpers for building test input rows, DataFrames and Parquet data directories."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.counting import create_small_dataframe
from skyledger.sources.inputs import SCHEMAS, input_path

FETCHED_AT = datetime(2024, 3, 7, 3, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def _parse_timestamp(text: str | None) -> datetime | None:
    return datetime.fromisoformat(text) if text else None


def _make_audit_fields(source: str, loaded: str) -> tuple:
    return (
        source,
        _parse_timestamp(loaded).strftime("%Y%m%d_%H%M%S"),
        _parse_timestamp(loaded),
    )


def reading(
    day, high=20.0, low=10.0, rain=0.0, city="Ashby", country="XA", loaded="2023-12-07"
) -> tuple:
    """Build a bronze weather row."""
    return (
        _parse_timestamp(day),
        high,
        low,
        rain,
        city,
        country,
        *_make_audit_fields("weather-archive", loaded),
    )


def holiday(
    day,
    name="Lantern Day",
    country="XA",
    local=None,
    types="Public",
    loaded="2023-12-07",
) -> tuple:
    """Build a bronze holiday row."""
    return (
        _parse_timestamp(day),
        local,
        name,
        country,
        True,
        True,
        types,
        *_make_audit_fields("holiday-calendar", loaded),
    )


def configured(city_id, city="Ashby", country="XA") -> tuple:
    """Build a city configuration row."""
    return city_id, city, country, 0.0, 0.0


def make_daily_weather_body(*days: str | None, **overrides: Sequence) -> str:
    """Build a JSON weather response body for the given days. `overrides` replace the default measure arrays."""
    defaults = {
        "temperature_2m_max": 20.5,
        "temperature_2m_min": 10.5,
        "precipitation_sum": 1.5,
    }
    return json.dumps(
        {
            "daily": {
                "time": days,
                **{name: [defaults[name]] * len(days) for name in defaults},
                **overrides,
            }
        }
    )


def make_weather_response(payload_id, city_id, body, attempt=1, status=200) -> tuple:
    return payload_id, city_id, attempt, status, FETCHED_AT, body


def make_holiday_record(day, name="Lantern Day", country="XA", **overrides) -> dict:
    defaults = {
        "date": day,
        "localName": name,
        "name": name,
        "countryCode": country,
        "fixed": True,
        "global": True,
    }
    return {**defaults, "types": ["Public"], **overrides}


def make_holiday_response(payload_id, year, body, country="XA", status=200) -> tuple:
    """Build a holiday response row. A list `body` is serialized to JSON; any other value is used unchanged."""
    return (
        payload_id,
        country,
        year,
        status,
        FETCHED_AT,
        json.dumps(body) if isinstance(body, list) else body,
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Sequence]
) -> DataFrame:
    return create_small_dataframe(spark, rows, SCHEMAS[table_name])


def create_weather_df(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return create_input_df(spark, "bronze_weather", rows)


def create_holiday_df(spark: SparkSession, *rows: Sequence) -> DataFrame:
    return create_input_df(spark, "bronze_holidays", rows)


def write_parquet_file(
    path: Path | str, table_name: str, rows: Iterable[Sequence]
) -> None:
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table_name].split(","))
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        write_parquet_file(
            input_path(str(data_dir), table_name),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)
