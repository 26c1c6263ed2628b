"""Exports for tools that cannot connect to Spark: Parquet tables for a BI tool and JSON for dashboards.

Each table or endpoint is written to the plain folder `<location>/<name>`. A new export replaces the previous one
only once it is complete.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from skyledger.functions.exact import finite_or_null
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.counting import count_table_rows
from skyledger.operators.ranking import sort_by_range
from skyledger.reports import raw
from skyledger.storage.plain import overwrite_folder
from skyledger.storage.scratch import materialize

RawReport = Callable[[DataFrame, DataFrame], DataFrame]

# Higher compression levels take several times as long and barely reduce the size further.
_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}


def _with_calendar_join(report: Callable[[DataFrame], DataFrame]) -> RawReport:
    return lambda weather, holidays: report(raw.join_with_calendar(weather, holidays))


def _validate_names(
    kind: str, names: Collection[str], valid_names: Collection[str]
) -> None:
    if unknown_names := [name for name in names if name not in valid_names]:
        raise ValueError(
            f"Unknown {kind}: {', '.join(unknown_names)}. Known: {', '.join(valid_names)}"
        )


EXPORT_TABLES: Mapping[str, RawReport] = {
    "weather": lambda weather, _: weather,
    "holidays": lambda _, holidays: holidays,
    "fact_weather_holiday": raw.flat_fact,
    "summary_holiday_vs_regular": _with_calendar_join(raw.summary),
    "per_holiday_weather": _with_calendar_join(raw.per_holiday),
    "yearly_trend": lambda weather, _: raw.yearly(weather),
}


def read_export(spark: SparkSession, location: str, name: str) -> DataFrame:
    _validate_names("table", [name], EXPORT_TABLES)
    return spark.read.parquet(f"{location}/{name}")


def export_tables(
    weather: DataFrame,
    holidays: DataFrame,
    location: str,
    names: Collection[str] = tuple(EXPORT_TABLES),
) -> None:
    """Export the raw weather and holiday tables and four derived tables, overwriting any previous export."""
    _validate_names("table", names, EXPORT_TABLES)

    def export_table(name: str) -> None:
        overwrite_folder(EXPORT_TABLES[name](weather, holidays), location, name)

    run_concurrently(weather.sparkSession, export_table, names)


def table_export_report(spark: SparkSession, location: str) -> DataFrame:
    """Read back each exported table and count its rows and distinct cities."""
    tables = {name: read_export(spark, location, name) for name in EXPORT_TABLES}
    counts_df = count_table_rows(
        spark,
        tables,
        {name: "city" for name, df in tables.items() if "city" in df.columns},
    )
    return counts_df.selectExpr(
        "name AS table_name", "row_count", "distinct_values AS city_count"
    )


@dataclass(frozen=True)
class Endpoint:
    """A JSON endpoint definition: a report on the raw tables, its record schema and the sort order for charts.

    `label` and `value` are the optional fields that a chart uses to label and to rank a record.
    """

    report: RawReport
    schema: str
    order: tuple[str, ...] = ()
    label: str = "NULL"
    value: str = "NULL"

    def records(self, weather: DataFrame, holidays: DataFrame) -> DataFrame:
        """Return the report's schema fields, sorted by `order`. JSON has no NaN or infinity, so those become null."""
        fields = StructType.fromDDL(self.schema)
        df = self.report(weather, holidays)
        return (sort_by_range(df, self.order) if self.order else df).select(
            *(
                (
                    finite_or_null(f.name).alias(f.name)
                    if f.dataType == DoubleType()
                    else f.name
                )
                for f in fields
            )
        )


ENDPOINTS = {
    "summary": Endpoint(
        _with_calendar_join(raw.summary),
        "city string, day_type string, num_days bigint, "
        "avg_max_temp double, avg_min_temp double, avg_precipitation double",
        order=("city", "day_type"),
        label="day_type",
    ),
    "per_holiday": Endpoint(
        _with_calendar_join(raw.per_holiday),
        "city string, holiday_name string, occurrences bigint, "
        "avg_max_temp double, avg_min_temp double, avg_precip double, record_high double, record_low double",
        order=("city", "-avg_max_temp", "holiday_name"),
        value="avg_max_temp",
    ),
    "yearly": Endpoint(
        lambda weather, _: raw.yearly(weather),
        "city string, year int, avg_max_temp double, avg_min_temp double, total_precipitation double",
        order=("city", "year"),
        label="year",
    ),
    "monthly": Endpoint(
        _with_calendar_join(raw.monthly),
        "city string, month int, day_type string, avg_max_temp double, avg_precip double",
        order=("city", "month", "day_type"),
        label="month",
    ),
    "rain_probability": Endpoint(
        _with_calendar_join(raw.rain_probability),
        "city string, day_type string, total_days bigint, rainy_days bigint, "
        "pct_rainy double, pct_heavy_rain double",
    ),
    "wettest_holidays": Endpoint(
        _with_calendar_join(raw.wettest_holidays),
        "date_text string, city string, holiday_name string, precipitation_mm double, max_temp_c double",
        order=("place",),
        label="date_text",
        value="precipitation_mm",
    ),
    "timeline": Endpoint(
        lambda weather, holidays: raw.timeline(weather, holidays, "obs_time"),
        "date_text string, city string, max_temp double, precipitation double, is_holiday int, day_label string",
        order=("city", "obs_time"),
        label="date_text",
    ),
}
SORTED_ENDPOINTS = tuple(name for name, endpoint in ENDPOINTS.items() if endpoint.order)


def read_endpoint(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an endpoint's records with its declared schema, failing on any record that does not match it."""
    _validate_names("endpoint", [name], ENDPOINTS)
    return spark.read.json(
        f"{location}/{name}", ENDPOINTS[name].schema, mode="FAILFAST"
    )


def export_endpoints(
    weather: DataFrame,
    holidays: DataFrame,
    location: str,
    names: Collection[str] = tuple(ENDPOINTS),
    *,
    gzip: bool = False,
) -> None:
    """Write each endpoint's records as JSON Lines to its own folder, overwriting any previous export.

    Reading the files in filename order yields the records in the endpoint's sort order. JSON repeats every field
    name in every record. With `gzip`, the output is compressed to `.json.gz` files of about a tenth of the size,
    which a web server can serve as is.
    """
    _validate_names("endpoint", names, ENDPOINTS)

    def export_endpoint(name: str) -> None:
        overwrite_folder(
            ENDPOINTS[name].records(weather, holidays),
            location,
            name,
            "json",
            **(_GZIP if gzip else {}),
        )

    run_concurrently(weather.sparkSession, export_endpoint, names)


def endpoint_response(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read an exported endpoint as a client receives it: each `record` with its `position`, city, label and value.

    Positions are derived from line counts per file split, which avoids shuffling the lines. The lines are
    materialized first because Spark splits files differently when the cluster is resized.
    """
    _validate_names("endpoint", [name], ENDPOINTS)
    endpoint = ENDPOINTS[name]
    split_keys = ["file_name", "file_block_start"]
    text_df = spark.read.text(f"{location}/{name}").select(
        "value", *(f"_metadata.{column}" for column in split_keys)
    )
    lines_df = materialize(
        text_df.withColumn("line", F.monotonically_increasing_id()), "zstd"
    )
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("line").alias("last_line")
    )
    offset = F.sum("lines").over(
        Window.orderBy(F.length("file_name"), *split_keys)
    ) - F.col("last_line")
    return (
        lines_df.join(materialize(splits_df.withColumn("shift", offset)), split_keys)
        .select(
            "line",
            "shift",
            "value",
            F.inline(F.array(F.from_json("value", endpoint.schema))),
        )
        .select(
            F.lit(name).alias("endpoint"),
            F.expr("line + shift AS position"),
            "city",
            F.expr(f"string({endpoint.label}) AS row_label"),
            F.expr(f"double({endpoint.value}) AS sort_value"),
            F.col("value").alias("record"),
        )
    )


def endpoint_report(
    spark: SparkSession, location: str, names: Collection[str] = tuple(ENDPOINTS)
) -> DataFrame:
    """Read back each endpoint and count its records, distinct cities and records with a null city."""
    endpoint_dfs = {name: read_endpoint(spark, location, name) for name in names}
    return count_table_rows(
        spark, endpoint_dfs, dict.fromkeys(endpoint_dfs, "city")
    ).selectExpr(
        "name AS endpoint",
        "row_count AS record_count",
        "distinct_values AS city_count",
        "null_rows AS null_city_records",
    )
