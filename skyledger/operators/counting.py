"""Helpers for multi-table row counts, duplicate key detection and small DataFrames of job metadata."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_NUMBERS_PER_BLOCK = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_table_rows(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    distinct_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the `name` and `row_count` of every table, including empty ones, in a single query.

    `distinct_cols` optionally maps table names to a string column. For those tables, `distinct_values` counts the
    column's distinct non-null values and `null_rows` counts its nulls. `distinct_values` is null for other tables.
    """
    distinct_cols = distinct_cols or {}
    placeholders = spark.range(len(tables), numPartitions=1).selectExpr(
        "id", "string(NULL) AS value", "0 AS rows"
    )

    def scan_table(table_id: int, name: str) -> DataFrame:
        """Project a table for counting. Use a plain count where possible, as it avoids a group lookup per row."""
        value_expr, count_expr = (
            (distinct_cols[name], "1")
            if name in distinct_cols
            else ("NULL", "count(*)")
        )
        return tables[name].selectExpr(
            f"{table_id}L AS id",
            f"string({value_expr}) AS value",
            f"{count_expr} AS rows",
        )

    scans = (scan_table(table_id, name) for table_id, name in enumerate(tables))
    value_counts = (
        union_all([placeholders, *scans])
        .groupBy("id", "value")
        .agg(F.sum("rows").alias("rows"))
    )
    table_names = F.lit(list(tables)).cast("array<string>")
    return value_counts.groupBy(table_names[F.col("id")].alias("name")).agg(
        F.sum("rows").alias("row_count"),
        F.when(F.col("name").isin(*distinct_cols), F.count("value")).alias(
            "distinct_values"
        ),
        F.sum(F.when(F.isnull("value"), F.col("rows"))).alias("null_rows"),
    )


def find_duplicate_integers(
    df: DataFrame, series_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Find integers, such as IDs or day numbers, that are duplicated within a series, with their count in `copies`.

    Grouping by a nearly unique key would shuffle every row. Consecutive values are usually colocated, so counting
    a block of them in one row lets partial aggregation reduce the data before the shuffle.
    """
    slot = f"pmod({value_col}, {_NUMBERS_PER_BLOCK})"
    counters = ", ".join(
        f"count_if(slot = {index})" for index in range(_NUMBERS_PER_BLOCK)
    )
    return (
        df.selectExpr(*series_cols, f"{value_col} - {slot} AS block", f"{slot} AS slot")
        .groupBy(*series_cols, "block")
        .agg(F.expr(f"array({counters}) AS counters"))
        .selectExpr(*series_cols, "block", "posexplode(counters) AS (slot, copies)")
        .where("copies > 1")
        .selectExpr(*series_cols, f"block + slot AS {value_col}", "copies")
    )
