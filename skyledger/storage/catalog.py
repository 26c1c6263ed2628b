"""External tables and views that expose stored files to SQL. The catalog never manages the files."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def ensure_schema(spark: SparkSession, schema: str, location: str) -> None:
    if not spark.catalog.databaseExists(schema):
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :location",
            args={"location": location},
        )


def _get_table_type(spark: SparkSession, name: str) -> str | None:
    """'EXTERNAL', 'VIEW' or None. Dropping a managed table would delete its files, so none is ever taken over."""
    table_type = (
        spark.catalog.getTable(name).tableType
        if spark.catalog.tableExists(name)
        else None
    )
    if table_type == "MANAGED":
        raise ValueError(
            f"{name} is a managed table of the catalog; choose another schema prefix"
        )
    return table_type


def define_view(spark: SparkSession, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def point_table_at(
    spark: SparkSession, name: str, schema: StructType, path: str
) -> None:
    """Register `name` as an external Parquet table at `path`. There is no downtime if the schema is unchanged."""
    table_type = _get_table_type(spark, name)
    if (
        table_type == "EXTERNAL"
        and spark.table(name).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {name} SET LOCATION :path", args={"path": path})
        return
    if table_type:
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {name}")
    spark.catalog.createTable(
        name, path=path, source="parquet", schema=schema.toNullable()
    )


def create_parquet_view(
    spark: SparkSession, name: str, schema: StructType, paths: Sequence[str]
) -> None:
    """Create a view over multiple Parquet paths or globs, since a table supports only one location."""
    if _get_table_type(spark, name) == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{column}`" for column in schema.names)
    define_view(
        spark,
        name,
        " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{path}`" for path in paths),
    )


def list_objects(spark: SparkSession, schema: str) -> list[str]:
    """Return the sorted table and view names in a schema, or an empty list if it does not exist."""
    if not spark.catalog.databaseExists(schema):
        return []
    tables = spark.sql(f"SHOW TABLES IN {schema}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)
