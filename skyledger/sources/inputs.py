"""Input tables in a data directory. Each is a Parquet file or folder `<name>.parquet` with an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.storage import files
from skyledger.storage.table import StoredTable

_AUDIT_SCHEMA = "_source_system string, _batch_id string, _ingested_at timestamp_ntz"
_WEATHER_SCHEMA = (
    "obs_time timestamp_ntz, temperature_2m_max double, temperature_2m_min double, precipitation_sum double, "
    f"city string, country_code string, {_AUDIT_SCHEMA}"
)

SCHEMAS = {
    "bronze_weather": _WEATHER_SCHEMA,
    "weather_updates": _WEATHER_SCHEMA,
    "bronze_holidays": (
        "holiday_date timestamp_ntz, local_name string, holiday_name string, country_code string, "
        f"is_fixed boolean, is_global boolean, holiday_types string, {_AUDIT_SCHEMA}"
    ),
    "weather_payloads": (
        "payload_id bigint, city_id bigint, attempt int, http_status int, fetched_at timestamp_ntz, body string"
    ),
    "holiday_payloads": (
        "payload_id bigint, country_code string, calendar_year int, http_status int, "
        "fetched_at timestamp_ntz, body string"
    ),
    "city_config": "city_id bigint, city string, country_code string, lat double, lon double",
    "country_zones": "country_code string, timezone string, climate_zone string",
}


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_all_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the bronze weather data and its subsequent weekly updates."""
    return read_input(spark, data_dir, "bronze_weather").union(
        read_input(spark, data_dir, "weather_updates")
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, with at most `files_per_batch` files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a directory or a glob, but not a single file path.
    return reader.parquet(files.build_glob(str(data_dir), [f"{name}.parquet"]))


def register_inputs(table: StoredTable, data_dir: str, *names: str) -> StoredTable:
    """Initialize a stored table from inputs that share a schema. Their files are never copied or modified."""
    table.adopt(
        StructType.fromDDL(SCHEMAS[names[0]]),
        *(input_path(data_dir, name) for name in names),
    )
    return table
