"""Lineage columns added to every bronze row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.calendar import timestamp_text


def audit_columns(source_system: str, ingested_at: Column) -> list[Column]:
    """Return the source system, batch ID (`ingested_at` as YYYYMMDD_HHMMSS) and ingestion timestamp columns."""
    return [
        F.lit(source_system).alias("_source_system"),
        F.translate(timestamp_text(ingested_at), " -:", "_").alias("_batch_id"),
        ingested_at.alias("_ingested_at"),
    ]
