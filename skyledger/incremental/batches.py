"""Load weekly batches into the append-only bronze table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.storage.scratch import materialize
from skyledger.storage.table import StoredTable

# A weekly run loads seven new days, ending a week before the run date. Older rows are late arrivals or corrections.
OLDEST_NEW_DAY = 13


def append_batches(bronze: StoredTable, updates: DataFrame) -> DataFrame:
    """Append the batches whose IDs are not yet in the table, and return a summary of all stored batches.

    New batches are committed atomically, so an interrupted run writes either all or none of them and
    is safe to retry.
    """
    # Materialize the small set of IDs so Spark knows its size and can avoid shuffling the updates by batch ID.
    existing_ids = materialize(
        bronze.read_or_empty(updates).select("_batch_id").distinct()
    )
    bronze.append(
        updates.join(existing_ids, "_batch_id", "left_anti").select(*updates.columns)
    )

    obs_date = F.to_date("obs_time")
    batch_stats = (
        bronze.read()
        .groupBy("_batch_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min(obs_date).alias("first_date"),
            F.max(obs_date).alias("last_date"),
            F.count_if(
                F.datediff(F.to_date("_ingested_at"), obs_date) > OLDEST_NEW_DAY
            ).alias("old_rows"),
        )
    )
    return batch_stats.join(
        existing_ids.withColumn("was_known", F.lit(True)), "_batch_id", "left"
    ).select(
        F.col("_batch_id").alias("batch_id"),
        F.isnull("was_known").alias("appended"),
        *batch_stats.columns[1:]
    )
