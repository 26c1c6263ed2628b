"""Partition sizing and join strategy selection based on row counts.

A daily reading takes about 4 bytes in Parquet but about 200 in a hash table. Spark sizes partitions and chooses
broadcast joins by file size, so by default it loads many millions of readings into a single task or the driver.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Target rows per sort or aggregation task, and the maximum number of rows to broadcast.
TASK_ROWS = 500_000
BROADCAST_ROWS = 500_000

# Above this partition count Spark buffers and spills shuffle writes, so let tasks grow by up to this factor first.
_SHUFFLE_BYPASS_THRESHOLD = 200
_MAX_TASK_GROWTH = 8


def estimate_partition_count(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for `row_count` rows, or None if there are too few to need repartitioning."""
    if row_count <= TASK_ROWS:
        return None
    target_partitions = ceil(row_count / TASK_ROWS)
    min_partitions = max(
        ceil(target_partitions / _MAX_TASK_GROWTH),
        spark.sparkContext.defaultParallelism,
    )
    return max(min_partitions, min(target_partitions, _SHUFFLE_BYPASS_THRESHOLD))


def repartition_by_row_count(rows: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition using `estimate_partition_count`. A groupBy or window that includes `keys` needs no extra shuffle."""
    num_partitions = estimate_partition_count(rows.sparkSession, row_count)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows


def fits_broadcast(rows: DataFrame) -> bool:
    return rows.count() <= BROADCAST_ROWS


def with_join_hint(stored_df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if the stored data has too many rows to broadcast, regardless of file size."""
    return stored_df if fits_broadcast(stored_df) else stored_df.hint("merge")


def lookup_side(lookup: DataFrame) -> DataFrame:
    """Hint a broadcast join if the lookup table is small enough, otherwise a shuffle hash join.

    Neither strategy sorts the probe side, so it cannot spill regardless of partition size.
    """
    return lookup.hint("broadcast" if fits_broadcast(lookup) else "shuffle_hash")
