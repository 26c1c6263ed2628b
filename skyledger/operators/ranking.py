"""Row numbers, surrogate keys and top-N queries that avoid a single-partition sort.

`order_by` is a sequence of column names, where a leading '-' means descending. Nulls always sort last.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.fanout import explode_copies_up_to
from skyledger.storage.scratch import materialize

# `monotonically_increasing_id` stores the row position in this many low bits, with the partition ID above them.
_POSITION_BITS = 33


def sort_keys(order_by: Sequence[str]) -> list[Column]:
    return [
        F.desc_nulls_last(name[1:]) if name.startswith("-") else F.asc_nulls_last(name)
        for name in order_by
    ]


def position_in_partition() -> Column:
    """Return the zero-based row index in the partition. Stable across retries if its rows and order are unchanged."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)


def sort_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows and sort within each partition.

    The source partition ID breaks ties, so rows with equal sort keys are still distributed across tasks.
    Unlike a random salt, it is deterministic across retries.
    """
    keys = sort_keys(order_by)
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*keys, "_origin")
    return partitioned_df.sortWithinPartitions(*keys).drop("_origin")


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, *, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers in the given order, starting at `after` + 1.

    Each number is the row's position in its partition, offset by the sizes of the preceding partitions.
    Materializing the `sort_by_range` output fixes the sampled range bounds, so task retries cannot change
    the numbering.
    """
    sorted_df = materialize(
        sort_by_range(df, order_by).withColumn(
            "_place", F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright("_place", _POSITION_BITS)
    position = F.col("_place").bitwiseAND((1 << _POSITION_BITS) - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))),
        initial=after + 1,
    )
    offset_array = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
    return sorted_df.select(
        (offset_array[partition_id] + position).alias(output_col), *df.columns
    )


def add_surrogate_keys(
    df: DataFrame, group_col: str, member_col: str, output_col: str
) -> DataFrame:
    """Prepend a surrogate key, starting at 1, for each distinct pair of non-null `group_col` and `member_col`.

    Intended for dimensions with few groups, such as countries. Members, which may be null, are ranked within
    their group, so only one count per group goes through a single task. Offsets use a map lookup because a join
    would inflate the result's size estimate and prevent Spark from broadcasting it. Unlike `add_row_numbers`,
    this triggers no Spark job, so the optimizer can prune it from queries that do not use the key.
    """
    counts_df = df.select(group_col, member_col).distinct().groupBy(group_col).count()
    offsets_df = counts_df.withColumn(
        "offset", F.sum("count").over(Window.orderBy(group_col)) - F.col("count")
    )
    offset_map = offsets_df.agg(
        F.map_from_entries(F.collect_list(F.struct(group_col, "offset")))
    ).scalar()
    ranked_df = df.withColumn(
        "_rank",
        F.dense_rank().over(
            Window.partitionBy(group_col).orderBy(*sort_keys([member_col]))
        ),
    )
    surrogate_key = F.element_at(offset_map, F.col(group_col)) + F.col("_rank")
    return ranked_df.select(surrogate_key.cast("int").alias(output_col), *df.columns)


def get_top_n(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top `limit` rows, expanded by `copies` and ranked in `place`. Each task emits only its local top N."""
    keys = sort_keys(order_by)
    top_df = explode_copies_up_to(df, limit).orderBy(*keys).limit(limit)
    return top_df.select(F.row_number().over(Window.orderBy(*keys)).alias("place"), "*")


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group, expanded by `copies` and ranked in `place`.

    Spark also applies the limit before the shuffle, so a skewed group sends only `limit` rows per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*sort_keys(order_by))
    )
    return (
        explode_copies_up_to(df, limit)
        .withColumn("place", row_number)
        .filter(F.col("place") <= limit)
    )
