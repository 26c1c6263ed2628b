"""Gapless row numbering for tables too large to sort into scratch storage and rewrite."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import WEIGHT_COLUMN
from skyledger.operators.fanout import (
    MAX_UNSALTED_FANOUT,
    explode_copies,
    explode_copies_up_to,
)
from skyledger.operators.ranking import add_row_numbers, position_in_partition
from skyledger.operators.sizing import estimate_partition_count
from skyledger.storage.scratch import materialize

MAX_BUCKET_ROWS = 2_000_000


def _exclusive_running_sum(expression: str, window: str) -> str:
    return f"sum({expression}) OVER ({window} ROWS UNBOUNDED PRECEDING) - {expression}"


def _compute_bucket_sizes(
    df: DataFrame, date_col: str, max_bucket_rows: int
) -> DataFrame:
    """Compute each bucket's `size` in rows and flag it `_oversized` if it exceeds the row or fan-out limit."""
    oversized_expr = f"sum({WEIGHT_COLUMN}) > least({max_bucket_rows}, {MAX_UNSALTED_FANOUT} * count(*)) AS _oversized"
    return materialize(
        df.groupBy(date_col, "_block").agg(
            F.sum(WEIGHT_COLUMN).alias("size"), F.expr(oversized_expr)
        )
    )


def _compute_bucket_offsets(bucket_sizes: DataFrame, date_col: str) -> DataFrame:
    """Compute the offset to add to each bucket's row numbers.

    Regular buckets are numbered independently, so their offsets count all preceding rows. Oversized buckets are
    numbered together, so theirs count only preceding regular rows. Each window partition holds just one row per date,
    or the buckets of a single date.
    """
    size_exprs = {"every": "size", "ordinary": "IF(_oversized, 0, size)"}
    daily_sizes = bucket_sizes.groupBy(date_col).agg(
        *(F.expr(f"sum({size}) AS {name}") for name, size in size_exprs.items())
    )
    daily_offsets = daily_sizes.selectExpr(
        date_col,
        *(
            f"{_exclusive_running_sum(name, f'ORDER BY {date_col}')} AS {name}"
            for name in size_exprs
        ),
    )
    date_window = f"PARTITION BY {date_col} ORDER BY _block"
    preceding_rows = {
        name: f"{name} + {_exclusive_running_sum(size, date_window)}"
        for name, size in size_exprs.items()
    }
    offset_expr = f"IF(_oversized, {preceding_rows['ordinary']}, {preceding_rows['every']}) AS _offset"
    return bucket_sizes.join(daily_offsets, date_col).selectExpr(
        date_col, "_block", "size", "_oversized", offset_expr
    )


def _compute_partition_offsets(
    offsets: DataFrame, date_col: str, partition_id: Column
) -> DataFrame:
    """Rebase the offsets of regular buckets so they apply to a row's position within its sorted partition."""
    preceding_rows = _exclusive_running_sum(
        "IF(_oversized, 0, size)", f"PARTITION BY _task ORDER BY {date_col}, _block"
    )
    offset_expr = (
        f"IF(_oversized, _offset, _offset + 1 - ({preceding_rows})) AS _offset"
    )
    return offsets.withColumn("_task", partition_id).selectExpr(
        "_task", date_col, "_block", "_oversized", offset_expr
    )


def add_bucketed_row_numbers(
    df: DataFrame,
    order_by: Sequence[str],
    block: Column,
    output_col: str,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
    *,
    period: Column | None = None,
    rank: Column | None = None,
) -> DataFrame:
    """Replicate each row `copies` times and prepend a 1-based row number in ascending `order_by` order.

    `order_by` must start with a non-null date, and `block` must be a number that is non-decreasing in that order within
    each date. Rows with the same date and block form a bucket. Bucket offsets come from row counts, so the data is
    shuffled once with no range sampling. Only buckets too large for one task, such as a skewed location's day, fall
    back to `add_row_numbers`. The offsets grow with the table, so they are co-partitioned with the data for the join.

    `period` is derived from the date, such as its month. Buckets with the same block and period stay colocated.
    `rank` is a numeric sort prefix that must be non-decreasing over the whole order. Rows with different prefixes are
    sorted without a full row comparison.
    """
    data_cols = [column for column in df.columns if column != WEIGHT_COLUMN]
    date_col = order_by[0]
    bucketed = df.withColumn("_block", block)
    bucket_sizes = _compute_bucket_sizes(bucketed, date_col, max_bucket_rows)
    bucket_keys = [date_col, "_block"]
    row_count, any_oversized = bucket_sizes.agg(
        F.zeroifnull(F.sum("size")), F.bool_or("_oversized")
    ).first()
    num_partitions = estimate_partition_count(df.sparkSession, row_count) or 1
    partition_id = F.pmod(
        F.hash(F.col(date_col) if period is None else period, "_block"),
        F.lit(num_partitions),
    )
    offsets = materialize(
        _compute_partition_offsets(
            _compute_bucket_offsets(bucket_sizes, date_col), date_col, partition_id
        ),
        "zstd",
    )
    oversized_offsets = offsets.filter("_oversized").drop("_task")
    regular_rows = (
        bucketed.join(oversized_offsets, bucket_keys, "left_anti")
        if any_oversized
        else bucketed
    )
    sort_keys = [
        F.col(date_col) if rank is None else rank,
        *(F.asc_nulls_last(key) for key in order_by),
    ]
    sorted_rows = (
        regular_rows.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .sortWithinPartitions(*sort_keys)
    )
    offset_lookup = (
        offsets.repartitionById(num_partitions, "_task").hint("shuffle_hash")
        if num_partitions > 1
        else F.broadcast(offsets)
    )
    numbered_regular = (
        explode_copies_up_to(sorted_rows, max_bucket_rows)
        .withColumn("_position", position_in_partition())
        .join(offset_lookup, ["_task", *bucket_keys])
        .selectExpr(f"_offset + _position AS {output_col}", *data_cols)
    )
    if not any_oversized:
        return numbered_regular
    numbered_oversized = add_row_numbers(
        explode_copies(bucketed.join(oversized_offsets, bucket_keys)),
        order_by,
        output_col,
    )
    return numbered_regular.union(
        numbered_oversized.selectExpr(f"{output_col} + _offset", *data_cols)
    )
