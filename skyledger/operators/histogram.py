"""Histogram-based ranks and quantiles that avoid sorting the full dataset."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.exact import row_count, ensure_weight_column


def build_ranked_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct value, ranked in ascending order with nulls last.

    Alongside any `extra_aggs`, the output has `rows` (the value's frequency), `below` (rows in the group with a
    lower value) and `group_rows` (the group total). The window runs over the histogram only, so `value_col` must
    have low cardinality: a decimal(5,2) has fewer than 200,000 distinct values regardless of the row count.
    """
    window = Window.partitionBy(*group_cols).orderBy(F.asc_nulls_last(value_col))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    histogram_df = (
        ensure_weight_column(df)
        .groupBy(*group_cols, value_col)
        .agg(row_count().alias("rows"), *extra_aggs)
    )
    return histogram_df.withColumns(
        {
            "below": F.sum("rows").over(cumulative_window) - F.col("rows"),
            "group_rows": F.sum("rows").over(group_window),
        }
    )


def at_or_below_percentile(percent: int) -> Column:
    """Match `build_ranked_histogram` values at or below the nearest-rank percentile for `percent`."""
    return F.expr(f"100 * below < {percent} * group_rows")


def at_or_above_percentile(percent: int) -> Column:
    """Match `build_ranked_histogram` values at or above the nearest-rank percentile for `percent`."""
    return F.expr(f"100 * (below + rows) >= {percent} * group_rows")
