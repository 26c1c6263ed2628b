"""Join, deduplication and merge helpers with null-safe key matching."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _filter_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Filter `df` with a null-safe join. Spark can only split skewed keys in `df`, so deduplicate `other_df` first."""
    keys_df = other_df.selectExpr(
        *(f"{key} AS _other_{key}" for key in keys)
    ).distinct()
    return df.join(
        keys_df, F.expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys)), how
    )


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other_df`."""
    return _filter_by_keys(df, other_df, keys, "left_semi")


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`."""
    return _filter_by_keys(df, other_df, keys, "left_anti")


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the highest-ranked row per key, comparing the `precedence` columns in order with nulls lowest.

    Using an aggregate lets Spark partially aggregate skewed keys before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*precedence)).alias("_best"))
        .select(*keys, "_best.*")
    )


def filter_higher_precedence(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the rows with strictly higher `precedence` than every row in `other_df` with the same key."""
    left_precedence, right_precedence = (
        F.struct(*(f"{side}.{name}" for name in precedence))
        for side in ("own", "rival")
    )
    keys_match = F.expr(" AND ".join(f"own.{key} <=> rival.{key}" for key in keys))
    return df.alias("own").join(
        other_df.alias("rival"),
        keys_match & (right_precedence >= left_precedence),
        "left_anti",
    )


def get_distinct_years(df: DataFrame, year_col: Column) -> list[int]:
    """Return the sorted distinct non-null years, used to select the table partitions affected by a merge."""
    return sorted(year for (year,) in df.select(year_col).distinct().dropna().collect())
