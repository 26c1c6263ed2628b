"""Row replication and high fan-out joins that avoid task skew.

Spark sizes tasks by input bytes, so it cannot anticipate a few rows expanding into millions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import WEIGHT_COLUMN
from skyledger.operators.sizing import lookup_side

# Fan-out up to this factor is safe in any task. Above it, rows are distributed in chunks of `_CHUNK_ROWS`.
MAX_UNSALTED_FANOUT = 16
_CHUNK_ROWS = 1024


def _repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition with an explicit count so that AQE does not coalesce partitions that look small."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _replicate_rows(df: DataFrame, count_expr: str) -> DataFrame:
    return df.withColumn(
        WEIGHT_COLUMN, F.expr(f"explode(array_repeat(true, int({count_expr})))")
    ).drop(WEIGHT_COLUMN)


def explode_copies_up_to(df: DataFrame, limit: int) -> DataFrame:
    """Replicate each row `copies` times, capped at `limit`, which is enough for a top-`limit` query."""
    return (
        _replicate_rows(df, f"least({WEIGHT_COLUMN}, {limit})")
        if WEIGHT_COLUMN in df.columns
        else df
    )


def explode_copies(df: DataFrame) -> DataFrame:
    """Replicate each row `copies` times, distributing the work across tasks even for a single row."""
    if WEIGHT_COLUMN not in df.columns:
        return df
    chunks = df.withColumn(
        "_made", F.expr(f"explode(sequence(0L, {WEIGHT_COLUMN} - 1, {_CHUNK_ROWS}))")
    )
    return _replicate_rows(
        _repartition_evenly(chunks), f"least({WEIGHT_COLUMN} - _made, {_CHUNK_ROWS})"
    ).drop("_made")


def salted_left_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], *, counted: bool = False
) -> DataFrame:
    """Left join, salting high fan-out keys: their rows are replicated once per chunk of matches and repartitioned.

    If `counted` is set, the lookup's row count decides whether to broadcast it, instead of Spark's size estimate.
    """
    apply_join_hint = lookup_side if counted else lambda x: x
    join_keys = list(join_keys)
    match_counts = lookup.groupBy(*join_keys).agg(F.count("*").alias("_matches"))
    hot_keys = match_counts.filter(F.col("_matches") > MAX_UNSALTED_FANOUT)
    if hot_keys.isEmpty():
        return df.join(apply_join_hint(lookup), join_keys, "left")
    hot_keys = apply_join_hint(hot_keys)
    unsalted_lookup = apply_join_hint(lookup.join(hot_keys, join_keys, "left_anti"))
    num_salts = F.ceil(F.col("_matches") / _CHUNK_ROWS)
    salted_rows = _repartition_evenly(
        df.join(hot_keys, join_keys).withColumn(
            "_chunk", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
    )
    salted_lookup = lookup.join(hot_keys, join_keys).withColumn(
        "_chunk", F.pmod(F.xxhash64(*lookup.columns), num_salts)
    )
    hot_key_matches = salted_rows.join(
        salted_lookup, [*join_keys, "_chunk", "_matches"]
    ).drop("_chunk", "_matches")
    return (
        df.join(hot_keys, join_keys, "left_anti")
        .join(unsalted_lookup, join_keys, "left")
        .unionByName(hot_key_matches)
    )
