"""Gap detection for daily time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _decode_day_bitmap(bitmap: str) -> str:
    return f"transform(filter(sequence(0, 63), bit -> getbit({bitmap}, bit) = 1), bit -> block * 64 + bit)"


def find_missing_day_ranges(
    df: DataFrame, series_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Return `gap_start`, `gap_end` and `missing_days` for each gap between a series' first and last date.

    Dates are aggregated into 64-day bitmaps before the shuffle, which also deduplicates them. The bitmaps are
    decoded into runs of consecutive dates, and only those runs are sorted per series.
    """
    bitmaps = df.groupBy(
        *series_cols, F.expr(f"shiftright(unix_date({date_col}), 6) AS block")
    ).agg(F.expr(f"bit_or(shiftleft(1L, pmod(unix_date({date_col}), 64))) AS present"))
    runs = bitmaps.selectExpr(
        *series_cols,
        f"{_decode_day_bitmap('present & ~shiftleft(present, 1)')} AS run_start",
        f"{_decode_day_bitmap('present & ~shiftrightunsigned(present, 1)')} AS run_end",
    ).select(*series_cols, F.inline(F.arrays_zip("run_start", "run_end")))
    previous_end = F.lag("run_end").over(
        Window.partitionBy(*series_cols).orderBy("run_start")
    )
    return (
        runs.withColumn("missing_days", F.col("run_start") - previous_end - 1)
        .filter("missing_days > 0")
        .selectExpr(
            *series_cols,
            "date_from_unix_date(run_start - missing_days) AS gap_start",
            "date_from_unix_date(run_start - 1) AS gap_end",
            "missing_days",
        )
    )
