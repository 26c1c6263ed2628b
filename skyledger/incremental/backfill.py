"""Backfill missing weather dates from landed responses, leaving existing dates unchanged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.config import LoadRun
from skyledger.functions.text import clean_city, clean_country
from skyledger.functions.weather import LOCATION
from skyledger.operators.counting import union_all
from skyledger.sources.weather_feed import bronze_weather_rows
from skyledger.storage.table import StoredTable

# Days per bitmap block. Tracking the window's dates in bitmaps avoids shuffling the stored rows.
_BLOCK_DAYS = 62
_BLOCK_KEY = (*LOCATION, "block")


def _bitmap_position(run: LoadRun) -> Column:
    """Return a struct of the row's normalized location and the `block` and `bit` for its date.

    The result is null if the location or date is null, or the date is outside the run's window.
    """
    offset = f"datediff(date(obs_time), DATE '{run.first_day}')"
    block = F.expr(f"{offset} div {_BLOCK_DAYS}")
    bit = F.expr(f"shiftleft(1L, {offset} % {_BLOCK_DAYS})")
    is_in_scope = (
        F.to_date("obs_time").between(run.first_day, run.last_day)
        & F.concat(*LOCATION).isNotNull()
    )
    return F.when(
        is_in_scope,
        F.struct(clean_city(), clean_country(), block.alias("block"), bit.alias("bit")),
    )


def _build_day_bitmaps(
    weather: DataFrame, run: LoadRun, bitmap_column: str, count_column: str
) -> DataFrame:
    positions = (
        weather.select(_bitmap_position(run).alias("place"))
        .filter("place IS NOT NULL")
        .select("place.*")
    )
    return positions.groupBy(*_BLOCK_KEY).agg(
        F.bit_or("bit").alias(bitmap_column), F.count("*").alias(count_column)
    )


def _idempotency_token(run: LoadRun) -> str:
    return f"backfill {run.batch_id} of {run.first_day} to {run.last_day}"


def backfill(
    bronze: StoredTable, payloads: DataFrame, cities: DataFrame, run: LoadRun
) -> None:
    """Append the fetched rows for each location's missing dates in the run's window as a single batch.

    Locations are matched on their normalized names. A date counts as present even if all its measures are null.
    """
    fetched = bronze_weather_rows(payloads, cities, run)
    existing_bitmaps = _build_day_bitmaps(
        bronze.read_or_empty(fetched), run, "held", "rows"
    )
    indexed_rows = fetched.select(
        F.struct("*").alias("row"), _bitmap_position(run).alias("place")
    ).select("row", "place.*")
    missing_rows = (
        indexed_rows.filter("bit IS NOT NULL")
        .join(existing_bitmaps, list(_BLOCK_KEY), "left")
        .filter("coalesce(held, 0) & bit = 0")
    )
    bronze.append(missing_rows.select("row.*"), token=_idempotency_token(run))


def build_backfill_report(
    bronze: StoredTable, cities: DataFrame, run: LoadRun
) -> DataFrame:
    """Count the pre-existing, backfilled and still missing days in the run's window for each configured location."""
    version = bronze.version()
    window_days = (run.last_day - run.first_day).days + 1
    current = previous = bronze.read()
    if version.holds(_idempotency_token(run)):
        previous = (
            bronze.read_version(version.number - 1)
            if version.number > 1
            else current.limit(0)
        )
    all_blocks = F.explode(
        F.sequence(F.lit(0), F.lit((window_days - 1) // _BLOCK_DAYS))
    )
    expected_blocks = cities.select(
        clean_city(),
        clean_country(),
        all_blocks.alias("block"),
        F.lit(1).alias("configured"),
    )
    block_dfs = [
        expected_blocks,
        _build_day_bitmaps(previous, run, "held", "rows_before"),
        _build_day_bitmaps(current, run, "present", "rows_now"),
    ]
    agg_columns = ("configured", "held", "rows_before", "present", "rows_now")
    blocks = (
        union_all(block_dfs)
        .groupBy(*_BLOCK_KEY)
        .agg(*(F.zeroifnull(F.max(name)).alias(name) for name in agg_columns))
    )
    days_before_gap = f"nullif(bit_count(present & ~(present + 1)), {_BLOCK_DAYS})"
    first_gap_offset = F.expr(f"int(min(block * {_BLOCK_DAYS} + {days_before_gap}))")
    return (
        blocks.filter("configured = 1")
        .groupBy(*LOCATION)
        .agg(
            F.expr("int(sum(bit_count(held))) AS held_days"),
            F.expr("int(sum(bit_count(present & ~held))) AS filled_days"),
            F.expr(f"int({window_days} - sum(bit_count(present))) AS missing_days"),
            F.expr("sum(rows_now - rows_before) AS appended_rows"),
            F.when(
                first_gap_offset < window_days,
                F.date_add(F.lit(run.first_day), first_gap_offset),
            ).alias("first_missing"),
        )
    )
