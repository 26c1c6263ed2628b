"""Staging layer: clean, cast and deduplicate bronze rows.

The rules are SQL expressions so that DataFrames, streams and catalog views can share one definition.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.weather import MAX_TEMP, LOCATION, MIN_TEMP, PRECIPITATION
from skyledger.operators.sizing import estimate_partition_count

_FIELD_BITS = 21
_FIELD_ZERO = 2 ** (_FIELD_BITS - 1)


@dataclass(frozen=True)
class StagingRules:
    """Row filter and column expressions for staging a bronze table.

    Deduplication is the most expensive step of a build, so some `columns` use a cheaper intermediate representation.
    `finishing` holds the expressions that convert them to their final types afterwards.

    Duplicates are rare, so map-side deduplication would buffer every input row for little benefit. Large tables are
    first repartitioned into bounded partitions by the `series` columns and the `period` expression. This colocates
    adjacent rows, which improves compression and downstream partial aggregation. Up to three `packed` columns
    (integers of at most six digits) are bit-packed into one long for the shuffle.
    """

    keep: str
    columns: Mapping[str, str]
    finishing: Mapping[str, str] = field(default_factory=dict)
    series: tuple[str, ...] = ()
    period: str | None = None
    packed: tuple[str, ...] = ()

    def _cleaned(self) -> list[str]:
        return [f"{expression} AS {name}" for name, expression in self.columns.items()]

    def _finished(self) -> list[str]:
        return [f"{self.finishing.get(name, name)} AS {name}" for name in self.columns]

    def _packed(self) -> list[str]:
        """Return the cleaned column and period expressions for shuffling a large table. Nulls are packed as 0."""
        bit_fields = (
            f"shiftleft(coalesce({self.columns[name]} + {_FIELD_ZERO}L, 0), {index * _FIELD_BITS})"
            for index, name in enumerate(self.packed)
        )
        other_exprs = (
            f"{expression} AS {name}"
            for name, expression in self.columns.items()
            if name not in self.packed
        )
        return [
            f"{' | '.join(bit_fields) or 0} AS _packed",
            *other_exprs,
            f"{self.period} AS _period",
        ]

    def _unpacked(self) -> list[str]:
        def unpack_column(name: str) -> str:
            bits = f"shiftright(_packed, {self.packed.index(name) * _FIELD_BITS}) & {2**_FIELD_BITS - 1}"
            return f"nullif(int({bits}), 0) - {_FIELD_ZERO} AS {name}"

        return [
            unpack_column(name) if name in self.packed else name
            for name in self.columns
        ]

    def _tasks(self, bronze: DataFrame) -> int | None:
        return (
            estimate_partition_count(bronze.sparkSession, bronze.count())
            if self.period and not bronze.isStreaming
            else None
        )

    def apply(self, bronze: DataFrame, *, distinct: bool) -> DataFrame:
        filtered = bronze.filter(self.keep)
        if distinct and (num_partitions := self._tasks(bronze)):
            repartitioned = filtered.selectExpr(*self._packed()).repartition(
                num_partitions, *self.series, "_period"
            )
            return (
                repartitioned.distinct()
                .selectExpr(*self._unpacked())
                .selectExpr(*self._finished())
            )
        cleaned = filtered.selectExpr(*self._cleaned())
        return (cleaned.distinct() if distinct else cleaned).selectExpr(
            *self._finished()
        )

    def view_query(self, spark: SparkSession, table: str) -> str:
        """Build the staging SQL for a catalog table, with a partition count based on its current size."""
        filtered_source = f"{table} WHERE {self.keep}"
        if num_partitions := self._tasks(spark.table(table)):
            partition_keys = ", ".join((*self.series, "_period"))
            repartitioned_sql = f"SELECT /*+ REPARTITION({num_partitions}, {partition_keys}) */ {', '.join(self._packed())} FROM {filtered_source}"
            cleaned_sql = f"SELECT {', '.join(self._unpacked())} FROM (SELECT DISTINCT * FROM ({repartitioned_sql}))"
        else:
            cleaned_sql = (
                f"SELECT DISTINCT {', '.join(self._cleaned())} FROM {filtered_source}"
            )
        return f"SELECT {', '.join(self._finished())} FROM ({cleaned_sql})"


def _is_finite(measure: str) -> str:
    return f"abs({measure}) < double('infinity')"


def _to_hundredths(measure: str, precision: int) -> str:
    """Return SQL that scales a double by 100 and rounds half away from zero.

    The result is null if the value is not finite or overflows `precision`. For any y, trunc(2y) - trunc(y) gives
    exactly this rounding and avoids the string conversion in `round`.
    """
    scaled = f"{measure} * 100"
    return f"IF(abs({scaled}) < {10**precision - 0.5}D, int({scaled} * 2) - int({scaled}), NULL)"


_PRECISION = {MAX_TEMP: 5, MIN_TEMP: 5, PRECIPITATION: 6}
_AUDIT_COLUMNS = {
    name: name for name in ("_source_system", "_batch_id", "_ingested_at")
}

WEATHER_RULES = StagingRules(
    keep="obs_time IS NOT NULL AND city IS NOT NULL",
    columns={
        "date_key": "CAST(obs_time AS DATE)",
        "city": "trim(city)",
        "country_code": "upper(trim(country_code))",
        MAX_TEMP: _to_hundredths(MAX_TEMP, _PRECISION[MAX_TEMP]),
        MIN_TEMP: _to_hundredths(MIN_TEMP, _PRECISION[MIN_TEMP]),
        PRECIPITATION: f"IF({PRECIPITATION} < 0 AND {_is_finite(PRECIPITATION)}, 0, {_to_hundredths(PRECIPITATION, _PRECISION[PRECIPITATION])})",
        "is_valid_temp_range": f"coalesce({MAX_TEMP} >= {MIN_TEMP} AND {_is_finite(MAX_TEMP)} AND {_is_finite(MIN_TEMP)}, false)",
        **_AUDIT_COLUMNS,
        # A binary key makes Spark skip its small first-level hash map, which mostly unique rows would just overflow.
        "_source_system": "binary(_source_system)",
    },
    finishing={
        **{
            measure: f"CAST({measure} * 0.01 AS DECIMAL({precision}, 2))"
            for measure, precision in _PRECISION.items()
        },
        "_source_system": "string(_source_system)",
    },
    series=(*LOCATION, "_batch_id"),
    period="trunc(CAST(obs_time AS DATE), 'month')",
    packed=(PRECIPITATION, MIN_TEMP, MAX_TEMP),
)

HOLIDAY_RULES = StagingRules(
    keep="holiday_date IS NOT NULL AND country_code IS NOT NULL",
    columns={
        "date_key": "CAST(holiday_date AS DATE)",
        "holiday_name": "trim(holiday_name)",
        "local_name": "trim(coalesce(local_name, holiday_name))",
        "country_code": "upper(trim(country_code))",
        "is_global": "is_global",
        "holiday_type": "coalesce(holiday_types, 'Public')",
        **_AUDIT_COLUMNS,
    },
)


def clean_weather(bronze_weather: DataFrame) -> DataFrame:
    """Apply the `stg_weather` rules without deduplicating. Requires no shuffle and supports streaming."""
    return WEATHER_RULES.apply(bronze_weather, distinct=False)


def stg_weather(bronze_weather: DataFrame) -> DataFrame:
    """Stage weather rows that have a date and a city, normalising names and rounding measures to two decimals.

    Negative precipitation is clamped to 0, and values that do not fit the decimal type become null. Rows with a
    maximum temperature below the minimum are flagged, not dropped. Only exact duplicates are removed, so a day
    loaded by two batches appears twice.
    """
    return WEATHER_RULES.apply(bronze_weather, distinct=True)


def stg_holidays(bronze_holidays: DataFrame) -> DataFrame:
    """Stage holiday rows that have a date and a country, normalising names and filling in defaults.

    Only exact duplicates are removed, so one date can have several rows.
    """
    return HOLIDAY_RULES.apply(bronze_holidays, distinct=True)


def get_distinct_holidays(holidays: DataFrame) -> DataFrame:
    """Return the distinct (country, date, name) combinations of staged holidays, excluding null names."""
    return (
        holidays.filter("holiday_name IS NOT NULL")
        .select("country_code", "date_key", "holiday_name")
        .distinct()
    )
