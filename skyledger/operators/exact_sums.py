"""Exact sums and means of doubles at any magnitude, treating each value as its printed decimal representation.

No decimal type covers the range of a double, so values are split into base-1000 limbs indexed by `place`: 0 holds
thousandths, 1 units and -1 millionths. Each limb is summed separately as a long, and carries are propagated once per
group. Nearly all readings are multiples of 0.001; they go into limb 0 unsplit and skip the string conversion.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import (
    WEIGHT_COLUMN,
    count_non_null,
    ensure_weight_column,
)

# The 17 significant digits of a double span at most this many limbs.
_NUM_LIMBS = 7


@dataclass(frozen=True)
class Total:
    """The sum of a measure, rounded half away from zero to `decimals` places (at most two)."""

    measure: str
    decimals: int


class Mean(Total):
    """The mean of a measure, with the same rounding as `Total`."""


def _to_scientific_notation(measure: str) -> str:
    """Return SQL that formats the absolute value in scientific notation with the fewest digits that round-trip.

    The result is null for nulls and for multiples of 0.001 with a magnitude below 1e6.
    """
    candidates = [
        f"format_string('%.{digits}e', abs({measure}))" for digits in (14, 15, 16)
    ]
    round_trip_cases = " ".join(
        f"WHEN double({candidate}) = abs({measure}) THEN {candidate}"
        for candidate in candidates
    )
    is_fast_path = f"{measure} IS NULL OR abs({measure}) < 1e6 AND rint({measure} * 1000) / 1000 = {measure}"
    return f"CASE WHEN {is_fast_path} THEN NULL {round_trip_cases} END"


def _to_base_1000(measure: str) -> list[str]:
    """Return SQL that parses scientific notation into `_top` (highest limb index) and `_digits` (three per limb)."""
    mantissa, exponent = (
        f"substring_index({measure}_text, 'e', {side})" for side in (1, -1)
    )
    digits = f"repeat('0', 2 - pmod(int({exponent}), 3)) || replace({mantissa}, '.')"
    top_limb = f"int(floor(int({exponent}) / 3) + 1)"
    return [
        f"{top_limb} AS {measure}_top",
        f"rpad({digits}, {3 * _NUM_LIMBS}, '0') AS {measure}_digits",
    ]


def _extract_limb(measure: str) -> str:
    return f"""CASE WHEN {measure}_top IS NULL THEN IF(place = 0, bigint(rint({measure} * 1000)), 0)
                    WHEN place <= {measure}_top AND place > {measure}_top - {_NUM_LIMBS}
                    THEN bigint(sign({measure})) * bigint(substr({measure}_digits, 3 * ({measure}_top - place) + 1, 3)) END"""


def _propagate_carries(measure: str, sign: str, addend: str) -> str:
    """Return SQL for the limbs of `sign` * sum + `addend`, in whole thousandths. The top limb holds the sign."""
    limb_total = (
        f"({sign} * part.{measure} + IF(part.place = 0, {addend}, 0) + digits[0])"
    )
    return f"""aggregate(parts, array(0L), (digits, part) ->
        array(({limb_total} - pmod({limb_total}, 1000)) div 1000)
        || IF(part.place < 0, array(), array(pmod({limb_total}, 1000)) || slice(digits, 2, size(digits))))"""


def _round_metric(metric: Total) -> Column:
    """Round half away from zero: add half a unit in the last place to the magnitude, long-divide and truncate."""
    count_col = f"{metric.measure}_readings"
    sign_col = f"{metric.measure}_sign"
    divisor = count_col if isinstance(metric, Mean) else "1"
    dropped_digits = 3 - metric.decimals
    limbs = _propagate_carries(
        metric.measure, sign_col, f"{divisor} * {10**dropped_digits // 2}"
    )
    quotient_limb = f"string((done.rest * 1000 + digit) div {divisor})"
    magnitude = f"""aggregate({limbs}, struct('' AS text, 0L AS rest),
        (done, digit) -> struct(done.text || repeat('0', 3 - length({quotient_limb})) || {quotient_limb} AS text,
                                (done.rest * 1000 + digit) % {divisor} AS rest),
        done -> double(left(done.text, length(done.text) - {dropped_digits}) || 'e-{metric.decimals}'))"""
    # Adding zero normalises -0.0 to 0.0.
    return F.expr(f"IF({count_col} = 0, NULL, {sign_col} * {magnitude} + 0D)")


def aggregate_exactly(
    df: DataFrame, group_keys: Sequence[str], metrics: Mapping[str, Total | Column]
) -> DataFrame:
    """Group by `group_keys` and compute `metrics`.

    Each metric is either a `Total` or `Mean` of finite doubles, weighted by `copies`, or any aggregate expression.
    """
    exact_metrics = {
        name: metric for name, metric in metrics.items() if isinstance(metric, Total)
    }
    measures = sorted({metric.measure for metric in exact_metrics.values()})
    native_metrics = {
        name: metric for name, metric in metrics.items() if name not in exact_metrics
    }
    native_metrics |= {
        f"{measure}_readings": count_non_null(measure) for measure in measures
    }

    top_limbs = ", ".join(f"{measure}_top" for measure in measures)
    limb_indices = f"sequence(least({_NUM_LIMBS - 1}, {top_limbs}) - {_NUM_LIMBS - 1}, greatest(0, {top_limbs}))"
    limb_sums = (
        ensure_weight_column(df)
        .selectExpr(
            "*",
            *(
                f"{_to_scientific_notation(measure)} AS {measure}_text"
                for measure in measures
            ),
        )
        .selectExpr(
            "*", *(column for measure in measures for column in _to_base_1000(measure))
        )
        .withColumn(
            "place",
            F.expr(
                f"explode(IF(coalesce({top_limbs}) IS NULL, array(0), {limb_indices}))"
            ),
        )
        .groupBy(*group_keys, "place")
        .agg(
            *(
                F.expr(
                    f"coalesce(sum({_extract_limb(name)} * {WEIGHT_COLUMN}), 0) AS {name}"
                )
                for name in measures
            ),
            *(metric.alias(name) for name, metric in native_metrics.items()),
        )
    )
    # Every row has limb 0, so the native aggregates are complete there. Doubles span only about 220 limbs.
    grouped = limb_sums.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(F.struct("place", *measures))).alias("parts"),
        *(
            F.expr(f"max(IF(place = 0, {name}, NULL)) AS {name}")
            for name in native_metrics
        ),
    )
    signs = {
        f"{measure}_sign": F.expr(
            f"IF({_propagate_carries(measure, '1', '0')}[0] < 0, -1, 1)"
        )
        for measure in measures
    }
    rounded_metrics = {
        name: _round_metric(metric) for name, metric in exact_metrics.items()
    }
    return (
        grouped.withColumns(signs)
        .withColumns(rounded_metrics)
        .select(*group_keys, *metrics)
    )
