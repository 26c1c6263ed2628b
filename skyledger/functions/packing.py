"""Bit-packing of the three daily measures into one long, which compresses far better in a shuffle than three columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.exact import hundredths
from skyledger.functions.weather import MEASURES

_FIELD_BITS = 21
_FIELD_OFFSET = 2 ** (_FIELD_BITS - 1)
_FIELD_NULL = 2**_FIELD_BITS - 1
_SHIFTS = {
    measure: index * _FIELD_BITS for index, measure in enumerate(reversed(MEASURES))
}


def pack_measures() -> Column:
    """Pack the staged `MEASURES` (scale 2, precision at most 6) into a long that preserves sort order, nulls last."""
    return sum(
        F.shiftleft(
            F.coalesce(hundredths(F.col(measure)) + _FIELD_OFFSET, F.lit(_FIELD_NULL)),
            shift,
        )
        for measure, shift in _SHIFTS.items()
    )


def unpack_measures(packed_column: str, schema: StructType) -> dict[str, Column]:
    """Unpack the output of `pack_measures`, casting each measure to its type in `schema`."""

    def unpack_measure(measure: str) -> Column:
        field_expr = (
            f"int(shiftright({packed_column}, {_SHIFTS[measure]}) & {_FIELD_NULL})"
        )
        return F.expr(
            f"(nullif({field_expr}, {_FIELD_NULL}) - {_FIELD_OFFSET}) * 0.01"
        ).cast(schema[measure].dataType)

    return {measure: unpack_measure(measure) for measure in MEASURES}
