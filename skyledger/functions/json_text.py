"""Strict parsing of JSON response bodies."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# The field name is random so that a payload cannot spoof the envelope it is parsed in.
_SENTINEL = f"seal_{uuid4().hex}"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once however often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def parse_document(text: Column, schema: str) -> Column:
    """Parse `text` as JSON, returning null unless it is exactly one value that matches `schema`.

    On its own, `from_json` returns partial results for truncated input and ignores anything after the
    first value. Wrapping the input in an envelope detects both cases: the envelope has exactly its
    two expected fields only if the input is not truncated and has no unmatched closing bracket.
    """
    envelope = F.from_json(
        F.concat(
            F.lit(f'{{"{_SENTINEL}":{{"{_SENTINEL}":['),
            text,
            F.lit(f'],"{_SENTINEL}_end":[]}}}}'),
        ),
        f"{_SENTINEL} map<string, array<{schema}>>, unreadable string",
        _STRICT_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        values = F.get(F.map_values(parsed[_SENTINEL]), 0)
        is_valid = (
            F.map_keys(parsed[_SENTINEL]) == F.lit([_SENTINEL, f"{_SENTINEL}_end"])
        ) & parsed["unreadable"].isNull()
        return F.when(is_valid & (F.array_size(values) == 1), F.get(values, 0))

    return evaluate_once(envelope, unwrap)
