"""Row-level column expressions for text and the arrays derived from it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of non-whitespace characters.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.size(extract_matches(text, pattern)).cast("long")


def deterministic_uniform(*values: Column) -> Column:
    """Hash the values to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark otherwise re-evaluates an expression at every reference, and for every element when it is used in a lambda.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(start: Column, end: Column) -> Column:
    """Return the integers in [start, end), or an empty array if `end <= start`."""
    return F.when(end > start, F.sequence(start, end - 1)).otherwise(F.array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under an associative operation.

    Each pass doubles the stride (Hillis-Steele), so the cost is O(n log n) rather than the O(n^2) of repeated appends.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    passes = index_range(F.lit(0), F.length(F.bin(F.size(values))))
    return F.aggregate(
        F.transform(passes, lambda exponent: F.pow(F.lit(2), exponent).cast("int")),
        values,
        scan_step,
    )
