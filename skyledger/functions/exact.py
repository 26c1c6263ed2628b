"""Counts, sums, means and percentages in decimal arithmetic, weighted by the `copies` column.

Floating-point sums depend on row order, so a mean on a rounding boundary could change between
runs. These aggregates are deterministic regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_COLUMN = "copies"


def ensure_weight_column(df: DataFrame) -> DataFrame:
    """Add the `copies` column that the weighted aggregates require, with a weight of 1, if it is missing."""
    return (
        df
        if WEIGHT_COLUMN in df.columns
        else df.withColumn(WEIGHT_COLUMN, F.lit(1).cast("long"))
    )


def _values_where(column: str, condition: Column | None) -> Column:
    return F.col(column) if condition is None else F.when(condition, F.col(column))


def row_count(condition: Column | None = None) -> Column:
    """Return the weighted count of rows matching `condition`."""
    return F.zeroifnull(F.sum(_values_where(WEIGHT_COLUMN, condition)))


def hundredths(value: Column) -> Column:
    """Convert a value with at most two decimal places to integer hundredths."""
    return F.rint(value.cast("double") * 100).cast("long")


def total(measure: str, condition: Column | None = None) -> Column:
    """Return the weighted sum of a measure with at most two decimal places, over rows matching `condition`."""
    return (
        F.sum(hundredths(_values_where(measure, condition)) * F.col(WEIGHT_COLUMN))
        * F.expr("0.01")
    ).cast("decimal(18,2)")


def count_non_null(measure: str, condition: Column | None = None) -> Column:
    """Return the weighted count of non-null values in rows matching `condition`."""
    return row_count(_values_where(measure, condition).isNotNull())


def mean(measure: str, condition: Column | None = None) -> Column:
    """Return the weighted mean to 22 decimal places, enough to round, sort and subtract means without error."""
    return F.try_divide(total(measure, condition), count_non_null(measure, condition))


def subtotals(*measures: str) -> list[Column]:
    """Return the partial aggregates `<measure>_total` and `<measure>_readings`, which are additive, unlike means."""
    return [
        *(total(measure).alias(f"{measure}_total") for measure in measures),
        *(count_non_null(measure).alias(f"{measure}_readings") for measure in measures),
    ]


def sum_of_counts(count_column: str, condition: Column | None = None) -> Column:
    """Sum a count column over rows matching `condition`, returning 0 if none match."""
    return F.zeroifnull(F.sum(_values_where(count_column, condition)))


def mean_of_subtotals(measure: str, condition: Column | None = None) -> Column:
    """Compute `mean` from the partial aggregates produced by `subtotals`."""
    measure_sum = F.sum(_values_where(f"{measure}_total", condition)).cast(
        "decimal(18,2)"
    )
    return F.try_divide(measure_sum, sum_of_counts(f"{measure}_readings", condition))


def means_of_subtotals(places: int, **measures: str) -> list[Column]:
    """Return the rounded `mean_of_subtotals` of each measure, aliased to its keyword name."""
    return [
        round_half_up(mean_of_subtotals(measure), places).alias(name)
        for name, measure in measures.items()
    ]


def mean_of_rounded(column: str, condition: Column | None = None) -> Column:
    """Return the unweighted mean of doubles already rounded to at most two decimal places."""
    values = _values_where(column, condition)
    return F.try_divide(F.sum(values.cast("decimal(18,2)")), F.count(values))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return one count as a percentage of another, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("decimal(16,0)") * 100, denominator)


def round_half_up(value: Column, places: int) -> Column:
    """Round half away from zero and cast to double."""
    return F.round(value, places).cast("double")


def finite_or_null(measure: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"IF(abs({measure}) < double('infinity'), {measure}, NULL)")
