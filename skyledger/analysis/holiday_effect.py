"""Weather differences between holidays and regular days, under increasingly strict controls. Results are unrounded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.analysis.trends import year_over_year_change
from skyledger.functions.exact import (
    WEIGHT_COLUMN,
    count_non_null,
    hundredths,
    mean,
    row_count,
    total,
    ensure_weight_column,
)
from skyledger.functions.weather import MAX_TEMP, LOCATION, PRECIPITATION
from skyledger.operators.fixed_effects import fit_two_way_fixed_effects

# Critical t value for a two-sided test at the 5% significance level.
T_CRITICAL_VALUE = 1.96


def _holiday_mean_diff(measure: str) -> Column:
    """Return an aggregate expression for the holiday mean minus the regular-day mean."""
    return mean(measure, F.col("is_holiday")) - mean(measure, ~F.col("is_holiday"))


def _day_counts() -> list[Column]:
    return [
        row_count(F.col("is_holiday")).alias("holiday_days"),
        row_count(~F.col("is_holiday")).alias("regular_days"),
    ]


def compute_yearly_effect(fact: DataFrame) -> DataFrame:
    """Compute the holiday effect on highs and precipitation per location and year, and its year-over-year change."""
    by_year = ensure_weight_column(fact).groupBy(*LOCATION, "year")
    yearly_effects = by_year.agg(
        *_day_counts(),
        _holiday_mean_diff(MAX_TEMP).cast("double").alias("temp_diff"),
        _holiday_mean_diff(PRECIPITATION).cast("double").alias("precip_diff"),
    )
    return yearly_effects.withColumns(
        {
            f"{metric}_change": year_over_year_change(metric)
            for metric in ("temp_diff", "precip_diff")
        }
    )


def compute_season_adjusted_effect(fact: DataFrame) -> DataFrame:
    """Compute each location's unadjusted and seasonally adjusted holiday effect on highs and precipitation.

    Holidays cluster in certain months, so seasonality alone makes them look warmer or colder. The adjusted effect
    compares each holiday with regular days in the same calendar month; months with no regular days are excluded.
    """
    is_holiday = F.col("is_holiday")

    def aggregate_measure(measure: str) -> Column:
        return F.struct(
            F.lit(measure).alias("measure"),
            total(measure, is_holiday).cast("double").alias("holiday_total"),
            count_non_null(measure, is_holiday).alias("holidays"),
            total(measure, ~is_holiday).cast("double").alias("regular_total"),
            count_non_null(measure, ~is_holiday).alias("regulars"),
        )

    monthly_totals = (
        ensure_weight_column(fact)
        .groupBy(*LOCATION, "month")
        .agg(
            F.array(
                aggregate_measure(MAX_TEMP), aggregate_measure(PRECIPITATION)
            ).alias("sums")
        )
        .select(*LOCATION, F.inline("sums"))
    )
    compared_days = F.expr("sum(IF(regulars > 0, holidays, 0))")
    total_deviation = F.expr(
        "sum(holiday_total - holidays * try_divide(regular_total, regulars))"
    )
    unadjusted_diff = F.expr(
        "try_divide(sum(holiday_total), sum(holidays)) - try_divide(sum(regular_total), sum(regulars))"
    )
    return monthly_totals.groupBy(*LOCATION, "measure").agg(
        compared_days.alias("compared_days"),
        unadjusted_diff.alias("plain_diff"),
        F.try_divide(total_deviation, compared_days).alias("adjusted_diff"),
    )


def compute_significance(fact: DataFrame) -> DataFrame:
    """Run Welch's t-test on holiday versus regular-day highs for every location with at least two readings of each."""

    def squared_std_error(condition: Column) -> Column:
        """Return sample variance divided by sample size. Integer arithmetic gives exactly 0 for identical readings."""
        highs = hundredths(F.when(condition, F.col(MAX_TEMP)))
        count = row_count(condition)
        sum_highs = F.sum(highs * F.col(WEIGHT_COLUMN)).cast("decimal(19,0)")
        sum_squares = F.sum(
            (highs * highs).cast("decimal(11,0)") * F.col(WEIGHT_COLUMN)
        )
        variance_numerator = (count * sum_squares - sum_highs * sum_highs).cast(
            "double"
        ) / 100**2
        return F.try_divide(variance_numerator, F.pow(count, 2) * (count - 1))

    is_holiday = F.col("is_holiday")
    return (
        ensure_weight_column(fact.filter(F.isnotnull(MAX_TEMP)))
        .groupBy(*LOCATION)
        .agg(
            *_day_counts(),
            _holiday_mean_diff(MAX_TEMP).cast("double").alias("temp_diff"),
            F.sqrt(
                squared_std_error(is_holiday) + squared_std_error(~is_holiday)
            ).alias("std_error"),
        )
        .filter("holiday_days >= 2 AND regular_days >= 2")
        .withColumn("t_value", F.try_divide("temp_diff", "std_error"))
        .withColumn(
            "is_significant",
            F.coalesce(F.abs("t_value") >= T_CRITICAL_VALUE, F.lit(False)),
        )
    )


def compute_controlled_effect(fact: DataFrame) -> DataFrame:
    """Estimate each country's holiday effect on highs in degrees Celsius, with city-month and year fixed effects."""
    # Integer hundredths sum exactly as doubles, so the fit does not depend on row order.
    readings = fact.filter(F.isnotnull(MAX_TEMP)).withColumn(
        "hundredths", hundredths(F.col(MAX_TEMP))
    )
    return fit_two_way_fixed_effects(
        readings, "country_code", ["city", "month"], "year", "is_holiday", "hundredths"
    ).selectExpr(
        "country_code",
        "rows AS readings",
        "flagged AS holiday_rows",
        "effect / 100 AS holiday_effect",
        "rmse / 100 AS rmse",
    )
