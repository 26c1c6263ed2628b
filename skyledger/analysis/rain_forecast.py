"""Next-day rain probability from a two-state Markov chain per location (Gabriel and Neumann, 1962).

Rain is autocorrelated, so the best cheap predictor is whether it rained today, followed by the season. The
chain is fitted from transition counts, which takes one pass and gives the same model under any partitioning.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.weather import (
    LOCATION,
    LOCATION_DAY_KEY,
    PRECIPITATION,
    is_rainy,
)
from skyledger.storage.scratch import materialize

BACKTEST_START_DATE = date(2023, 1, 1)

# Observation weights, indexed by distance (0 to 6 calendar months) from the month being predicted.
_MONTH_WEIGHTS = [20, 15, 8, 3, 1, 1, 1]

# Weight of the prior (the rate pooled over all locations), which dominates for locations with little or no history.
_POOLED_WEIGHT = 100

_STATE_KEY = (*LOCATION, "rained_before", "month")


def build_transitions(readings: DataFrame) -> DataFrame:
    """Return the `rained_before` and `rained` states for each pair of consecutive days with precipitation readings."""
    location_window = Window.partitionBy(*LOCATION).orderBy("date_key")
    is_consecutive = F.lag("date_key").over(location_window) == F.date_sub(
        "date_key", 1
    )
    return (
        readings.filter(F.isnotnull(PRECIPITATION))
        .select(*LOCATION_DAY_KEY, is_rainy().alias("rained"))
        .withColumn(
            "rained_before",
            F.when(is_consecutive, F.lag("rained").over(location_window)),
        )
        .dropna(subset="rained_before")
    )


def predict_rain(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Predict `rain_probability` for the transitions in `test_df`, fitting only on those in `train_df`."""
    counts = train_df.groupBy(
        *LOCATION, "rained_before", F.month("date_key").alias("seen_in")
    ).agg(F.count("*").alias("days"), F.count_if("rained").alias("wet_days"))
    weight = F.lit(_MONTH_WEIGHTS)[
        F.expr("least(abs(month - seen_in), 12 - abs(month - seen_in))")
    ]
    seasonal_counts = (
        counts.withColumn("month", F.expr("explode(sequence(1, 12))"))
        .groupBy(*_STATE_KEY)
        .agg(
            *(F.sum(weight * F.col(name)).alias(name) for name in ("days", "wet_days"))
        )
    )
    # Safe to broadcast: at most two rows, one per value of `rained_before`.
    pooled_rates = F.broadcast(
        counts.groupBy("rained_before").agg(
            F.expr("sum(wet_days) / sum(days) AS pooled_rate")
        )
    )
    prior = F.coalesce("pooled_rate", F.lit(0.5)) * _POOLED_WEIGHT
    probability = (F.zeroifnull("wet_days") + prior) / (
        F.zeroifnull("days") + _POOLED_WEIGHT
    )
    return (
        test_df.withColumn("month", F.month("date_key"))
        .join(seasonal_counts, list(_STATE_KEY), "left")
        .join(pooled_rates, "rained_before", "left")
        .select(*LOCATION_DAY_KEY, "rained", probability.alias("rain_probability"))
    )


def backtest(
    readings: DataFrame, test_start_date: date = BACKTEST_START_DATE
) -> DataFrame:
    """Train on current readings before `test_start_date`, and return predictions and actuals from that date on."""
    transitions = materialize(build_transitions(readings))
    is_test = F.col("date_key") >= test_start_date
    return predict_rain(transitions.filter(~is_test), transitions.filter(is_test))
