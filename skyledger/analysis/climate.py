"""Climate types learned from observed weather, in place of a hand-kept zone per country."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import count_non_null, total, ensure_weight_column
from skyledger.functions.weather import (
    MAX_TEMP,
    LOCATION,
    MIN_TEMP,
    PRECIPITATION,
    is_rainy,
)
from skyledger.operators.concurrency import run_concurrently
from skyledger.operators.discriminant import fit_discriminant
from skyledger.storage.scratch import materialize

CLUSTER_FEATURES = ("mean_max", "swing", "mean_precip")
ZONE_FEATURES = ("warmth", "swing", "daily_range", "log_rain", "wet_share", "wet_swing")

# A location is classified once it has a year of days, and every fifth labelled one is held out.
MIN_DAYS = 365
HOLDOUT_INTERVAL = 5

# The tasks of a k-means fit. The seeded start depends on their number, so it never follows the data.
FIT_PARTITIONS = 16


def _standardise_features(
    rows: DataFrame, features: Sequence[str]
) -> dict[str, Column]:
    """Each feature on the scale of these rows. A constant or missing feature becomes 0."""
    moments = (
        F.struct(F.avg(name), F.stddev_pop(name), F.min(name) < F.max(name))
        for name in features
    )
    return {
        name: (
            F.coalesce((F.col(name) - centre) / spread, F.lit(0.0))
            if varies
            else F.lit(0.0)
        )
        for name, (centre, spread, varies) in zip(features, rows.agg(*moments).first())
    }


def _repartition_deterministically(rows: DataFrame, partitions: int) -> DataFrame:
    """Locations partitioned and ordered by their keys alone, so that a seeded fit is repeatable."""
    return rows.repartition(partitions, *LOCATION).sortWithinPartitions(*LOCATION)


def climate_profiles(readings: DataFrame) -> DataFrame:
    """Mean high, its swing between the warmest and the coldest month, and mean rainfall per location.

    A location needs highs in all twelve months and some rainfall reading.
    """
    per_month = ensure_weight_column(readings).groupBy(*LOCATION, F.month("date_key"))
    months = per_month.agg(
        total(MAX_TEMP).alias("high_total"),
        count_non_null(MAX_TEMP).alias("highs"),
        total(PRECIPITATION).alias("rain_total"),
        count_non_null(PRECIPITATION).alias("rain_readings"),
    )
    monthly_high = F.expr("try_divide(double(high_total), highs)")
    profiles = months.groupBy(*LOCATION).agg(
        F.count(monthly_high).alias("months"),
        F.expr("try_divide(double(sum(high_total)), sum(highs)) AS mean_max"),
        (F.max(monthly_high) - F.min(monthly_high)).alias("swing"),
        F.expr(
            "try_divide(double(sum(rain_total)), sum(rain_readings)) AS mean_precip"
        ),
    )
    return profiles.filter("months = 12 AND mean_precip IS NOT NULL").drop("months")


def climate_clusters(
    readings: DataFrame,
    clusters: int = 6,
    restarts: int = 3,
    partitions: int = FIT_PARTITIONS,
) -> DataFrame:
    """The `climate_profiles` with a `cluster_id` from k-means, numbered from the coldest type up.

    K-means can settle in a poor optimum, so the best of several seeded `restarts` is kept. The same
    locations and number of `partitions` give the same clusters on any cluster.
    """
    profiles = materialize(climate_profiles(readings))
    count = profiles.select(*CLUSTER_FEATURES).distinct().count()
    if count < 2:
        return profiles.withColumn("cluster_id", F.lit(0))
    scores = _standardise_features(profiles, CLUSTER_FEATURES).values()
    points = profiles.withColumn("features", array_to_vector(F.array(*scores)))
    laid_out = _repartition_deterministically(points, partitions)
    fits = run_concurrently(
        readings.sparkSession,
        lambda seed: KMeans(k=clusters, seed=seed, maxIter=100).fit(laid_out),
        range(restarts),
    )
    best = min(fits, key=lambda fit: round(fit.summary.trainingCost / count, 9))
    centres = [tuple(centre) for centre in best.clusterCenters()]
    by_warmth = F.lit([sorted(centres).index(centre) for centre in centres])
    return best.transform(points).select(
        *profiles.columns, by_warmth[F.col("prediction")].alias("cluster_id")
    )


def zone_features(days: DataFrame) -> DataFrame:
    """What tells climate zones apart, and the number of distinct `days`, per location of cleaned weather.

    Means are taken per month, then per calendar month and then over the year, so that neither repeated rows
    nor an uneven number of seasons tilt them.
    """

    def average(measure: str) -> Column:
        return F.try_divide(total(measure).cast("double"), count_non_null(measure))

    per_month = ensure_weight_column(days).groupBy(
        *LOCATION, F.trunc("date_key", "month").alias("month")
    )
    months = per_month.agg(
        F.expr("bit_count(bit_or(shiftleft(1L, day(date_key)))) AS days"),
        average(MAX_TEMP).alias("high"),
        average(MIN_TEMP).alias("low"),
        average(PRECIPITATION).alias("rain"),
        F.try_divide(F.count_if(is_rainy()), count_non_null(PRECIPITATION)).alias(
            "wet"
        ),
    )
    normals = months.groupBy(*LOCATION, F.month("month")).agg(
        F.sum("days").alias("days"),
        *(F.avg(name).alias(name) for name in ("high", "low", "rain", "wet"))
    )
    return normals.groupBy(*LOCATION).agg(
        F.expr("sum(days) AS days"),
        F.expr("avg(high) AS warmth"),
        F.expr("max(high) - min(high) AS swing"),
        F.expr("avg(high - low) AS daily_range"),
        F.expr("log1p(avg(rain)) AS log_rain"),
        F.expr("avg(wet) AS wet_share"),
        F.expr("stddev_pop(wet) AS wet_swing"),
    )


def classify_zones(
    days: DataFrame, location_dimension: DataFrame, country_zones: DataFrame
) -> DataFrame:
    """Predict every location's climate zone from its weather alone, by linear discriminant analysis.

    `split` tells the locations that the model learned from ('train') from those held out to score it
    ('test') and those whose country has no zone ('unknown').
    """
    split = (
        F.when(F.isnull("known_zone"), "unknown")
        .when(F.col("location_id") % HOLDOUT_INTERVAL == 0, "test")
        .otherwise("train")
    )
    places = materialize(
        zone_features(days)
        .filter(F.col("days") >= MIN_DAYS)
        .join(
            location_dimension.selectExpr(
                "location_id", "city_name AS city", "country_code"
            ),
            list(LOCATION),
        )
        .join(
            country_zones.selectExpr("country_code", "climate_zone AS known_zone"),
            "country_code",
            "left",
        )
        .withColumn("split", split)
    )
    is_example = F.col("split") == "train"
    places = places.withColumns(
        _standardise_features(places.filter(is_example), ZONE_FEATURES)
    )
    predicted = fit_discriminant(places.filter(is_example), "known_zone", ZONE_FEATURES)
    return places.select(
        "location_id",
        F.col("city").alias("city_name"),
        "country_code",
        "split",
        "known_zone",
        predicted.alias("predicted_zone"),
    )
