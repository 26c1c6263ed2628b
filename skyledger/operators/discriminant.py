"""Linear discriminant analysis (Fisher, 1936): a classifier trained in a single aggregation."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Regularisation added to each standardised feature's variance, so small or collinear training sets can still be fit.
_SHRINKAGE = 0.01


def fit_discriminant(
    training_data: DataFrame, label_col: str, feature_cols: Sequence[str]
) -> Column:
    """Fit an LDA classifier and return an expression that predicts the string label, or null without training data.

    Features must be non-null and standardised. The prediction is the class with the nearest mean by Mahalanobis
    distance, using the pooled within-class covariance. Only one row of moments per class is collected to the driver.
    """
    class_stats = sorted(
        training_data.groupBy(label_col)
        .agg(
            F.count("*"),
            F.array(*map(F.avg, feature_cols)),
            F.expr(
                f"array({', '.join(f'covar_pop({a}, {b})' for a in feature_cols for b in feature_cols)})"
            ),
        )
        .collect()
    )
    if not class_stats:
        return F.lit(None).cast("string")
    labels, counts, means, covariances = zip(*class_stats)
    pooled_covariance = np.average(covariances, axis=0, weights=counts).reshape(
        len(feature_cols), -1
    )
    precision = np.linalg.inv(
        pooled_covariance + _SHRINKAGE * np.eye(len(feature_cols))
    )

    def score_class(label: str, mean: Sequence[float]) -> Column:
        weights = precision @ mean
        score = " + ".join(
            f"{weight}D * {feature}" for weight, feature in zip(weights, feature_cols)
        )
        return F.struct(
            (F.expr(score) - float(weights @ mean) / 2).alias("score"),
            F.lit(label).alias("name"),
        )

    return F.array_max(F.array(*map(score_class, labels, means)))["name"]
