"""Per-group least-squares regression computed from Spark aggregates, without collecting any group's rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _eliminate(matrix_df: DataFrame, pivot: int, size: int) -> DataFrame:
    """Apply one Gauss-Jordan elimination step. Matrix entry (i, j) is stored in column `c<i>_<j>`."""
    entries = {}
    for column in range(pivot + 1, size):
        ratio = f"coalesce(try_divide(c{pivot}_{column}, c{pivot}_{pivot}), 0)"
        for row in range(size):
            entries[f"c{row}_{column}"] = (
                ratio if row == pivot else f"c{row}_{column} - c{row}_{pivot} * {ratio}"
            )
    return matrix_df.withColumns(
        {name: F.expr(entry) for name, entry in entries.items()}
    )


def fit_least_squares(
    df: DataFrame,
    group_cols: Sequence[str],
    target: Column,
    features: Mapping[str, Column],
) -> DataFrame:
    """Regress `target` on an intercept and a small number of non-null `features` for each group.

    Returns each group's row count (`rows`), `intercept`, one coefficient named after each feature, and `rmse`.
    Covariances are computed in a single pass, then elimination on those columns solves all groups at once.
    A feature that is constant within a group gets a coefficient of 0.
    """
    variables = [*features.values(), target]
    indices = range(len(variables))
    target_idx = len(features)
    matrix_df = (
        df.select(
            *group_cols, *(value.alias(f"x{i}") for i, value in enumerate(variables))
        )
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("rows"),
            *(F.expr(f"avg(x{i}) AS mean{i}") for i in indices),
            *(
                F.expr(f"covar_pop(x{min(i, j)}, x{max(i, j)}) AS c{i}_{j}")
                for i in indices
                for j in indices
            ),
        )
    )
    for pivot in range(target_idx):
        matrix_df = _eliminate(matrix_df, pivot, len(variables))
    mean_contribution = " + ".join(
        f"c{i}_{target_idx} * mean{i}" for i in range(target_idx)
    )
    return matrix_df.selectExpr(
        *group_cols,
        "rows",
        f"mean{target_idx} - ({mean_contribution}) AS intercept",
        *(f"c{i}_{target_idx} AS {name}" for i, name in enumerate(features)),
        f"sqrt(greatest(c{target_idx}_{target_idx}, 0)) AS rmse",
    )
