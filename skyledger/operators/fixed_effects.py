"""Estimate the effect of a binary flag in panel data with unit and period fixed effects, for any number of units.

Demeaning within each unit absorbs the unit effects (the Frisch-Waugh-Lovell theorem). Each group then reduces to
a small Gram matrix over its periods, the flag and the target. Tasks compute partial matrices for their units, and
the summed matrix is solved directly, without iteration.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import WEIGHT_COLUMN, ensure_weight_column

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matrix terms are indexed by period. These sentinels make the flag and the target sort after every period.
_FLAG_TERM = 2**31 - 2
_TARGET_TERM = 2**31 - 1

# Sufficient statistics for one (unit, period) cell.
_CELL_FIELDS = (
    "period",
    *(
        f"sum({WEIGHT_COLUMN} * {term})"
        for term in (1, "flag", "target", "flag * target", "target * target")
    ),
)

# A residual sum of squares below this fraction of the target's within-unit sum of squares is rounding noise.
_TOLERANCE = 1e-12


def _compute_partial_gram_matrix(unit_cells: pd.Series) -> pd.DataFrame:
    """Compute these units' contribution to each entry (`i`, `j`), both raw (`plain`) and demeaned (`centred`)."""
    unit_index = np.repeat(
        np.arange(len(unit_cells)), unit_cells.map(len) // len(_CELL_FIELDS)
    )
    periods, row_counts, flag_counts, target_sums, flag_target_sums, target_sq_sums = (
        np.concatenate(unit_cells.values).reshape(-1, len(_CELL_FIELDS)).T
    )
    unique_periods, period_index = np.unique(periods, return_inverse=True)
    terms = np.array([*unique_periods, _FLAG_TERM, _TARGET_TERM], dtype="int32")

    gram = np.diag(
        [
            *np.bincount(period_index, row_counts),
            flag_counts.sum(),
            target_sq_sums.sum(),
        ]
    )
    gram[-2, :-2] = gram[:-2, -2] = np.bincount(period_index, flag_counts)
    gram[-1, :-1] = gram[:-1, -1] = [
        *np.bincount(period_index, target_sums),
        flag_target_sums.sum(),
    ]

    unit_sums = np.zeros((len(unit_cells), len(terms)))
    unit_sums[unit_index, period_index] = row_counts
    unit_sums[:, -2] = np.bincount(unit_index, flag_counts)
    unit_sums[:, -1] = np.bincount(unit_index, target_sums)
    centred_gram = gram - unit_sums.T @ (
        unit_sums / np.bincount(unit_index, row_counts)[:, None]
    )

    i, j = np.meshgrid(terms, terms, indexing="ij")
    return pd.DataFrame(
        {
            "i": i.ravel(),
            "j": j.ravel(),
            "plain": gram.ravel(),
            "centred": centred_gram.ravel(),
        }
    )


def _compute_cross_products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for panel, unit_cells in batch.groupby("panel")["cells"]:
            yield _compute_partial_gram_matrix(unit_cells).assign(panel=panel)


def _solve(entries: pd.DataFrame) -> pd.DataFrame:
    """Solve one group by Gaussian elimination of the period terms and then the flag, skipping collinear terms."""
    matrix = (
        entries.pivot(index="i", columns="j", values="centred")
        .fillna(0)
        .to_numpy(copy=True)
    )
    *period_counts, flag_count, _ = entries[entries["i"] == entries["j"]].sort_values(
        "i"
    )["plain"]
    flag_index = len(matrix) - 2
    within_ss = matrix[-1, -1]
    effect = None

    # After eliminating earlier terms, an indicator term's pivot is either 0 or at least 1 / (2 * periods).
    min_pivot = 1 / (4 * len(matrix))
    for term in range(flag_index + 1):
        if matrix[term, term] > min_pivot:
            slopes = matrix[term] / matrix[term, term]
            effect = slopes[-1] if term == flag_index else None
            matrix -= np.outer(matrix[:, term], slopes)

    row_count = int(sum(period_counts))
    residual_ss = (
        matrix[-1, -1] if matrix[-1, -1] > _TOLERANCE * abs(within_ss) else 0.0
    )
    return pd.DataFrame(
        [
            (
                entries["panel"].iloc[0],
                row_count,
                int(flag_count),
                effect,
                np.sqrt(residual_ss / row_count),
            )
        ]
    )


def fit_two_way_fixed_effects(
    df: DataFrame,
    group_col: str,
    unit_cols: Sequence[str],
    period_col: str,
    flag_col: str,
    target_col: str,
) -> DataFrame:
    """Regress `target_col` on `flag_col` with unit and period fixed effects, separately for each group.

    `group_col` must be a non-null string and `period_col` a low-cardinality integer, such as the year, so that each
    unit reduces to one short array of sums. Returns each group's `rows` and `flagged` counts, the flag's `effect`
    (null if it is not identified) and the `rmse`.
    """
    terms = {
        "panel": group_col,
        "period": period_col,
        "flag": f"int({flag_col})",
        "target": f"double({target_col})",
    }
    variables = ensure_weight_column(df).selectExpr(
        *unit_cols,
        WEIGHT_COLUMN,
        *(f"{term} AS {name}" for name, term in terms.items()),
    )
    cells = variables.groupBy("panel", *unit_cols, "period").agg(
        F.expr(f"array({', '.join(_CELL_FIELDS)}) AS cell")
    )
    return (
        cells.groupBy("panel", *unit_cols)
        .agg(F.flatten(F.collect_list("cell")).alias("cells"))
        .select("panel", "cells")
        .sortWithinPartitions("panel")
        .mapInPandas(
            _compute_cross_products,
            "i int, j int, plain double, centred double, panel string",
        )
        .groupBy("panel", "i", "j")
        .agg(F.sum("plain").alias("plain"), F.sum("centred").alias("centred"))
        .groupBy("panel")
        .applyInPandas(
            _solve,
            f"{group_col} string, rows long, flagged long, effect double, rmse double",
        )
    )
