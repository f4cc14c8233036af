"""Per-group linear regressions fitted from a single aggregation.

Only means and covariances are shuffled. Each group's normal equations are then solved within one
row, by Gauss-Jordan elimination on the ``cell_<row>_<column>`` columns. Variables are indexed from
0, with the target last.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# A feature is collinear if earlier ones leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10
# Variance below this fraction of the squared mean is treated as floating-point noise.
_ZERO_VARIANCE_TOLERANCE = 1e-24


def fit_least_squares(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    by: Sequence[str],
    ridge: float = 0.0,
) -> DataFrame:
    """Return ``row_count``, ``intercept``, each ``<feature>_coef`` and ``r_squared`` per group.

    Estimates are null if there is no unique solution; ``r_squared`` is also null if the target is
    constant. ``ridge`` is the L2 penalty on the coefficients.
    """
    n = len(features)
    moments = df.groupBy(*by).agg(*_moment_aggregates([*features, target]))
    fits = moments.selectExpr(*moments.columns, *_build_normal_equations(n, ridge))
    for pivot in range(n):
        fits = fits.selectExpr(*moments.columns, *_eliminate(pivot, n))

    explained_mean = " + ".join(f"cell_{i}_{n} * mean_{i}" for i in range(n))
    return fits.selectExpr(
        *by,
        "row_count",
        f"mean_{n} - ({explained_mean}) AS intercept",
        *(f"cell_{i}_{n} AS {name}_coef" for i, name in enumerate(features)),
        f"1 - cell_{n}_{n} / {_null_if_negligible(f'cov_{n}_{n}', n)} AS r_squared",
    )


def _moment_aggregates(variables: Sequence[str]) -> list[Column]:
    moments = ["count(*) AS row_count"]
    for i, name in enumerate(variables):
        moments.append(f"avg({name}) AS mean_{i}")
        for j, other in enumerate(variables[i:], start=i):
            moments.append(f"covar_pop({name}, {other}) AS cov_{i}_{j}")
    return [expr(moment) for moment in moments]


def _build_normal_equations(num_features: int, ridge: float) -> list[str]:
    """Build SQL for the full covariance matrix, with the ridge penalty on the feature diagonal."""
    exprs = []
    for i in range(num_features + 1):
        for j in range(num_features + 1):
            penalty = f" + {ridge}D / row_count" if i == j != num_features else ""
            exprs.append(f"cov_{min(i, j)}_{max(i, j)}{penalty} AS cell_{i}_{j}")
    return exprs


def _eliminate(pivot: int, num_features: int) -> list[str]:
    """Build one elimination step for cells right of ``pivot``; null if its feature is collinear."""
    exprs = []
    for j in range(pivot + 1, num_features + 1):
        scaled = (
            f"cell_{pivot}_{j} / {_null_if_negligible(f'cell_{pivot}_{pivot}', pivot)}"
        )
        for i in range(num_features + 1):
            value = (
                scaled if i == pivot else f"cell_{i}_{j} - cell_{i}_{pivot} * {scaled}"
            )
            exprs.append(f"{value} AS cell_{i}_{j}")
    return exprs


def _null_if_negligible(variance: str, i: int) -> str:
    tol = f"{_COLLINEARITY_TOLERANCE} * cov_{i}_{i} + {_ZERO_VARIANCE_TOLERANCE} * mean_{i} * mean_{i}"
    return f"if({variance} > {tol}, {variance}, NULL)"
