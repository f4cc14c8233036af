"""Two-way fixed effects regression of monthly volume on per-channel call flags.

This is least squares with a dummy for every prescriber and every month, solved exactly without
building the dummies (the Frisch-Waugh-Lovell theorem). Spark absorbs the prescriber effects by
demeaning within each prescriber. The remaining linear system has one unknown per calendar month,
regardless of the number of prescribers, and is solved with the conjugate gradient method.
"""

from collections.abc import Callable, Iterable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    unix_date,
)

from rxfield.measures import (
    CHANNEL_CALLS,
    channel_call_counts,
    volume_per_month,
    with_call_month,
)
from rxfield.operators.matrix_sums import sum_matrices
from rxfield.schemas import BIGINT, CHANNELS, DOUBLE, STRING, build_schema
from rxfield.sources.scratch import materialise
from rxfield.sources.tables import create_small_df

_VARIABLES = [*CHANNEL_CALLS, "trx"]
# A flag is collinear if the other terms explain all but this fraction of its sum of squares.
_RANK_TOLERANCE = 1e-9
_SOLVER_TOLERANCE = 1e-11


class _Moments(NamedTuple):
    """Aggregates of the demeaned panel. The first three fields have one entry per month."""

    months: np.ndarray
    row_counts: np.ndarray
    sums: np.ndarray
    flagged: np.ndarray
    cross_products: np.ndarray


def fit_channel_effects(calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Estimate each channel's effect on monthly TRx and count its prescriber-months with a call.

    The effect is null if the channel's call flag is collinear with the other terms.
    """
    panel = materialise(_build_demeaned_panel(calls, rx))
    moments = _compute_monthly_moments(panel)
    if moments is None:
        rows = [(channel, 0, None) for channel in CHANNELS]
    else:
        explained_gram = moments.sums.T @ _fit_month_effects(panel, moments)
        effects = _solve_coefficients(
            moments.cross_products - explained_gram, moments.flagged
        )
        rows = zip(CHANNELS, moments.flagged.tolist(), effects, strict=True)
    schema = build_schema(channel=STRING, flagged_months=BIGINT, effect_trx=DOUBLE)
    return create_small_df(rx.sparkSession, rows, schema)


def _build_demeaned_panel(calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Build a prescriber-month panel of raw call flags, demeaned flags and demeaned volume."""
    call_counts = (
        with_call_month(calls).groupBy("hcp_id", "month").agg(*channel_call_counts())
    )
    flags = {name: expr(f"if({name} > 0, 1, 0)") for name in CHANNEL_CALLS}
    hcp_window = Window.partitionBy("hcp_id")
    return (
        volume_per_month(rx)
        .join(call_counts, ["hcp_id", "month"], "left")
        .withColumns(flags)
        .select(
            "hcp_id",
            unix_date("month").alias("month"),
            *(col(name).alias(f"has_{name}") for name in CHANNEL_CALLS),
            *(
                (col(name) - avg(name).over(hcp_window)).alias(name)
                for name in _VARIABLES
            ),
        )
    )


def _compute_monthly_moments(panel: DataFrame) -> _Moments | None:
    """Collect the aggregates needed for the fit, or return None if the panel is empty."""

    def build_sum_array(terms: Iterable[str]) -> Column:
        return expr(f"array({', '.join(f'sum({term})' for term in terms)})")

    monthly_stats = panel.groupBy("month").agg(
        count("*"),
        build_sum_array(_VARIABLES),
        build_sum_array(f"has_{name}" for name in CHANNEL_CALLS),
        build_sum_array(f"{a} * {b}" for a in _VARIABLES for b in _VARIABLES),
    )
    rows = sorted(monthly_stats.collect())
    if not rows:
        return None
    months, row_counts, totals, flag_counts, products = map(
        np.array, zip(*rows, strict=True)
    )
    cross_products = products.sum(axis=0).reshape(len(_VARIABLES), -1)
    return _Moments(months, row_counts, totals, flag_counts.sum(axis=0), cross_products)


def _fit_month_effects(panel: DataFrame, moments: _Moments) -> np.ndarray:
    """Estimate each variable's month effects using only prescriber and month fixed effects."""
    patterns = (
        panel.groupBy("hcp_id")
        .agg(sort_array(collect_list("month")).alias("months"))
        .groupBy("months")
        .count()
    )
    apply_operator = partial(
        _apply_month_equations, materialise(patterns), moments.months
    )
    scales = np.diag(moments.cross_products)
    return _solve_conjugate_gradient(
        apply_operator, moments.sums, moments.row_counts, scales
    )


def _apply_month_equations(
    patterns: DataFrame, months: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """Expand month effects to panel rows, demean them by prescriber, and sum by month.

    Prescribers observed in the same months contribute identically, so ``patterns`` has one row per
    distinct set of months.
    """

    def compute_partial_sum(batch: pa.RecordBatch) -> np.ndarray:
        lengths = batch["months"].value_lengths().to_numpy()
        month_idx = np.searchsorted(months, batch["months"].flatten().to_numpy())
        pattern_idx = np.repeat(np.arange(len(lengths)), lengths)
        means = (
            np.add.reduceat(effects[month_idx], np.cumsum(lengths) - lengths)
            / lengths[:, None]
        )
        hcp_counts = batch["count"].to_numpy()[pattern_idx, None]
        total = np.zeros(effects.shape)
        np.add.at(
            total, month_idx, hcp_counts * (effects[month_idx] - means[pattern_idx])
        )
        return total

    return sum_matrices(patterns, compute_partial_sum, effects.shape)


def _solve_conjugate_gradient(
    apply_operator: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    counts: np.ndarray,
    scales: np.ndarray,
) -> np.ndarray:
    """Solve ``apply_operator(x) = rhs`` for each column, preconditioned by monthly row counts."""
    solution = np.zeros(rhs.shape)
    residual = rhs.copy()
    direction = residual / counts[:, None]
    error = (residual * direction).sum(axis=0)
    for _ in range(10 * len(counts)):
        active = error > _SOLVER_TOLERANCE**2 * scales
        if not active.any():
            return solution
        operator_product = apply_operator(direction)
        step = (
            active
            * error
            / np.where(active, (direction * operator_product).sum(axis=0), 1)
        )
        solution += step * direction
        residual -= step * operator_product
        prev_error = error
        error = (residual**2 / counts[:, None]).sum(axis=0)
        direction = residual / counts[:, None] + direction * error / np.where(
            active, prev_error, 1
        )
    raise ArithmeticError("the month effects did not converge")


def _pseudo_inverse(gram: np.ndarray, scales: np.ndarray) -> np.ndarray:
    """Pseudo-invert a Gram matrix, dropping eigenvalues negligible relative to raw ``scales``."""
    scale_factors = 1 / np.sqrt(np.maximum(scales, 1))
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram * np.outer(scale_factors, scale_factors)
    )
    above_tolerance = eigenvalues > _RANK_TOLERANCE
    basis = eigenvectors[:, above_tolerance] * scale_factors[:, None]
    return basis / eigenvalues[above_tolerance] @ basis.T


def _solve_coefficients(
    gram: np.ndarray, flag_counts: np.ndarray
) -> list[float | None]:
    """Return each flag's coefficient after partialling out the others, or None if collinear."""
    coefficients = []
    for flag in range(len(flag_counts)):
        others = [i for i in range(len(flag_counts)) if i != flag]
        inverse = _pseudo_inverse(gram[np.ix_(others, others)], flag_counts[others])
        residual = gram[flag] - gram[flag, others] @ inverse @ gram[others]
        is_identifiable = residual[flag] > _RANK_TOLERANCE * max(flag_counts[flag], 1)
        coefficients.append(
            float(residual[-1] / residual[flag]) if is_identifiable else None
        )
    return coefficients
