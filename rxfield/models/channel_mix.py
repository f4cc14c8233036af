"""Marketing-mix model that estimates each channel's lift, carry-over (adstock) and saturation.

A prescriber's monthly volume, relative to their own mean, is modelled as a prescriber fixed effect
plus a month fixed effect plus one response curve per channel. Only within-prescriber variation is
used, so calling high-volume prescribers more often is not mistaken for a channel effect.

The cross products of all candidate curves are computed in a single pass over the prescribers.
Curve selection then needs only that small Gram matrix.
"""

from dataclasses import asdict, dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from rxfield.functions.numbers import zero_if_null
from rxfield.measures import CHANNEL_CALLS, volume_per_month
from rxfield.models.features import array_sum_sql, with_history
from rxfield.operators.matrix_sums import sum_matrices
from rxfield.plans.calendar import PLAN_YEAR, months_in_year
from rxfield.schemas import CHANNELS
from rxfield.sources.scratch import materialise

MONTHS = 12
# Parameter grid for the candidate curves: every (repeat value, carry-over) pair.
_GRID_MAX = 0.9
_REPEAT_VALUES = (0.0, 0.2, 0.4, 0.6, 0.8, _GRID_MAX)
_CARRY_OVERS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, _GRID_MAX)
_CURVE_PARAM_GRID = tuple(product(_REPEAT_VALUES, _CARRY_OVERS))
# Mean monthly volume that gets a sample weight of 0.5. Low volumes are mostly noise.
_HALF_WEIGHT_TRX = 10


@dataclass(frozen=True)
class ResponseCurve:
    """The response of a prescriber's volume to calls in one channel.

    The first call of a month adds ``lift`` times their mean monthly volume. Each further call adds
    ``repeat_value`` times as much as the previous one, and each following month retains the
    fraction ``carry_over`` of the effect.
    """

    channel: str
    lift: float
    repeat_value: float
    carry_over: float

    @property
    def name(self) -> str:
        """The channel as it appears in column names."""
        return CHANNELS[self.channel]

    @property
    def is_at_grid_edge(self) -> bool:
        """Whether the true curve may saturate or decay more slowly than the grid allows."""
        return self.lift > 0 and _GRID_MAX in (self.repeat_value, self.carry_over)

    def exposure(self) -> Column:
        """Return monthly exposure after saturation and carry-over, in first-call equivalents."""
        saturated = (
            f"(1 - pow({self.repeat_value}D, calls)) / (1 - {self.repeat_value}D)"
        )
        step = f"array_append(past, element_at(past, -1) * {self.carry_over}D + {saturated})"
        adstock = f"aggregate({self.name}_calls, array(0D), (past, calls) -> {step})"
        return F.slice(expr(adstock), 2, MONTHS)


@dataclass(frozen=True)
class MixModel:
    """Fitted response curves and month effects (market-wide deviations from the mean volume)."""

    curves: tuple[ResponseCurve, ...]
    month_effects: tuple[float, ...]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table, overwriting any existing one."""
        spark.createDataFrame(pa.Table.from_pylist([asdict(self)])).write.parquet(
            path, "overwrite"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MixModel":
        """Load a model written by :meth:`save`."""
        curves, month_effects = spark.read.parquet(path).first()
        return cls(
            tuple(ResponseCurve(**curve.asDict()) for curve in curves),
            tuple(month_effects),
        )


def build_year_history(
    hcps: DataFrame, calls: DataFrame, rx: DataFrame, year: int
) -> DataFrame:
    """Build each prescriber's history for ``year``, with ``mean_trx`` and a sample ``weight``."""
    history = with_history(hcps, calls, rx, months_in_year(year), **CHANNEL_CALLS)
    mean = expr(
        f"greatest(try_divide({array_sum_sql('trx')}, size(array_compact(trx))), 0)"
    )
    weight = col("mean_trx") / (col("mean_trx") + _HALF_WEIGHT_TRX)
    return materialise(
        history.withColumn("mean_trx", mean).withColumn("weight", weight)
    )


def fit(history: DataFrame) -> MixModel:
    """Fit the response curves by weighted least squares with non-negative lifts."""
    num_candidates = len(CHANNELS) * len(_CURVE_PARAM_GRID)
    size = num_candidates + 1 + MONTHS
    train_df = history.filter("weight > 0").select(
        "trx", "mean_trx", "weight", *CHANNEL_CALLS
    )
    gram = sum_matrices(train_df, _cross_products, (size, size))

    terms = slice(0, -MONTHS)
    months = slice(-MONTHS, None)
    month_coefs = np.linalg.pinv(gram[months, months], rcond=1e-9) @ gram[months, terms]
    residual_gram = gram[terms, terms] - gram[terms, months] @ month_coefs
    selected = _select_curves(residual_gram)
    lifts = _fit_non_negative(residual_gram, selected)[1].round(8)
    curves = (
        ResponseCurve(
            channel, float(lift), *_CURVE_PARAM_GRID[candidate % len(_CURVE_PARAM_GRID)]
        )
        for channel, lift, candidate in zip(CHANNELS, lifts, selected, strict=True)
    )
    month_effects = month_coefs[:, -1] - month_coefs[:, selected] @ lifts
    return MixModel(tuple(curves), tuple(month_effects.round(8).tolist()))


def decompose_volume(
    hcps: DataFrame,
    calls: DataFrame,
    rx: DataFrame,
    year: int = PLAN_YEAR,
    save_to: str | None = None,
) -> DataFrame:
    """Decompose total volume into channel contributions, 'baseline' and 'not_modelled'.

    'not_modelled' covers other years and prescribers missing from ``hcps``. Channel rows also
    include the fitted curve, the year's call count and the incremental TRx per call. The model is
    saved to ``save_to`` if given.
    """
    volumes = materialise(volume_per_month(rx).select("hcp_id", "month", "trx"))
    history = build_year_history(hcps.select("hcp_id"), calls, volumes, year)
    model = fit(history)
    if save_to:
        model.save(history.sparkSession, save_to)
    curves = model.curves
    totals = _compute_contributions(history, curves)
    totals = totals.withColumn(
        "all_trx", volumes.agg(zero_if_null(F.sum("trx"))).scalar()
    )
    components = array(
        *(_component_struct(curve.channel, col(curve.name), curve) for curve in curves),
        _component_struct(
            "baseline", col("trx") - sum(col(curve.name) for curve in curves)
        ),
        _component_struct("not_modelled", col("all_trx") - col("trx")),
    )
    return (
        totals.select(inline(components), "all_trx")
        .withColumn("trx_per_call", try_divide("contribution_trx", "call_count"))
        .withColumn("trx_share", try_divide("contribution_trx", "all_trx"))
        .drop("all_trx")
    )


def _compute_contributions(
    history: DataFrame, curves: tuple[ResponseCurve, ...]
) -> DataFrame:
    """Sum ``trx``, ``CHANNEL_CALLS`` and each curve's incremental TRx (by name) into one row."""
    exposures = {curve.name: curve.exposure() for curve in curves}
    lifts = {curve.name: curve.lift * col(curve.name) for curve in curves}
    # Cap the combined lift at 100% of mean monthly volume, and skip months with no rx rows.
    base_trx = when(isnotnull("trx"), col("mean_trx"))
    scale = base_trx / greatest(sum(lifts.values()), lit(1))
    return (
        history.withColumns(exposures)
        .select("mean_trx", inline(arrays_zip("trx", *exposures, *CHANNEL_CALLS)))
        .agg(
            *(F.sum(name).alias(name) for name in ("trx", *CHANNEL_CALLS)),
            *(
                F.round(F.sum(lift * scale), 2).alias(name)
                for name, lift in lifts.items()
            ),
        )
        .fillna(0)
    )


def _component_struct(
    name: str, trx: Column, curve: ResponseCurve | None = None
) -> Column:
    """Build one decomposition row as a struct. Channel fields are null if ``curve`` is None."""
    return struct(
        lit(name).alias("component"),
        trx.alias("contribution_trx"),
        lit(curve and curve.lift).alias("first_call_lift"),
        lit(curve and curve.repeat_value).alias("repeat_value"),
        lit(curve and curve.carry_over).alias("carry_over"),
        lit(curve and curve.is_at_grid_edge).alias("is_at_grid_edge"),
        lit(curve and col(f"{curve.name}_calls")).alias("call_count"),
    )


def _cross_products(batch: pa.RecordBatch) -> np.ndarray:
    """Compute the weighted within-prescriber Gram matrix of exposures, volume and month dummies."""

    def to_monthly_array(name: str) -> np.ndarray:
        return (
            batch[name].flatten().to_numpy(zero_copy_only=False).reshape(-1, MONTHS, 1)
        )

    repeat_values, carry_overs = np.array(_CURVE_PARAM_GRID).T
    columns = []
    for name in CHANNEL_CALLS:
        counts, count_indices = np.unique(
            to_monthly_array(name)[..., 0], return_inverse=True
        )
        saturated = (1 - repeat_values ** counts[:, None]) / (1 - repeat_values)
        exposure = saturated[count_indices.reshape(-1, MONTHS)]
        for month in range(1, MONTHS):
            exposure[:, month] += carry_overs * exposure[:, month - 1]
        columns.append(exposure)
    relative_trx = to_monthly_array("trx") / batch["mean_trx"].to_numpy()[:, None, None]
    is_observed = ~np.isnan(relative_trx)
    columns += [
        np.nan_to_num(relative_trx),
        np.tile(np.eye(MONTHS), (batch.num_rows, 1, 1)),
    ]

    design = np.concatenate(columns, axis=2)
    design -= design.mean(axis=1, keepdims=True, where=is_observed)
    design *= is_observed * np.sqrt(batch["weight"].to_numpy())[:, None, None]
    design = design.reshape(-1, design.shape[2])
    return design.T @ design


def _select_curves(gram: np.ndarray) -> list[int]:
    """Select one curve per channel by coordinate descent, until the fit stops improving."""
    candidate_ranges = [
        range(i * len(_CURVE_PARAM_GRID), (i + 1) * len(_CURVE_PARAM_GRID))
        for i in range(len(CHANNELS))
    ]
    selected = [candidates[0] for candidates in candidate_ranges]
    best_score = 0.0
    improved = True
    while improved:
        improved = False
        for channel, candidates in enumerate(candidate_ranges):
            for candidate in candidates:
                trial = [*selected[:channel], candidate, *selected[channel + 1 :]]
                score = _fit_non_negative(gram, trial)[0]
                if score > best_score + 1e-9 * gram[-1, -1]:
                    selected = trial
                    best_score = score
                    improved = True
    return selected


def _fit_non_negative(
    gram: np.ndarray, selected: list[int]
) -> tuple[float, np.ndarray]:
    """Return the explained sum of squares and lifts of the best subset with non-negative lifts."""
    xtx = gram[np.ix_(selected, selected)]
    xty = gram[selected, -1]
    best_lifts = np.zeros(len(selected))
    for size in range(1, len(selected) + 1):
        for subset in map(list, combinations(range(len(selected)), size)):
            lifts = np.zeros(len(selected))
            regularised_xtx = xtx[np.ix_(subset, subset)] + 1e-9 * np.eye(size)
            lifts[subset] = np.linalg.solve(regularised_xtx, xty[subset])
            if lifts.min() >= 0 and lifts @ xty > best_lifts @ xty:
                best_lifts = lifts
    return best_lifts @ xty, best_lifts
