"""Forecast each prescriber's volume one month ahead.

Monthly volumes are noisy and have gaps, so the model combines three monthly lags with the
prescriber's median positive volume. It minimises absolute error, which is how quota misses are
measured.
"""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from rxfield.models import linear
from rxfield.models.features import positive_median_sql, with_history
from rxfield.sources.scratch import materialise

_LOOKBACK_MONTHS = 6
# The fit has converged when an iteration reduces the absolute error by less than this fraction.
_MIN_GAIN = 1e-3
# Prevents an example with a near-zero residual from dominating the weights.
_MIN_RELATIVE_ERROR = 0.02

# m1, m2 and m3 are the volumes one, two and three months before the forecast month.
# Every feature is a volume, so the same coefficients suit small practices and pooled accounts.
_FEATURES = (
    "m1",
    "if(m1 > 0, if(m2 > 0, m2, typical), 0)",
    "if(m1 > 0, if(m3 > 0, m3, typical), 0)",
    "if(m1 > 0, typical, 0)",
    "if(m1 > 0, greatest(0.6D * typical - greatest(m1, m2), 0), 0)",  # Declining volume
    "if(m1 > 0 AND was_called, typical, 0)",
    "if(m1 > 0, 0, m2)",  # One-month gap or lapsed prescriber
)


def build_volume_history(
    hcps: DataFrame, calls: DataFrame, rx: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Build the volume and call history for forecasting the last of ``months`` from the rest.

    The last month's volume is used only for evaluation.
    """
    if len(months) <= _LOOKBACK_MONTHS:
        raise ValueError(f"a forecast needs {_LOOKBACK_MONTHS} months before it")
    history = with_history(
        hcps.select("hcp_id"), calls, rx, months, all_calls="count(*)"
    )
    return materialise(history)


def train(history: DataFrame) -> linear.Model | None:
    """Train on the windows before the last month, or return None if the label does not vary.

    Fits least absolute deviations by iteratively reweighted least squares (IRLS), weighting each
    example by the inverse of its previous error.
    """
    train_df = materialise(
        _build_lookback_windows(history).filter("NOT is_last AND (m1 > 0 OR m2 > 0)")
    )
    if not linear.has_label_variation(train_df, "actual_trx"):
        return None
    estimator = GeneralizedLinearRegression(
        labelCol="actual_trx", weightCol="weight", fitIntercept=False, regParam=1e-6
    )
    error, loss = col("typical"), math.inf
    while True:
        model = linear.fit(
            train_df.withColumn("weight", 1 / (1 + error)), _FEATURES, estimator
        )
        abs_error = F.abs(col("actual_trx") - linear.score(model, _FEATURES))
        prev_loss = loss
        loss = train_df.agg(F.sum(abs_error)).first()[0]
        if loss >= (1 - _MIN_GAIN) * prev_loss:
            return model
        error = abs_error + _MIN_RELATIVE_ERROR * col("typical")


def predict(model: linear.Model | None, history: DataFrame) -> DataFrame:
    """Forecast the last month of ``history``. Without a model, use the previous month's volume."""
    forecast = linear.score(model, _FEATURES) if model else col("m1")
    last_windows = _build_lookback_windows(history).filter("is_last")
    return last_windows.select(
        "hcp_id",
        "previous_trx",
        "actual_trx",
        greatest(forecast, lit(0.0)).alias("forecast_trx"),
    )


def _build_lookback_windows(history: DataFrame) -> DataFrame:
    """Build one row per prescriber and target month with a complete lookback window."""
    target_idx = f"start + {_LOOKBACK_MONTHS}"
    window_starts = expr(f"explode(sequence(0, size(trx) - 1 - {_LOOKBACK_MONTHS}))")
    return history.withColumn("start", window_starts).selectExpr(
        "hcp_id",
        f"{target_idx} = size(trx) - 1 AS is_last",
        f"coalesce(trx[{target_idx}], 0) AS actual_trx",
        f"coalesce(trx[{target_idx} - 1], 0) AS previous_trx",
        *(f"greatest(trx[{target_idx} - {lag}], 0) AS m{lag}" for lag in (1, 2, 3)),
        f"{positive_median_sql(f'slice(trx, start + 1, {_LOOKBACK_MONTHS})')} AS typical",
        f"all_calls[{target_idx} - 1] > 0 AS was_called",
    )
