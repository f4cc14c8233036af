"""Predict lapse (churn): a prescriber active in one quarter prescribing nothing in the next."""

from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from rxfield.models import linear
from rxfield.models.features import (
    is_held_out,
    array_sum_sql,
    positive_median_sql,
    with_history,
)
from rxfield.plans.calendar import trailing_months
from rxfield.sources.scratch import materialise

# m1, m2 and m3 are the volumes one, two and three months before the target quarter.
# Volume tends to decline before a lapse, so recent months are compared with the earlier median.
_FEATURES = (
    "if(m1 > 0, 0, 1)",
    "if(m2 > 0, 0, 1)",
    "if(m1 > 0 OR m2 > 0, 0, 1)",
    "if(m1 > 0, least(m1 / greatest(usual, 1), 1), 1)",
    "if(m2 > 0, least(m2 / greatest(usual, 1), 1), 1)",
    "if(m3 > 0, least(m3 / greatest(usual, 1), 1), 1)",
    "1 / (1 + greatest(usual, m1, m2, m3))",
    "1 / (1 + recent_calls)",
)


def active_hcps(
    hcps: DataFrame, calls: DataFrame, rx: DataFrame, year: int, quarter: int
) -> DataFrame:
    """Return prescribers active in the previous quarter, with features as of that quarter's end.

    The ``lapsed`` label describes the target ``quarter`` and is valid only once it has ended.
    """
    # In this 12-month window, months 10-12 are the target quarter and 7-9 the previous quarter.
    months = trailing_months(date(year, 3 * quarter, 1), 12)
    history = with_history(
        hcps.select("hcp_id"), calls, rx, months, all_calls="count(*)"
    )
    active_df = history.filter(f"{array_sum_sql('slice(trx, 7, 3)')} > 0").selectExpr(
        "hcp_id",
        f"{array_sum_sql('slice(trx, 10, 3)')} <= 0 AS lapsed",
        *(f"greatest(trx[9 - {lag}], 0) AS m{lag}" for lag in (1, 2, 3)),
        f"{positive_median_sql('slice(trx, 1, 6)')} AS usual",
        f"{array_sum_sql('slice(all_calls, 7, 3)')} AS recent_calls",
    )
    return materialise(active_df).withColumn("is_test", is_held_out())


def train(active_df: DataFrame) -> linear.Model | None:
    """Fit a logistic regression on the training split, or return None if a class is missing."""
    train_df = active_df.filter("NOT is_test").withColumn(
        "label", col("lapsed").cast("double")
    )
    if not linear.has_label_variation(train_df, "label"):
        return None
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-3)
    return linear.fit(train_df, _FEATURES, estimator)


def predict(model: linear.Model | None, active_df: DataFrame) -> DataFrame:
    """Predict each prescriber's ``lapse_risk``. Without a model, use the training lapse rate."""
    if model:
        risk = 1 / (1 + exp(-linear.score(model, _FEATURES)))
    else:
        risk = (
            active_df.filter("NOT is_test")
            .selectExpr("coalesce(avg(int(lapsed)), 0.5)")
            .scalar()
        )
    return active_df.select("hcp_id", "is_test", "lapsed", risk.alias("lapse_risk"))
