"""Per-specialty regression of prescription volume on call activity."""

from pyspark.sql import DataFrame

from rxfield.models.features import LOG_CALL_COLUMNS, with_activity
from rxfield.operators.least_squares import fit_least_squares


def fit_specialty_response(
    hcps: DataFrame, calls: DataFrame, rx: DataFrame, min_hcps: int = 30
) -> DataFrame:
    """Regress log volume on potential score and log calls per channel for each specialty.

    The log transform models diminishing returns. Estimates are null for specialties with fewer
    than ``min_hcps`` prescribers or no unique solution.
    """
    activity = with_activity(hcps, calls, rx).withColumnRenamed(
        "potential_score", "score"
    )
    fits = fit_least_squares(
        activity, ["score", *LOG_CALL_COLUMNS], "log_trx", by=["specialty"]
    )
    estimate_cols = [
        name for name in fits.columns if name not in ("specialty", "row_count")
    ]
    return fits.selectExpr(
        "specialty",
        "row_count AS hcp_count",
        *(
            f"if(row_count >= {min_hcps}, {name}, NULL) AS {name}"
            for name in estimate_cols
        ),
    )
