"""Recommend the channel for each prescriber's next call.

The marginal value of a call comes from the channel's response curve and is personalised in three
ways: it is scaled by the prescriber's recent volume, adjusted for their specialty's response, and
discounted for saturation if they are already likely to be called through that channel that month.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, coalesce, col, expr, greatest, lit, when

from rxfield.models import channel_mix
from rxfield.models.channel_mix import MONTHS, MixModel, ResponseCurve
from rxfield.models.features import array_sum_sql
from rxfield.operators.joins import salted_left_join
from rxfield.operators.least_squares import fit_least_squares
from rxfield.plans.calendar import PLAN_YEAR

# Ridge penalty: specialty and national estimates have equal weight at about this many calls.
_SPECIALTY_SHRINKAGE = 300.0
_RECENT_MONTHS = 3


def recommend_channels(
    hcps: DataFrame,
    calls: DataFrame,
    rx: DataFrame,
    year: int = PLAN_YEAR,
    model: MixModel | None = None,
) -> DataFrame:
    """Return each prescriber's best channel and the expected incremental TRx per call by channel.

    The estimate covers the month of the call and all carry-over into later months. The recommended
    channel is null if no channel has a positive expected gain. A ``model`` is fitted if not given.
    """
    hcp_attributes = hcps.select("hcp_id", "assigned_rep_id", "specialty")
    history = channel_mix.build_year_history(hcp_attributes, calls, rx, year)
    model = model or channel_mix.fit(history)
    adjusted_df = salted_left_join(
        history,
        _compute_specialty_adjustments(history, model),
        ["specialty"],
        spread_by="hcp_id",
    )
    recent_trx_sql = array_sum_sql(f"slice(trx, -{_RECENT_MONTHS}, {_RECENT_MONTHS})")
    lifts_df = adjusted_df.selectExpr(
        *hcp_attributes.columns,
        f"greatest({recent_trx_sql}, 0) / {_RECENT_MONTHS} AS recent_trx",
        *(f"{_relative_lift_sql(curve)} AS {curve.name}" for curve in model.curves),
    )
    max_lift = greatest(*(curve.name for curve in model.curves))
    best_channel = coalesce(
        *(when(col(c.name) == max_lift, c.channel) for c in model.curves)
    )
    extra_trx = F.round(max_lift * col("recent_trx"), 4)
    return lifts_df.select(
        *hcp_attributes.columns,
        when(extra_trx > 0, best_channel).alias("recommended_channel"),
        extra_trx.alias("expected_extra_trx"),
        *(
            expr(f"round({c.name} * recent_trx, 4) AS {c.name}_extra_trx")
            for c in model.curves
        ),
    )


def _relative_lift_sql(curve: ResponseCurve) -> str:
    """Return SQL for an extra call's cumulative lift, relative to the prescriber's monthly volume.

    Assuming the month's other calls are Poisson-distributed at the prescriber's mean rate, the
    extra call has ``exp(-rate * (1 - repeat_value))`` times the effect of a first call.
    """
    lift = f"greatest({curve.lift}D + round(coalesce({curve.name}_coef, 0), 8), 0)"
    rate = f"{array_sum_sql(f'{curve.name}_calls')} / {MONTHS}"
    return f"{lift} * exp(-{rate} * (1 - {curve.repeat_value}D)) / (1 - {curve.carry_over}D)"


def _compute_specialty_adjustments(history: DataFrame, model: MixModel) -> DataFrame:
    """Estimate each specialty's offsets from the national channel lifts, shrunk toward 0."""
    channel_cols = [curve.name for curve in model.curves]
    series = {curve.name: curve.exposure() for curve in model.curves}
    series["market"] = lit(list(model.month_effects))

    def observed_mean_sql(name: str) -> str:
        return f"aggregate(months, 0D, (total, m) -> total + m.{name}) / size(months)"

    panel = (
        history.filter("weight > 0")
        .withColumns(series)
        .withColumn(
            "months", F.filter(arrays_zip("trx", *series), lambda m: m.trx.isNotNull())
        )
        .withColumns({f"mean_{name}": expr(observed_mean_sql(name)) for name in series})
        .drop("trx", *series)
        .selectExpr("*", "inline(months)")
    )
    national_effect_sql = " + ".join(
        f"{curve.lift}D * {curve.name}" for curve in model.curves
    )
    demeaned_df = panel.selectExpr(
        "specialty",
        "sqrt(weight) * (trx / mean_trx - 1) AS volume",
        *(f"sqrt(weight) * ({name} - mean_{name}) AS {name}" for name in series),
    ).withColumn("unexplained", expr(f"volume - market - ({national_effect_sql})"))
    fits = fit_least_squares(
        demeaned_df, channel_cols, "unexplained", ["specialty"], _SPECIALTY_SHRINKAGE
    )
    return fits.select("specialty", *(f"{name}_coef" for name in channel_cols))
