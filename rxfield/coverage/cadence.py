"""Compare actual calls with call plan targets.

No date filter is applied. To assess a single year, filter ``calls`` first.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    lag,
    least,
    sqrt,
    try_divide,
    var_samp,
)

from rxfield.functions.numbers import percent
from rxfield.measures import with_call_count, with_total_trx, join_totals
from rxfield.plans.call_plan import STANDARD_CALL_PLAN, CallPlan
from rxfield.segmentation.deciles import compute_potential_deciles


def call_targets(hcps: DataFrame, plan: CallPlan = STANDARD_CALL_PLAN) -> DataFrame:
    """Return each prescriber's assigned rep, potential ``decile`` and ``ideal_calls``."""
    return compute_potential_deciles(hcps).withColumn(
        "ideal_calls", plan.ideal_calls(col("decile"))
    )


def call_plan_gap(
    hcps: DataFrame, calls: DataFrame, plan: CallPlan = STANDARD_CALL_PLAN
) -> DataFrame:
    """Count prescribers below their call target per potential decile, sorted by decile."""
    return (
        with_call_count(call_targets(hcps, plan), calls)
        .groupBy("decile")
        .agg(
            expr("count_if(call_count < ideal_calls) AS under_served"),
            count("*").alias("total_hcps"),
        )
        .withColumn("pct_under_served", percent(col("under_served"), col("total_hcps")))
        .orderBy("decile")
    )


def call_shortfall(
    hcps: DataFrame, calls: DataFrame, plan: CallPlan = STANDARD_CALL_PLAN
) -> DataFrame:
    """Return under-served prescribers with their shortfall against the call target."""
    return (
        with_call_count(call_targets(hcps, plan), calls)
        .withColumn("shortfall", col("ideal_calls") - col("call_count"))
        .filter("shortfall > 0")
    )


def cadence_response(
    hcps: DataFrame,
    calls: DataFrame,
    rx: DataFrame,
    plan: CallPlan = STANDARD_CALL_PLAN,
) -> DataFrame:
    """Compute mean TRx by potential decile and call count to evaluate the call plan.

    ``trx_per_extra_call`` is the marginal TRx per call relative to the decile's next lower call
    count. Where the response plateaus, more calls are no longer associated with more volume. It
    measures association, not causation. Small groups make it noisy, so ``standard_error`` is
    included; it is null if either of the two groups has only one prescriber.
    """
    window = Window.partitionBy("decile").orderBy("call_count")
    deltas = [col(name) - lag(name).over(window) for name in ("mean_trx", "call_count")]
    variance = col("variance") + lag("variance").over(window)
    return (
        with_total_trx(with_call_count(call_targets(hcps, plan), calls), rx)
        .groupBy("decile", "ideal_calls", "call_count")
        .agg(
            count("*").alias("hcp_count"),
            avg("total_trx").alias("mean_trx"),
            (var_samp("total_trx") / count("*")).alias("variance"),
        )
        .withColumn("trx_per_extra_call", try_divide(*deltas))
        .withColumn("standard_error", sqrt(variance) / deltas[1])
        .drop("variance")
    )


def rep_coverage(
    reps: DataFrame,
    hcps: DataFrame,
    calls: DataFrame,
    plan: CallPlan = STANDARD_CALL_PLAN,
) -> DataFrame:
    """Compute each rep's reach and plan attainment from their own calls to their assigned panel.

    Calls above one prescriber's target do not offset another prescriber's shortfall.
    """
    targets = call_targets(hcps, plan).withColumnRenamed("assigned_rep_id", "rep_id")
    call_counts = calls.groupBy("rep_id", "hcp_id").agg(count("*").alias("own_calls"))
    panel_stats = (
        join_totals(targets, call_counts, "rep_id", "hcp_id")
        .groupBy("rep_id")
        .agg(
            count("*").alias("panel_size"),
            count_if(col("own_calls") > 0).alias("hcps_reached"),
            F.sum("ideal_calls").alias("planned_calls"),
            F.sum(least("own_calls", "ideal_calls")).alias("delivered_calls"),
        )
    )
    return join_totals(reps.select("rep_id"), panel_stats, "rep_id").withColumn(
        "plan_pct", percent(col("delivered_calls"), col("planned_calls"))
    )
