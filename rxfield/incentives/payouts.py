"""Quota attainment and incentive payouts.

To avoid double counting, reps are credited for their assigned panel, regardless of whom they
called. Unless noted otherwise, all rows of ``rx`` count toward a single quota; filter ``rx`` to
compute payouts for a shorter period.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
)

from rxfield.functions.dates import quarter_start
from rxfield.functions.numbers import zero_if_null, percent
from rxfield.measures import trx_per_hcp, with_total_trx, join_totals
from rxfield.operators.joins import union_all
from rxfield.operators.ordering import with_ntile, with_position
from rxfield.plans.pay_plan import (
    STANDARD_PAY_PLAN,
    STANDARD_QUOTA_PLAN,
    PayPlan,
    QuotaPlan,
    attainment,
)

WHAT_IF_PLANS = tuple(
    PayPlan(threshold_pct=threshold, inr_per_point=rate)
    for threshold in (70, 80, 90)
    for rate in (500, 1000, 1500)
)


def panel_totals(hcps: DataFrame, hcp_totals: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures in ``hcp_totals`` by assigned ``rep_id`` and any additional ``keys``."""
    measure_cols = [
        name for name in hcp_totals.columns if name not in ("hcp_id", *keys)
    ]
    return (
        hcp_totals.join(
            hcps.selectExpr("hcp_id", "assigned_rep_id AS rep_id"), "hcp_id"
        )
        .groupBy("rep_id", *keys)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
    )


def rep_attainment(reps: DataFrame, hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Return all reps with ``actual_trx`` and an exact decimal ``attainment_pct``."""
    actuals = panel_totals(hcps, trx_per_hcp(rx)).withColumnRenamed(
        "total_trx", "actual_trx"
    )
    reps_with_actuals = join_totals(reps, actuals, "rep_id")
    return reps_with_actuals.withColumn("attainment_pct", attainment("actual_trx"))


def incentive_compensation(
    reps: DataFrame, hcps: DataFrame, rx: DataFrame, plan: PayPlan = STANDARD_PAY_PLAN
) -> DataFrame:
    """Return each rep's volume, attainment and payout, sorted by descending attainment."""
    payouts = _with_payout(rep_attainment(reps.drop("region"), hcps, rx), plan)
    return payouts.orderBy(desc_nulls_last("attainment_pct"), "rep_id")


def quarterly_incentive(
    reps: DataFrame, hcps: DataFrame, rx: DataFrame, plan: PayPlan = STANDARD_PAY_PLAN
) -> DataFrame:
    """Compute attainment and payout per rep for each calendar quarter with panel prescriptions."""
    hcp_totals = rx.groupBy(
        "hcp_id", quarter_start("month").alias("quarter_start")
    ).agg(F.sum("trx").alias("actual_trx"))
    actuals = (
        panel_totals(hcps, hcp_totals, "quarter_start")
        .join(reps, "rep_id")
        .select("rep_id", "quarter_start", "quarterly_quota", "actual_trx")
    )
    return _with_payout(
        actuals.withColumn("attainment_pct", attainment("actual_trx")), plan
    )


def leaderboard(attainments: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top reps per region with their national rank, from :func:`rep_attainment`."""
    eligible_reps = attainments.filter("attainment_pct IS NOT NULL")
    ranked_reps = with_position(eligible_reps, [desc("attainment_pct"), "rep_id"])
    # Spark applies the row_number limit before the shuffle, so large regions do not cause skew.
    region_rank = row_number().over(Window.partitionBy("region").orderBy("position"))
    return ranked_reps.select(
        "rep_id",
        "rep_name",
        "region",
        col("attainment_pct").cast("double"),
        region_rank.alias("region_rank"),
        col("position").alias("national_rank"),
    ).filter(col("region_rank") <= top_n)


def compute_plan_costs(
    attainments: DataFrame, plans: Sequence[PayPlan] = WHAT_IF_PLANS
) -> DataFrame:
    """Compute the cost of each plan in a single pass over the :func:`rep_attainment` output."""
    pct = col("attainment_pct")
    plan_costs = [
        struct(
            lit(plan.threshold_pct).alias("threshold_pct"),
            lit(plan.inr_per_point).alias("inr_per_point"),
            count_if(pct > plan.threshold_pct).alias("reps_paid"),
            zero_if_null(F.sum(plan.payout(pct))).alias("total_payout_inr"),
        )
        for plan in plans
    ]
    return attainments.agg(array(*plan_costs).alias("outcomes")).select(
        inline("outcomes")
    )


def budget_by_region(
    attainments: DataFrame, plan: PayPlan = STANDARD_PAY_PLAN
) -> DataFrame:
    """Total the reps, volume and payouts from :func:`rep_attainment` by region and pay tier."""
    pct = col("attainment_pct")
    return attainments.groupBy("region", plan.tier(pct).alias("tier")).agg(
        count("*").alias("rep_count"),
        F.sum("actual_trx").alias("total_trx"),
        zero_if_null(F.sum(plan.payout(pct))).alias("total_payout_inr"),
    )


def quota_fairness(
    attainments: DataFrame, plan: PayPlan = STANDARD_PAY_PLAN, num_bands: int = 5
) -> DataFrame:
    """Summarise attainment and payout by quota quantile band, from :func:`rep_attainment`.

    Band 1 has the largest quotas. If quotas are fair, attainment is similar across bands.
    """
    pct = col("attainment_pct")
    quota_order = [desc("quarterly_quota"), "rep_id"]
    return (
        with_ntile(
            attainments.filter("quarterly_quota > 0"),
            "quota_band",
            num_bands,
            quota_order,
        )
        .groupBy("quota_band")
        .agg(
            count("*").alias("rep_count"),
            F.min("quarterly_quota").alias("lowest_quota"),
            F.max("quarterly_quota").alias("highest_quota"),
            percent(F.sum("actual_trx"), F.sum("quarterly_quota")).alias(
                "band_attainment_pct"
            ),
            count_if(pct > plan.threshold_pct).alias("reps_paid"),
            count_if(pct >= 100).alias("reps_at_quota"),
            avg(plan.payout(pct)).alias("mean_payout_inr"),
        )
    )


def true_up(
    reps: DataFrame,
    hcps: DataFrame,
    rx: DataFrame,
    restated: DataFrame,
    plan: PayPlan = STANDARD_PAY_PLAN,
) -> DataFrame:
    """Compute each rep's payout adjustment from upserting cleaned ``restated`` rows into ``rx``."""
    flagged_rx = rx.join(
        restated.selectExpr("rx_id", "true AS is_restated"), "rx_id", "left"
    )
    volumes = union_all(
        [
            flagged_rx.selectExpr(
                "hcp_id", "trx AS before", "if(is_restated, 0, trx) AS after"
            ),
            restated.selectExpr("hcp_id", "trx AS after"),
        ]
    )
    hcp_totals = volumes.groupBy("hcp_id").agg(
        F.sum("before").alias("trx_before"), F.sum("after").alias("trx_after")
    )
    adjustment = plan.payout(attainment("trx_after")) - plan.payout(
        attainment("trx_before")
    )
    return join_totals(reps, panel_totals(hcps, hcp_totals), "rep_id").select(
        "rep_id",
        "trx_before",
        "trx_after",
        F.round(adjustment).cast("bigint").alias("true_up_inr"),
    )


def propose_quotas(
    reps: DataFrame,
    hcps: DataFrame,
    rx: DataFrame,
    plan: QuotaPlan = STANDARD_QUOTA_PLAN,
) -> DataFrame:
    """Propose each rep's next quota based on their panel volume."""
    panels = (
        with_total_trx(hcps, rx)
        .groupBy(col("assigned_rep_id").alias("rep_id"))
        .agg(count("*").alias("panel_size"), F.sum("total_trx").alias("base_trx"))
    )
    return (
        reps.select("rep_id")
        .join(panels, "rep_id", "left")
        .fillna({"panel_size": 0, "base_trx": plan.default_base_trx})
        .withColumn("proposed_quota", plan.quota(col("base_trx")))
    )


def _with_payout(attainments: DataFrame, plan: PayPlan) -> DataFrame:
    pct = col("attainment_pct")
    return attainments.withColumns(
        {"attainment_pct": pct.cast("double"), "payout_inr": plan.payout(pct)}
    )
