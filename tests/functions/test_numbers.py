"""Tests for exact rounding and the business plans that depend on it."""

from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rxfield.functions.numbers import rounded_ratio
from rxfield.plans.call_plan import CallPlan
from rxfield.plans.pay_plan import PayPlan, QuotaPlan, attainment
from tests.support import create_df

BIGINTS = st.integers(-(2**63), 2**63 - 1)


@settings(max_examples=15, deadline=None, database=None)
@given(pairs=st.lists(st.tuples(BIGINTS, BIGINTS), min_size=20))
@example(pairs=[(57, 200), (-57, 200), (57, -200), (1, 0), (2**63 - 1, 1)])
def test_ratios_round_half_away_from_zero(spark, pairs):
    with localcontext() as ctx:
        ctx.prec, ctx.rounding = 60, ROUND_HALF_UP
        expected = [round(Decimal(a) / b, 2) if b else None for a, b in pairs]
    ratio = rounded_ratio(col("a"), col("b"), digits=2)
    rows = create_df(spark, pairs, "a BIGINT, b BIGINT").select(ratio).collect()
    assert [row[0] for row in rows] == expected


def test_payout_uses_rounded_attainment(spark):
    cases = {
        (7_994, 10_000): (79.9, 0, "below"),
        (7_995, 10_000): (80.0, 0, "ramp"),
        (8_005, 10_000): (80.1, 250, "ramp"),
        (10_004, 10_000): (100.0, 50_000, "ramp"),
        (401, 400): (100.3, 50_300, "accelerator"),
        (143, 100): (143.0, 93_000, "accelerator"),
        (-5, 100): (-5.0, 0, "below"),
        (5, 0): (None, None, "no_quota"),
        (5, None): (None, None, "no_quota"),
    }
    pct, plan = attainment("trx", "quota"), PayPlan()
    df = create_df(spark, cases, "trx BIGINT, quota BIGINT")
    payouts = df.select(pct.cast("double"), plan.payout(pct), plan.tier(pct))
    assert payouts.collect() == list(cases.values())


def test_pay_plan_requires_threshold_below_100_percent():
    with pytest.raises(ValueError, match="below 100%"):
        PayPlan(threshold_pct=100)


def test_quotas_are_truncated_toward_zero(spark):
    quotas = {4_000: 4_200, 1_999: 2_000, 2_000: 2_100, 95: 0, -1_999: -2_000}
    df = create_df(spark, [(base,) for base in quotas], "base BIGINT")
    assert dict(df.select("base", QuotaPlan().quota(col("base"))).collect()) == quotas


@pytest.mark.parametrize(
    ("plan", "calls"),
    [
        (CallPlan(), [12, 12, 6, 6, 6, 2, 2, 2, 2, 2]),
        (
            CallPlan(tiers=((8, 4), (1, 24)), other_calls=0),
            [24, 4, 4, 4, 4, 4, 4, 4, 0, 0],
        ),
    ],
)
def test_ideal_calls_by_decile(spark, plan, calls):
    ideal_calls = spark.range(1, 11).select(plan.ideal_calls(col("id")))
    assert [row[0] for row in ideal_calls.collect()] == calls
