"""Incentive compensation and quota-setting rules for sales reps."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

from rxfield.functions.numbers import rounded_ratio


def attainment(trx_col: str, quota_col: str = "quarterly_quota") -> Column:
    """Return percent of quota as an exact decimal to one place; null for a zero or null quota."""
    return rounded_ratio(col(trx_col), col(quota_col), digits=3) * 100


@dataclass(frozen=True)
class PayPlan:
    """Payout curve: zero below the threshold, linear to target pay at 100%, then a per-point rate.

    Payouts use the rounded attainment shown on reps' statements.
    """

    threshold_pct: int = 80
    target_inr: int = 50_000
    inr_per_point: int = 1_000

    def __post_init__(self) -> None:
        if self.threshold_pct >= 100:
            raise ValueError("the threshold must lie below 100% of quota")

    def payout(self, attainment_pct: Column) -> Column:
        """Return the payout in INR, or null if attainment is null."""
        ramp = ((attainment_pct - self.threshold_pct) * self.target_inr).cast("double")
        bonus = ((attainment_pct - 100) * self.inr_per_point).cast("double")
        return (
            when(attainment_pct < self.threshold_pct, 0.0)
            .when(attainment_pct <= 100, ramp / (100 - self.threshold_pct))
            .otherwise(bonus + self.target_inr)
        )

    def tier(self, attainment_pct: Column) -> Column:
        """Return the payout tier name for the given attainment."""
        return (
            when(attainment_pct.isNull(), "no_quota")
            .when(attainment_pct < self.threshold_pct, "below")
            .when(attainment_pct <= 100, "ramp")
            .otherwise("accelerator")
        )


@dataclass(frozen=True)
class QuotaPlan:
    """Rule for the next quota: panel volume times ``growth``, truncated to a multiple of ``step``.

    Reps without a panel use ``default_base_trx`` as their base volume.
    """

    growth: Decimal = Decimal("1.05")
    step: int = 100
    default_base_trx: int = 4_000

    def quota(self, base_trx: Column) -> Column:
        """Return the quota for a base volume in decimal arithmetic, truncated toward zero."""
        projected_trx = base_trx.cast("decimal(19, 0)") * lit(self.growth)
        return (projected_trx - projected_trx % self.step).cast("bigint")


STANDARD_PAY_PLAN = PayPlan()
STANDARD_QUOTA_PLAN = QuotaPlan()
