"""Incentive reports that run on a directory of raw exports or loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from rxfield.etl.increments import get_latest_corrections
from rxfield.etl.load import CleanTables
from rxfield.incentives import credit, payouts
from rxfield.sources.deliveries import Deliveries


def incentive_compensation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's panel volume, quota attainment and tiered payout."""
    tables = CleanTables(spark, data_dir)
    return payouts.incentive_compensation(tables.reps, tables.hcps, tables.rx)


def quarterly_incentive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attainment and payout per rep and calendar quarter."""
    tables = CleanTables(spark, data_dir)
    return payouts.quarterly_incentive(tables.reps, tables.hcps, tables.rx)


def rep_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five reps by attainment in each region, with their national rank."""
    return payouts.leaderboard(_load_attainments(spark, data_dir))


def payout_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of the incentive plan under alternative thresholds and accelerators."""
    return payouts.compute_plan_costs(_load_attainments(spark, data_dir))


def payout_budget_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the incentive budget by region and pay tier."""
    return payouts.budget_by_region(_load_attainments(spark, data_dir))


def payout_true_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's additional payout or clawback after prescription volumes are restated."""
    tables = CleanTables(spark, data_dir)
    restated = get_latest_corrections(
        Deliveries(spark, data_dir).read("rx_corrections")
    )
    return payouts.true_up(tables.reps, tables.hcps, tables.uncorrected_rx(), restated)


def quota_proposal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose each rep's next quota, as a multiple of 100, based on their panel volume."""
    tables = CleanTables(spark, data_dir)
    return payouts.propose_quotas(tables.reps, tables.hcps, tables.rx)


def quota_fairness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attainment and payout by quota size to detect bias toward small territories."""
    return payouts.quota_fairness(_load_attainments(spark, data_dir))


def trx_credit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly volume with rep credit, breaking down uncredited volume by reason."""
    tables = CleanTables(spark, data_dir)
    return credit.reconcile_credit(tables.reps, tables.hcps, tables.rx)


def call_based_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate prescription credit among the reps who called each prescriber."""
    tables = CleanTables(spark, data_dir)
    return credit.credit_by_calls(tables.hcps, tables.calls, tables.rx)


def ownership_dated_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly credit using point-in-time territory assignments."""
    tables = CleanTables(spark, data_dir)
    changes = Deliveries(spark, data_dir).read("hcp_changes")
    return credit.credit_by_dated_owner(tables.hcps, changes, tables.rx)


def _load_attainments(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = CleanTables(spark, data_dir)
    return payouts.rep_attainment(tables.reps, tables.hcps, tables.rx)
