"""Call coverage reports that run on a directory of raw exports or loaded tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rxfield.coverage import activity, cadence
from rxfield.etl.load import CleanTables
from rxfield.plans.calendar import PLAN_YEAR


def call_plan_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count prescribers below their call target per potential decile."""
    tables = CleanTables(spark, data_dir)
    return cadence.call_plan_gap(tables.hcps, tables.calls)


def hcp_call_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """List under-served prescribers with their shortfall against the call target."""
    tables = CleanTables(spark, data_dir)
    return cadence.call_shortfall(tables.hcps, tables.calls)


def cadence_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean TRx by potential decile and call count to evaluate the target cadence."""
    tables = CleanTables(spark, data_dir)
    return cadence.cadence_response(tables.hcps, tables.calls, tables.rx)


def rep_call_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rep's panel reach and call plan attainment."""
    tables = CleanTables(spark, data_dir)
    return cadence.rep_coverage(tables.reps, tables.hcps, tables.calls)


def rep_channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rep's quarterly calls by channel, with reach and off-territory calls."""
    tables = CleanTables(spark, data_dir)
    return activity.rep_channel_mix(tables.hcps, tables.calls)


def hcp_call_recency(
    spark: SparkSession, data_dir: str, year: int = PLAN_YEAR
) -> DataFrame:
    """Compute each prescriber's call recency and call gaps as of the end of the plan year."""
    tables = CleanTables(spark, data_dir)
    return activity.call_recency(
        tables.hcps, tables.calls, report_date=date(year, 12, 31)
    )


def approx_hcp_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct prescribers reached per month, per channel and overall."""
    return activity.approximate_reach(CleanTables(spark, data_dir).calls)
