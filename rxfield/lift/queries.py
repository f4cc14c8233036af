"""Lift reports that run on a directory of raw exports or loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from rxfield.etl.load import CleanTables
from rxfield.lift import attribution, channels, series
from rxfield.plans.calendar import PLAN_YEAR, months_in_year


def channel_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average month-on-month change in prescriptions after a call, by channel."""
    tables = CleanTables(spark, data_dir)
    return channels.channel_lift(tables.calls, tables.rx)


def channel_lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift by channel and potential decile."""
    tables = CleanTables(spark, data_dir)
    return channels.lift_by_decile(tables.hcps, tables.calls, tables.rx)


def channel_lift_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift in total (TRx) and new (NRx) prescriptions by channel and product."""
    tables = CleanTables(spark, data_dir)
    return channels.lift_by_product(tables.calls, tables.rx)


def channel_lift_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's lift with a standard error clustered by prescriber."""
    tables = CleanTables(spark, data_dir)
    return channels.lift_with_standard_error(tables.calls, tables.rx)


def monthly_trx_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each prescriber's monthly volume and its previous value, as used to compute lift."""
    return series.monthly_changes(CleanTables(spark, data_dir).rx)


def dense_hcp_month_panel(
    spark: SparkSession, data_dir: str, year: int = PLAN_YEAR
) -> DataFrame:
    """Build a dense prescriber-month panel of volumes and call counts for the plan year."""
    tables = CleanTables(spark, data_dir, months_in_year(year))
    return series.dense_panel(tables.hcps, tables.calls, tables.rx, year)


def call_exposure_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prescription volume changes between months with and without calls."""
    tables = CleanTables(spark, data_dir)
    return attribution.exposure_effect(tables.calls, tables.rx)


def call_response_by_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure call response at lags of 0 to 3 months, relative to the month before the call."""
    tables = CleanTables(spark, data_dir)
    return attribution.response_by_lag(tables.calls, tables.rx)


def matched_control_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's lift over uncalled prescribers matched on potential and month."""
    tables = CleanTables(spark, data_dir)
    return attribution.matched_control_lift(tables.hcps, tables.calls, tables.rx)


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute prescriptions to the channel of the latest prior call."""
    tables = CleanTables(spark, data_dir)
    return attribution.last_touch(tables.calls, tables.rx)
