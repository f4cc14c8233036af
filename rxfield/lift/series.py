"""Monthly time series per prescriber."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode

from rxfield.measures import monthly_arrays, volume_per_date
from rxfield.plans.calendar import PLAN_YEAR, months_in_year


def previous_value(column: str, *keys: str) -> Column:
    """Lag ``column`` by one row per prescriber and ``keys``, regardless of gaps between dates."""
    return F.lag(column).over(Window.partitionBy("hcp_id", *keys).orderBy("month"))


def change_from_previous(column: str, *keys: str) -> Column:
    """Return ``column`` minus its :func:`previous_value`, or null for the first row."""
    return col(column) - previous_value(column, *keys)


def monthly_changes(rx: DataFrame) -> DataFrame:
    """Return volume per prescriber and booking date, with the previous volume and the change."""
    return volume_per_date(rx).select(
        "hcp_id",
        "month",
        "trx",
        previous_value("month").alias("prev_month"),
        previous_value("trx").alias("prev_trx"),
        change_from_previous("trx").alias("trx_change"),
    )


def dense_panel(
    hcps: DataFrame, calls: DataFrame, rx: DataFrame, year: int = PLAN_YEAR
) -> DataFrame:
    """Return volumes and call counts per prescriber for all 12 months, filling gaps with zeros."""
    months = months_in_year(year)
    volumes = monthly_arrays(rx, "month", months, trx="sum(trx)", nrx="sum(nrx)")
    call_counts = monthly_arrays(calls, "call_date", months, calls="count(*)")
    rolling_3m_sum = " + ".join(f"coalesce(get(trx, i - {lag}), 0)" for lag in range(3))
    return (
        hcps.select("hcp_id")
        .join(volumes, "hcp_id", "left")
        .join(call_counts, "hcp_id", "left")
        .select("*", posexplode(lit(months)).alias("i", "month"))
        .selectExpr(
            "hcp_id",
            "month",
            "coalesce(trx[i], 0) AS trx",
            "coalesce(nrx[i], 0) AS nrx",
            "coalesce(calls[i], 0) AS call_count",
            "trx[i] IS NOT NULL AS has_rx",
            f"{rolling_3m_sum} AS trx_3m",
        )
    )
