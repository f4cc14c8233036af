"""Call and prescription aggregations shared by the analyses.

Fact tables are always pre-aggregated with one of these before a join or window. This limits skew:
a pooled account of any size is reduced to one row, or one row per calendar month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rxfield.functions.dates import is_within_months, month_start
from rxfield.schemas import CHANNELS

# Maps each declared channel's call count column to its SQL aggregate expression.
CHANNEL_CALLS = {
    f"{name}_calls": f"count_if(channel = '{channel}')"
    for channel, name in CHANNELS.items()
}


def trx_per_hcp(rx: DataFrame) -> DataFrame:
    """Return ``total_trx`` for each prescriber with prescriptions."""
    return rx.groupBy("hcp_id").agg(F.sum("trx").alias("total_trx"))


def calls_per_hcp(calls: DataFrame) -> DataFrame:
    """Return ``call_count`` for each prescriber with calls."""
    return calls.groupBy("hcp_id").agg(count("*").alias("call_count"))


def join_totals(df: DataFrame, totals: DataFrame, *keys: str) -> DataFrame:
    """Left-join numeric totals on ``keys``, filling unmatched rows with zeros."""
    measure_columns = [name for name in totals.columns if name not in keys]
    return df.join(totals, list(keys), "left").fillna(0, measure_columns)


def with_total_trx(hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Add each prescriber's ``total_trx``, or 0 if they have no prescriptions."""
    return join_totals(hcps, trx_per_hcp(rx), "hcp_id")


def with_call_count(hcps: DataFrame, calls: DataFrame) -> DataFrame:
    """Add each prescriber's ``call_count``, or 0 if they have no calls."""
    return join_totals(hcps, calls_per_hcp(calls), "hcp_id")


def volume_per_date(rx: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``trx``, ``nrx`` and ``rx_rows`` by prescriber, ``keys`` and raw ``month``."""
    return rx.groupBy("hcp_id", *keys, "month").agg(
        F.sum("trx").alias("trx"),
        F.sum("nrx").alias("nrx"),
        count("*").alias("rx_rows"),
    )


def volume_per_month(rx: DataFrame, *keys: str) -> DataFrame:
    """Aggregate like :func:`volume_per_date`, with ``month`` truncated to the month start."""
    return volume_per_date(rx.withColumn("month", month_start("month")), *keys)


def with_call_month(calls: DataFrame) -> DataFrame:
    """Add ``month``, the first day of the call's month."""
    return calls.withColumn("month", month_start("call_date"))


def call_months(calls: DataFrame) -> DataFrame:
    """Return the distinct months and channels in which each prescriber was called."""
    return with_call_month(calls).select("hcp_id", "month", "channel").distinct()


def channel_call_counts() -> list[Column]:
    """Return a call count aggregate per declared channel, aliased as in ``CHANNEL_CALLS``."""
    return [expr(f"{count_sql} AS {name}") for name, count_sql in CHANNEL_CALLS.items()]


def monthly_arrays(
    facts: DataFrame, day: str, months: Sequence[date], **aggregates: str
) -> DataFrame:
    """Compute each SQL aggregate per prescriber, as an array with one element per given month.

    Storing each time series in one row takes a single shuffle and needs no window or sort.
    """

    def build_monthly_array(aggregate: str) -> Column:
        elements = [
            f"{aggregate} FILTER (WHERE _month = DATE '{month}')" for month in months
        ]
        return expr(f"array({', '.join(elements)})")

    return (
        facts.filter(is_within_months(day, months))
        .withColumn("_month", month_start(day))
        .groupBy("hcp_id")
        .agg(
            *(
                build_monthly_array(aggregate).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
    )
