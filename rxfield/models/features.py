"""Prescriber-level features built from prescriptions and calls."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr

from rxfield.functions.numbers import log_volume
from rxfield.measures import (
    CHANNEL_CALLS,
    channel_call_counts,
    monthly_arrays,
    join_totals,
)
from rxfield.schemas import CHANNELS

LOG_CALL_COLUMNS = list(CHANNELS.values())


def is_held_out() -> Column:
    """Return whether a prescriber is in the 20% test set, which is excluded from training."""
    return col("hcp_id") % 5 == 0


def with_activity(hcps: DataFrame, calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Add totals over all dates: ``total_trx``, ``positive_rows`` and the ``CHANNEL_CALLS``.

    ``log_trx`` and ``LOG_CALL_COLUMNS`` hold the log1p-transformed volume and call counts.
    """
    rx_totals = rx.groupBy("hcp_id").agg(
        F.sum("trx").alias("total_trx"), count_if(col("trx") > 0).alias("positive_rows")
    )
    call_counts = calls.groupBy("hcp_id").agg(*channel_call_counts())
    log_counts = dict(
        zip(LOG_CALL_COLUMNS, map(log_volume, CHANNEL_CALLS), strict=True)
    )
    return join_totals(
        join_totals(hcps, rx_totals, "hcp_id"), call_counts, "hcp_id"
    ).withColumns({"log_trx": log_volume("total_trx"), **log_counts})


def with_history(
    hcps: DataFrame,
    calls: DataFrame,
    rx: DataFrame,
    months: Sequence[date],
    **call_counts: str,
) -> DataFrame:
    """Add monthly arrays for ``trx`` (null in months with no rows) and each of ``call_counts``."""
    default_calls = expr(f"array_repeat(0L, {len(months)})")
    default_trx = expr(f"array_repeat(CAST(NULL AS BIGINT), {len(months)})")
    return (
        hcps.join(monthly_arrays(rx, "month", months, trx="sum(trx)"), "hcp_id", "left")
        .join(
            monthly_arrays(calls, "call_date", months, **call_counts), "hcp_id", "left"
        )
        .withColumn("trx", coalesce("trx", default_trx))
        .withColumns({name: coalesce(name, default_calls) for name in call_counts})
    )


def array_sum_sql(array_sql: str) -> str:
    """Return SQL for the sum of an integer array, treating nulls as 0."""
    return f"aggregate({array_sql}, 0L, (total, value) -> total + coalesce(value, 0))"


def positive_median_sql(array_sql: str) -> str:
    """Return SQL for the median of an array's positive values, or 0 if there are none."""
    median_sql = "(get(v, (size(v) - 1) div 2) + get(v, size(v) div 2)) / 2"
    sorted_positives_sql = f"sort_array(filter({array_sql}, value -> value > 0))"
    return (
        f"coalesce(transform(array({sorted_positives_sql}), v -> {median_sql})[0], 0)"
    )
