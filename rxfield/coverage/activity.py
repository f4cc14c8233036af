"""Call activity metrics by channel, time period and prescriber."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    median,
)

from rxfield.functions.dates import quarter_start
from rxfield.measures import CHANNEL_CALLS, channel_call_counts, with_call_month
from rxfield.operators.joins import null_safe_join

# 2**14 HyperLogLog registers give a standard error of 0.8% and use 8 kB per group.
_REACH_SKETCH_BITS = 14


def rep_channel_mix(hcps: DataFrame, calls: DataFrame) -> DataFrame:
    """Aggregate calls by channel, reach and off-territory calls per calling rep and quarter."""
    quarter = quarter_start("call_date").alias("quarter_start")
    calls_per_hcp = calls.groupBy("rep_id", quarter, "hcp_id").agg(
        *channel_call_counts(), count("*").alias("calls")
    )
    # Pooled accounts still have a row for each of many reps, so this join needs skew handling.
    return (
        null_safe_join(
            calls_per_hcp, hcps.select("hcp_id", "assigned_rep_id"), ["hcp_id"], "left"
        )
        .groupBy("rep_id", "quarter_start")
        .agg(
            *(F.sum(name).alias(name) for name in CHANNEL_CALLS),
            F.sum(col("calls") - sum(map(col, CHANNEL_CALLS))).alias("other_calls"),
            count("*").alias("hcps_called"),
            expr("sum(if(assigned_rep_id <> rep_id, calls, 0)) AS off_territory_calls"),
        )
    )


def call_recency(hcps: DataFrame, calls: DataFrame, report_date: date) -> DataFrame:
    """Return each prescriber's last call date and gaps between call days as of ``report_date``."""
    prev_call_date = lag("call_date").over(
        Window.partitionBy("hcp_id").orderBy("call_date")
    )
    recency_stats = (
        calls.filter(col("call_date") <= report_date)
        .select("hcp_id", "call_date")
        .distinct()
        .withColumn("gap", datediff("call_date", prev_call_date))
        .groupBy("hcp_id")
        .agg(
            count("*").alias("call_days"),
            F.max("call_date").alias("last_call_date"),
            datediff(lit(report_date), F.max("call_date")).alias("days_since_call"),
            F.max("gap").alias("longest_gap_days"),
            median("gap").alias("median_gap_days"),
        )
    )
    return (
        hcps.select("hcp_id")
        .join(recency_stats, "hcp_id", "left")
        .fillna({"call_days": 0})
    )


def approximate_reach(calls: DataFrame) -> DataFrame:
    """Count calls and approximate distinct prescribers over a cube of month and channel.

    HyperLogLog sketches are built once per month and channel, then merged for the coarser levels.
    """
    sketches = (
        with_call_month(calls)
        .groupBy("month", "channel")
        .agg(
            count("*").alias("calls"),
            hll_sketch_agg("hcp_id", _REACH_SKETCH_BITS).alias("reached"),
        )
    )
    grouping_levels = lit(["month_channel", "month", "channel", "all"])
    return (
        sketches.cube("month", "channel")
        .agg(
            grouping_levels[grouping_id().cast("int")].alias("grouped_by"),
            F.sum("calls").alias("call_count"),
            hll_sketch_estimate(hll_union_agg("reached")).alias("hcps_reached"),
        )
        .select("grouped_by", "month", "channel", "call_count", "hcps_reached")
    )
