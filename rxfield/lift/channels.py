"""Channel lift: the mean change in a prescriber's volume in the months they were called.

An observation is a (prescriber, month, channel) with a call and a non-null volume change. Repeat
calls are deduplicated, and a month with calls on two channels counts toward both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, desc, expr, when

from rxfield.functions.numbers import rounded_ratio
from rxfield.lift.series import change_from_previous, monthly_changes
from rxfield.measures import call_months, volume_per_date
from rxfield.operators.joins import with_group_aggregates
from rxfield.segmentation.deciles import compute_potential_deciles
from rxfield.sources.scratch import materialise


def build_observations(called_months: DataFrame, changes: DataFrame) -> DataFrame:
    """Join distinct call months to rows with a non-null ``trx_change``."""
    return changes.filter("trx_change IS NOT NULL").join(
        called_months, ["hcp_id", "month"]
    )


def observations(calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Build observations of volume change across all products from the cleaned tables."""
    return build_observations(call_months(calls), monthly_changes(rx))


def channel_lift(calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Return the mean volume change per channel, rounded to two decimals, in descending order."""
    lift = rounded_ratio(F.sum("trx_change"), count("*"), digits=2)
    return (
        observations(calls, rx)
        .groupBy("channel")
        .agg(lift.cast("double").alias("avg_trx_change_after_call"))
        .orderBy(desc("avg_trx_change_after_call"), "channel")
    )


def lift_by_decile(hcps: DataFrame, calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Compute lift by channel and potential decile."""
    # The changes are already partitioned by prescriber, so this join does not reshuffle them.
    changes = monthly_changes(rx).join(compute_potential_deciles(hcps), "hcp_id")
    return (
        build_observations(call_months(calls), changes)
        .groupBy("decile", "channel")
        .agg(count("*").alias("observations"), avg("trx_change").alias("mean_change"))
    )


def lift_by_product(calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Compute lift in total (TRx) and new (NRx) prescriptions by channel and product."""
    changes = volume_per_date(rx, "product").withColumns(
        {
            "trx_change": change_from_previous("trx", "product"),
            "nrx_change": change_from_previous("nrx", "product"),
        }
    )
    return (
        build_observations(call_months(calls), changes)
        .groupBy("product", "channel")
        .agg(
            count("*").alias("observations"),
            avg("trx_change").alias("mean_trx_change"),
            avg("nrx_change").alias("mean_nrx_change"),
        )
    )


def lift_with_standard_error(calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Compute each channel's lift with a standard error clustered by prescriber.

    A prescriber's monthly observations are correlated, so the naive standard error would be biased.
    """
    hcp_totals = materialise(
        observations(calls, rx)
        .groupBy("channel", "hcp_id")
        .agg(count("*").alias("months"), F.sum("trx_change").alias("change"))
    )
    mean = F.sum("change") / F.sum("months")
    std_error = expr("sqrt(sum(pow(change - mean * months, 2))) / sum(months)")
    return (
        with_group_aggregates(
            hcp_totals, ["channel"], {"mean": mean}, spread_by="hcp_id"
        )
        .groupBy("channel")
        .agg(
            F.sum("months").alias("observations"),
            count("*").alias("hcp_count"),
            mean.alias("mean_change"),
            when(count("*") > 1, std_error).alias("std_error"),
        )
    )
