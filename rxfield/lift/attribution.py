"""Call attribution using control groups, lagged responses and a last-touch model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    expr,
    posexplode,
    stddev_samp,
    struct,
    when,
)

from rxfield.functions.dates import month_number, month_start
from rxfield.lift.series import monthly_changes
from rxfield.measures import (
    call_months,
    volume_per_date,
    volume_per_month,
    with_call_month,
)
from rxfield.operators.joins import as_of_join, with_group_aggregates
from rxfield.sources.scratch import materialise


def exposure_effect(calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Compare volume changes between prescriber-months with and without calls."""
    exposed = (
        with_call_month(calls)
        .selectExpr("hcp_id", "month", "true AS was_called")
        .distinct()
    )
    return (
        monthly_changes(rx)
        .filter("trx_change IS NOT NULL")
        .join(exposed, ["hcp_id", "month"], "left")
        .fillna({"was_called": False})
        .groupBy("was_called")
        .agg(
            count("*").alias("hcp_months"),
            F.sum("trx_change").alias("total_change"),
            avg("trx_change").alias("mean_change"),
            stddev_samp("trx_change").alias("stddev_change"),
        )
    )


def response_by_lag(calls: DataFrame, rx: DataFrame, max_lag: int = 3) -> DataFrame:
    """Average the volume change from the pre-call month by channel, at lags 0 to ``max_lag``."""
    # Each row is the baseline for the following month, which may itself have no prescriptions.
    responses = [
        _trx_at_month_offset(lag + 1) - col("trx") for lag in range(max_lag + 1)
    ]
    baselines = _monthly_volume_with_index(rx).select(
        "hcp_id",
        add_months("month", 1).alias("month"),
        array(*responses).alias("responses"),
    )
    return (
        baselines.join(call_months(calls), ["hcp_id", "month"])
        .select("channel", posexplode("responses").alias("lag_months", "response"))
        .filter("response IS NOT NULL")
        .groupBy("channel", "lag_months")
        .agg(count("*").alias("observations"), avg("response").alias("mean_response"))
    )


def matched_control_lift(hcps: DataFrame, calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Compute each channel's lift over uncalled prescribers matched on potential score and month.

    Cases and controls are pre-aggregated by score and month, which avoids a pairwise join.
    """
    strata = materialise(
        _monthly_volume_with_index(rx)
        .withColumn("change", col("trx") - _trx_at_month_offset(-1))
        .filter("change IS NOT NULL")
        .join(hcps.select("hcp_id", "potential_score"), "hcp_id")
        .join(call_months(calls), ["hcp_id", "month"], "left")
        .groupBy("potential_score", "month", "channel")
        .agg(count("*").alias("hcps"), F.sum("change").alias("change"))
    )
    control = {"control": expr("max(change / hcps) FILTER (WHERE channel IS NULL)")}
    return (
        with_group_aggregates(
            strata, ["potential_score", "month"], control, spread_by="channel"
        )
        .filter("channel IS NOT NULL AND control IS NOT NULL")
        .groupBy("channel")
        .agg(
            F.sum("hcps").alias("case_count"),
            expr("sum(change) / sum(hcps) AS case_change"),
            expr("sum(control * hcps) / sum(hcps) AS control_change"),
        )
        .withColumn("net_lift", col("case_change") - col("control_change"))
    )


def last_touch(calls: DataFrame, rx: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Attribute monthly volume to the channel of the latest prior call in the lookback window.

    The channel is null if there is no such call. Same-day ties are broken by the highest call ID.
    """
    touchpoints = calls.groupBy("hcp_id", date_add("call_date", 1).alias("month")).agg(
        F.max(struct("call_id", "call_date", "channel")).alias("touch")
    )
    is_within_lookback = datediff("month", "touch.call_date") <= lookback_days
    return (
        as_of_join(
            volume_per_date(rx), touchpoints, key="hcp_id", day="month", state="touch"
        )
        .groupBy(
            month_start("month").alias("month"),
            when(is_within_lookback, col("touch.channel")).alias("channel"),
        )
        .agg(
            F.sum("rx_rows").alias("rx_rows"),
            F.sum("trx").alias("total_trx"),
            F.sum("nrx").alias("total_nrx"),
        )
    )


def _monthly_volume_with_index(rx: DataFrame) -> DataFrame:
    return volume_per_month(rx).withColumn("month_number", month_number("month"))


def _trx_at_month_offset(offset: int) -> Column:
    """Return the prescriber's volume exactly ``offset`` calendar months later; null if absent."""
    window = Window.partitionBy("hcp_id").orderBy("month_number")
    return F.max("trx").over(window.rangeBetween(offset, offset))
