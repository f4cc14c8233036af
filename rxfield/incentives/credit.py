"""Prescription credit allocation. Each result reconciles to the total volume in ``rx``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnull, when

from rxfield.etl.master_data import CHANGE_ORDER
from rxfield.functions.dates import quarter_start
from rxfield.functions.numbers import zero_if_null
from rxfield.measures import volume_per_date, volume_per_month, with_call_month
from rxfield.operators.dedup import keep_last
from rxfield.operators.joins import (
    as_of_join,
    null_safe_join,
    salted_left_join,
    union_all,
)
from rxfield.sources.scratch import materialise


def reconcile_credit(reps: DataFrame, hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Aggregate monthly volume by credit status: credited, or the reason no rep is credited."""
    assignments = salted_left_join(
        hcps.select("hcp_id", "assigned_rep_id"),
        reps.selectExpr("rep_id AS assigned_rep_id", "true AS rep_is_listed"),
        ["assigned_rep_id"],
        spread_by="hcp_id",
    )
    status = (
        when(isnull("assigned_rep_id"), "no_rep")
        .when(col("rep_is_listed"), "credited")
        .otherwise("unlisted_rep")
    )
    return (
        volume_per_month(rx)
        .join(
            assignments.select("hcp_id", status.alias("credit_status")),
            "hcp_id",
            "left",
        )
        .fillna({"credit_status": "unlisted_hcp"})
        .groupBy("month", "credit_status")
        .agg(
            F.sum("rx_rows").alias("rx_rows"),
            count("*").alias("hcp_count"),
            F.sum("trx").alias("total_trx"),
        )
    )


def credit_by_calls(hcps: DataFrame, calls: DataFrame, rx: DataFrame) -> DataFrame:
    """Allocate each prescriber's monthly volume to reps in proportion to their calls that month.

    Volume in months without calls goes to the assigned rep, or to a null ``rep_id`` if unassigned.
    """
    keys = ["hcp_id", "month"]
    rep_calls = materialise(with_call_month(calls).groupBy(*keys, "rep_id").count())
    call_totals = rep_calls.groupBy(*keys).agg(F.sum("count").alias("all_calls"))
    volumes = materialise(
        volume_per_month(rx).select(*keys, "trx").join(call_totals, keys, "left")
    )

    # Every rep may have called a pooled account in the same month, so this join must handle skew.
    called_credit = null_safe_join(
        rep_calls, volumes.filter("all_calls > 0"), keys
    ).selectExpr("rep_id", "trx * (count / all_calls) AS called_trx")
    uncalled_credit = (
        volumes.filter("all_calls IS NULL")
        .groupBy("hcp_id")
        .agg(F.sum("trx").alias("uncalled_trx"))
        .join(hcps.selectExpr("hcp_id", "assigned_rep_id AS rep_id"), "hcp_id", "left")
    )
    totals = [
        zero_if_null(F.sum(name)).alias(name) for name in ("called_trx", "uncalled_trx")
    ]
    return union_all([called_credit, uncalled_credit]).groupBy("rep_id").agg(*totals)


def credit_by_dated_owner(
    hcps: DataFrame, changes: DataFrame, rx: DataFrame
) -> DataFrame:
    """Aggregate quarterly volume by the rep assigned as of the start of each booking date."""
    # A change made after midnight takes effect the following day.
    start_date = expr("date_add(CAST(changed_at - INTERVAL 1 MICROSECOND AS DATE), 1)")
    history = keep_last(
        changes.withColumn("month", start_date), ["hcp_id", "month"], CHANGE_ORDER
    )
    history = history.withColumn(
        "edit", expr("struct(if(is_deleted, NULL, assigned_rep_id) AS rep)")
    )
    return (
        as_of_join(
            volume_per_date(rx), history, key="hcp_id", day="month", state="edit"
        )
        .join(hcps.select("hcp_id", "assigned_rep_id"), "hcp_id", "left")
        .groupBy(
            expr("if(edit IS NULL, assigned_rep_id, edit.rep) AS rep_id"),
            quarter_start("month").alias("quarter_start"),
        )
        .agg(
            count_distinct("hcp_id").alias("hcp_count"),
            F.sum("trx").alias("credited_trx"),
        )
    )
