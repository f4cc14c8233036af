"""Prescription volume by product. Product names are not normalised, and null is its own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    first,
    grouping,
    percentile_approx,
    try_divide,
    when,
)

from rxfield.functions.dates import month_number, month_start
from rxfield.functions.numbers import percent
from rxfield.measures import volume_per_month
from rxfield.operators.joins import with_group_aggregates
from rxfield.sources.scratch import materialise

# A rank error of 0.1% keeps each group's sketch at a few kilobytes.
_PERCENTILE_ACCURACY = 1_000


def compute_monthly_trend(rx: DataFrame) -> DataFrame:
    """Compute volume, prescriber count, portfolio share and growth per product and month."""
    monthly = materialise(
        rx.groupBy("product", month_start("month").alias("month")).agg(
            *_volume_sums(),
            expr("count(DISTINCT if(trx > 0, hcp_id, NULL)) AS prescribers"),
        )
    )
    prev_month = (
        Window.partitionBy("product")
        .orderBy(month_number("month"))
        .rangeBetween(-1, -1)
    )
    prev_trx = F.max("trx").over(prev_month)
    aggregates = {"portfolio_trx": F.sum("trx")}
    return with_group_aggregates(
        monthly, ["month"], aggregates, spread_by="product"
    ).select(
        *monthly.columns,
        try_divide("trx", "portfolio_trx").alias("trx_share"),
        percent(col("trx") - prev_trx, prev_trx).alias("growth_pct"),
    )


def build_volume_cube(hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Build a cube of volume and distinct prescribers over region, specialty and product.

    Each prescriber has one region and one specialty, so prescriber counts are additive across
    those dimensions. Only product needs a per-prescriber subtotal; the cube is then built from
    the pre-aggregated totals.
    """
    per_hcp = (
        rx.groupBy("hcp_id", "product")
        .agg(*_volume_sums())
        .groupingSets([["hcp_id", "product"], ["hcp_id"]], "hcp_id", "product")
        .agg(*_volume_sums(), _initial_if_grouped("product").alias("product_level"))
    )
    product_cols = ["product_level", "product"]
    totals = (
        per_hcp.join(hcps, "hcp_id")
        .groupBy("region", "specialty", *product_cols)
        .agg(*_volume_sums(), count("*").alias("hcps"))
    )
    dim_sets = [["region", "specialty"], ["region"], ["specialty"], []]
    level_label = concat(
        *map(_initial_if_grouped, ("region", "specialty")), "product_level"
    )
    return (
        totals.groupingSets(
            [dims + product_cols for dims in dim_sets], *dim_sets[0], *product_cols
        )
        .agg(
            *_volume_sums(),
            F.sum("hcps").alias("hcp_count"),
            level_label.alias("initials"),
        )
        .selectExpr(
            "if(initials = '', 'all', initials) AS grouped_by",
            "region",
            "specialty",
            "product",
            "trx AS total_trx",
            "nrx AS total_nrx",
            "hcp_count",
        )
    )


def compute_cohort_retention(rx: DataFrame) -> DataFrame:
    """Compute monthly prescriber retention by non-null product and first active month."""
    active = volume_per_month(rx.filter("product IS NOT NULL"), "product").filter(
        "trx > 0"
    )
    first_month = F.min("month").over(Window.partitionBy("hcp_id", "product"))
    months_since = month_number("month") - month_number("cohort_month")
    cohort_window = Window.partitionBy("product", "cohort_month").orderBy(
        "months_since"
    )
    return (
        active.withColumn("cohort_month", first_month)
        .groupBy("product", "cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_hcps"))
        .withColumn("cohort_size", first("active_hcps").over(cohort_window))
        .withColumn("retention", col("active_hcps") / col("cohort_size"))
    )


def approximate_percentiles(
    rx: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of prescriber volume per product and month."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx("trx", quantiles, _PERCENTILE_ACCURACY)
    return (
        volume_per_month(rx, "product")
        .groupBy("product", "month")
        .agg(
            count("*").alias("hcp_count"),
            *(
                estimates[i].alias(f"p{percentile}_trx")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def _volume_sums() -> list[Column]:
    return [F.sum("trx").alias("trx"), F.sum("nrx").alias("nrx")]


def _initial_if_grouped(column: str) -> Column:
    return when(grouping(column) == 0, column[0]).otherwise("")
