"""Prescriber targeting analyses built on the segmentation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, pmod, try_divide

from rxfield.functions.dates import is_within_months
from rxfield.measures import with_total_trx, join_totals
from rxfield.operators.ordering import with_position
from rxfield.plans.calendar import PLAN_YEAR, months_in_year
from rxfield.segmentation.deciles import NUM_DECILES, with_decile, with_segments
from rxfield.sources.scratch import materialise


def rank_growth_targets(hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Rank, per rep, the prescribers in the top half by potential and bottom half by volume.

    Targets are ordered by the gap between the two deciles, then by score, both descending.
    """
    midpoint = NUM_DECILES // 2
    segments_df = with_segments(
        hcps.select("hcp_id", "assigned_rep_id", "potential_score"), rx
    )
    targets_df = segments_df.filter(
        f"potential_decile <= {midpoint} AND actual_decile > {midpoint}"
    )
    decile_gap = col("actual_decile") - col("potential_decile")
    ranked_df = with_position(
        targets_df,
        [decile_gap.desc(), desc("potential_score"), "hcp_id"],
        within=["assigned_rep_id"],
    )
    return ranked_df.select(
        "hcp_id",
        "assigned_rep_id",
        "potential_decile",
        "actual_decile",
        "total_trx",
        col("position").alias("target_rank"),
    )


def build_segment_matrix(hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Compute the prescriber count, volume and volume share for each pair of deciles."""
    matrix_df = materialise(
        with_segments(hcps.select("hcp_id", "potential_score"), rx)
        .groupBy("potential_decile", "actual_decile")
        .agg(count("*").alias("hcp_count"), F.sum("total_trx").alias("segment_trx"))
    )
    grand_total_trx = matrix_df.agg(F.sum("segment_trx")).scalar()
    return matrix_df.withColumn("trx_share", try_divide("segment_trx", grand_total_trx))


def build_scatter_grid(
    hcps: DataFrame, rx: DataFrame, bin_width: int = 50
) -> DataFrame:
    """Bin the score vs. volume scatter plot, with each bin's mean potential decile for colour."""
    points_df = with_total_trx(hcps.select("hcp_id", "potential_score"), rx)
    trx_bin = col("total_trx") - pmod("total_trx", lit(bin_width))
    return (
        with_decile(points_df, "decile", by="potential_score")
        .groupBy("potential_score", trx_bin.alias("trx_bin"))
        .agg(count("*").alias("hcp_count"), avg("decile").alias("mean_decile"))
    )


def compute_decile_migration(
    hcps: DataFrame, rx: DataFrame, year: int = PLAN_YEAR
) -> DataFrame:
    """Count prescribers' volume decile transitions from the first to the second half of a year."""
    half_year_trx_df = (
        rx.filter(is_within_months("month", months_in_year(year)))
        .groupBy("hcp_id")
        .agg(
            expr("sum(trx) FILTER (WHERE month(month) <= 6) AS first_half"),
            expr("sum(trx) FILTER (WHERE month(month) > 6) AS second_half"),
        )
    )
    volumes_df = join_totals(hcps.select("hcp_id"), half_year_trx_df, "hcp_id")
    first_half_deciles_df = with_decile(volumes_df, "from_decile", by="first_half")
    return (
        with_decile(first_half_deciles_df, "to_decile", by="second_half")
        .groupBy("from_decile", "to_decile")
        .agg(
            count("*").alias("hcp_count"),
            expr("sum(second_half - first_half) AS trx_change"),
        )
    )


def compute_trx_concentration(hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Rank all prescribers by volume, with cumulative TRx and its share of the total."""
    totals_df = with_total_trx(hcps.select("hcp_id"), rx)
    return with_position(
        totals_df, [desc("total_trx"), "hcp_id"], weight="total_trx"
    ).selectExpr(
        "hcp_id",
        "total_trx",
        "position AS trx_rank",
        "running_weight AS cumulative_trx",
        "try_divide(running_weight, group_weight) AS cumulative_share",
    )
