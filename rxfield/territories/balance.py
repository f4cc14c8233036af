"""Territory balance metrics and overlap detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, try_divide

from rxfield.functions.numbers import zero_if_null
from rxfield.measures import join_totals
from rxfield.operators.components import find_connected_components
from rxfield.operators.joins import with_group_aggregates
from rxfield.sources.scratch import materialise


def compute_panel_sizes(reps: DataFrame, hcps: DataFrame) -> DataFrame:
    """Return ``panel_size`` for each rep with a region, as only they can be assigned prescribers."""
    assignments = hcps.selectExpr("assigned_rep_id AS rep_id")
    panel_sizes = assignments.groupBy("rep_id").agg(count("*").alias("panel_size"))
    return join_totals(reps.select("rep_id", "region").dropna(), panel_sizes, "rep_id")


def compute_territory_balance(reps: DataFrame, hcps: DataFrame) -> DataFrame:
    """Compute each rep's panel size, potential, and potential relative to the regional mean."""
    rep_region_totals = hcps.groupBy(
        col("assigned_rep_id").alias("rep_id"), col("region").alias("hcp_region")
    ).agg(count("*").alias("hcps"), F.sum("potential_score").alias("potential"))
    panels = materialise(
        reps.join(rep_region_totals, "rep_id", "left")
        .groupBy("rep_id", "region")
        .agg(
            zero_if_null(F.sum("hcps")).alias("panel_size"),
            zero_if_null(F.sum("potential")).alias("panel_potential"),
            expr("sum(if(hcp_region <> region, hcps, 0)) AS out_of_region_hcps"),
        )
    )
    region_aggs = {"region_mean": avg("panel_potential")}
    return with_group_aggregates(
        panels, ["region"], region_aggs, spread_by="rep_id"
    ).select(
        *panels.columns,
        try_divide("panel_potential", "region_mean").alias("potential_index")
    )


def find_shared_territory_groups(
    calls: DataFrame, channel: str = "in-person"
) -> DataFrame:
    """Find connected components of reps who called the same prescribers through ``channel``.

    Each rep is linked only to the lowest ``rep_id`` that called the prescriber. This gives the same
    components as linking every pair of reps, with one edge per distinct rep-prescriber pair.
    """
    hcp_rep_pairs = materialise(
        calls.filter(col("channel") == channel).select("hcp_id", "rep_id").distinct()
    )
    hcp_aggs = {"lowest_caller": F.min("rep_id")}
    edges = materialise(
        with_group_aggregates(hcp_rep_pairs, ["hcp_id"], hcp_aggs, spread_by="rep_id")
        .groupBy("rep_id", "lowest_caller")
        .count()
    )
    components = find_connected_components(
        edges.select("rep_id", "lowest_caller")
    ).toDF("rep_id", "root")
    # Attribute each prescriber only to the lowest rep_id that called them to avoid double-counting.
    members = (
        edges.groupBy("rep_id")
        .agg(expr("sum(if(rep_id = lowest_caller, count, 0)) AS hcps"))
        .join(components, "rep_id", "left")
        .select("rep_id", coalesce("root", "rep_id").alias("group_id"), "hcps")
    )
    group_aggs = {"group_reps": count("*"), "group_hcps": F.sum("hcps")}
    return with_group_aggregates(
        members, ["group_id"], group_aggs, spread_by="rep_id"
    ).drop("hcps")
