"""Assign reps to prescribers whose volume is not credited to any rep."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull

from rxfield.operators.joins import salted_left_join, union_all, with_group_aggregates
from rxfield.operators.ordering import interval_lookup, with_position
from rxfield.sources.scratch import materialise
from rxfield.territories.balance import compute_panel_sizes


def allocate_unowned(reps: DataFrame, hcps: DataFrame) -> DataFrame:
    """Assign each prescriber with a null or unknown rep to a rep in their region, if one exists.

    Uses a water-filling algorithm that fills the smallest panels first. Unassigned prescribers are
    numbered within each region, each rep gets a range of numbers, and a range lookup matches them.
    """
    known_reps = reps.selectExpr("rep_id AS assigned_rep_id", "true AS is_owned")
    joined = salted_left_join(hcps, known_reps, ["assigned_rep_id"], spread_by="hcp_id")
    unmatched = joined.filter("is_owned IS NULL").selectExpr(
        "hcp_id", "region", "0L AS panel_size"
    )
    panels = compute_panel_sizes(reps, hcps)
    combined = union_all([unmatched, panels]).withColumn("is_rep", isnotnull("rep_id"))
    ranked = materialise(
        with_position(
            combined,
            ["panel_size", "rep_id", "hcp_id"],
            ["region", "is_rep"],
            "panel_size",
        )
    )
    unassigned = ranked.filter("NOT is_rep").selectExpr(
        "hcp_id", "region", "position AS number"
    )
    ranges = _compute_allocation_ranges(
        ranked.filter("is_rep"), unassigned.groupBy("region").count()
    )
    assignments = interval_lookup(
        unassigned, ranges, at="number", value="new_rep_id", within=["region"]
    )
    return assignments.drop("number")


def _compute_allocation_ranges(
    panels: DataFrame, unassigned_counts: DataFrame
) -> DataFrame:
    """Return the starting prescriber ``number`` of the range allocated to each receiving rep.

    ``panels`` are ranked by ascending size. A rep is eligible if there are enough unassigned
    prescribers to raise all smaller panels to that rep's size. Eligible reps end with equal panel
    sizes, and any remainder is distributed one per rep in rank order.
    """
    eligible_reps = salted_left_join(
        panels, unassigned_counts, ["region"], spread_by="rep_id"
    ).filter("position * panel_size - running_weight <= count")
    target_size_aggs = {
        "level": expr("max(count + running_weight) div count(*)"),
        "left_over": expr("max(count + running_weight) % count(*)"),
    }
    offset_sql = "(position - 1) * level + least(position - 1, left_over) - (running_weight - panel_size)"
    return (
        with_group_aggregates(
            eligible_reps, ["region"], target_size_aggs, spread_by="rep_id"
        )
        .filter("level + if(position <= left_over, 1, 0) > panel_size")
        .selectExpr("region", "rep_id AS new_rep_id", f"1 + {offset_sql} AS number")
    )
