"""Test that rebalancing evens out territories with few, low-disruption reassignments."""

from datetime import date

import pytest

from rxfield.schemas import CALLS, HCPS, REPS
from rxfield.territories import rebalancing
from rxfield.territories.queries import territory_rebalancing
from rxfield.territories.rebalancing import rebalance
from tests.support import (
    assert_same_table,
    reference_rows,
    create_df,
    settings,
    to_pandas,
)


def make_skewed_market(rep_count: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Return the panel sizes and calls for a region with one overloaded rep.

    Every rep calls 20 of their own prescribers, and the first also owns 600 uncalled ones.
    """
    calls = [(n // 20, n + 600 * (n >= 20)) for n in range(20 * rep_count)]
    return [620, *[20] * (rep_count - 1)], calls


# Per region: the panel sizes, and calls as (rep, HCP). All scores are equal.
MARKETS = {
    "even": ([20, 21, 19], []),
    "even and long": ([3_000] * 8, []),
    "uneven": ([24, 10, 6, 0], []),
    "half called": ([6, 0], [(0, 0), (0, 1), (0, 2), (1, 3), (1, 4), (1, 5)]),
    **{
        f"desk among {rep_count}": make_skewed_market(rep_count)
        for rep_count in (128, 129, 640)
    },
}


@pytest.fixture(scope="module")
def moves(spark) -> dict[str, dict[int, int]]:
    """Map each reassigned prescriber to its new rep, per region, with both indexed from 0."""
    reps = []
    hcps = []
    calls = []
    ids_per_region = 100_000
    for region_index, (region, (panel_sizes, call_pairs)) in enumerate(MARKETS.items()):
        offset = region_index * ids_per_region
        assigned_reps = [
            offset + rep for rep, size in enumerate(panel_sizes) for _ in range(size)
        ]
        reps += [(offset + rep, "", region, 0) for rep in range(len(panel_sizes))]
        hcps += [
            (offset + n, "", region, 50, rep) for n, rep in enumerate(assigned_reps)
        ]
        calls += [
            (0, offset + rep, offset + hcp, date(2025, 1, 1), "email")
            for rep, hcp in call_pairs
        ]
    tables = zip((reps, hcps, calls), (REPS, HCPS, CALLS), strict=True)
    plan_df = rebalance(
        *(create_df(spark, rows, export.clean_schema) for rows, export in tables)
    )
    moves_by_region = {region: {} for region in MARKETS}
    for row in plan_df.where("is_moved").collect():
        moves_by_region[row.region][row.hcp_id % ids_per_region] = (
            row.new_rep_id % ids_per_region
        )
    return moves_by_region


def test_balanced_territories_are_unchanged(moves):
    assert moves["even"] == moves["even and long"] == {}


def test_reassigns_only_surplus_prescribers(moves):
    assert sorted(moves["uneven"].values()) == [2] * 4 + [3] * 10


def test_prescribers_called_by_their_rep_are_not_reassigned(moves):
    assert moves["half called"] == {3: 1, 4: 1, 5: 1}


@pytest.mark.parametrize("reps", [128, 129, 640])
def test_oversized_panel_loses_only_uncalled_prescribers_at_any_region_size(
    moves, reps
):
    moved_hcps = set(moves[f"desk among {reps}"])
    assert len(moved_hcps) >= 590 and moved_hcps <= set(range(20, 620))


@pytest.mark.parametrize("rep_count", [3, 60, 700])
def test_redistributes_panel_holding_a_third_of_large_region(spark, rep_count):
    reps_df = spark.range(rep_count).selectExpr("id AS rep_id", "'East' AS region")
    hcps_df = spark.range(12_600).selectExpr(
        "id AS hcp_id",
        "1 + pmod(hash(id), 99) AS potential_score",
        f"if(id < 4200, 0, id % {rep_count}) AS assigned_rep_id",
    )
    calls_df = hcps_df.selectExpr(
        "hcp_id",
        "assigned_rep_id AS rep_id",
        "explode(sequence(0, pmod(hash(-hcp_id), 5)))",
    )

    plan_pdf = to_pandas(rebalance(reps_df, hcps_df, calls_df))

    loads = plan_pdf.groupby("new_rep_id")[["potential_score", "call_count"]].sum()
    assert len(loads) == rep_count
    assert (loads.std() < 0.05 * loads.mean()).all()
    assert (loads.max() < 1.2 * loads.mean()).all()
    assert plan_pdf.is_moved.mean() < 0.36


def first_rep_after_rebalancing(spark, rep_count: int, call_counts: list[int]):
    """Return the first rep's potential and call count after rebalancing, relative to the mean.

    ``call_counts`` gives the number of calls to each prescriber in that rep's panel. The other
    reps have 20 prescribers each, and are within 9% of 1,000 potential points and of 100 calls.
    """
    reps_df = spark.range(rep_count).selectExpr("id AS rep_id", "'East' AS region")
    other_hcps_df = spark.range(20, 20 * rep_count).selectExpr(
        "id AS hcp_id",
        "45.5D + pmod(hash(id div 20), 19) / 2 AS potential_score",
        "id div 20 AS assigned_rep_id",
        "(91 + pmod(hash(-(id div 20)), 19) + id % 20) div 20 AS visits",
    )
    first_rep_hcps = [
        (-n, 50.0, 0, call_count) for n, call_count in enumerate(call_counts)
    ]
    hcps_df = other_hcps_df.union(
        create_df(spark, first_rep_hcps, other_hcps_df.schema.toDDL())
    )
    calls_df = hcps_df.selectExpr(
        "hcp_id", "assigned_rep_id AS rep_id", "explode(array_repeat(0, int(visits)))"
    )
    plan_pdf = to_pandas(rebalance(reps_df, hcps_df, calls_df))
    loads = plan_pdf.groupby("new_rep_id")[["potential_score", "call_count"]].sum()
    return loads.loc[0] / loads.mean()


@pytest.mark.parametrize("rep_count", [30, 3_000])
def test_rebalances_rep_overloaded_on_both_metrics_at_any_region_size(spark, rep_count):
    load_ratios = first_rep_after_rebalancing(spark, rep_count, [9, 10] * 10 + [0] * 20)
    assert (load_ratios <= 1.1).all()


def test_immovable_call_surplus_does_not_block_rebalancing_potential(spark):
    load_ratios = first_rep_after_rebalancing(spark, 30, [95] * 2 + [0] * 34)
    assert load_ratios.potential_score <= 1.1


def test_unchanged_panel_is_ranked_only_once(spark, monkeypatch):
    # The last rep is also overloaded, but reassigning such a large prescriber won't improve balance.
    panels = [[10] * 14, [10] * 6, [10] * 9, [10] * 9, [10] * 9, [10] * 9, [70, 70]]
    assignments = [(score, rep) for rep, panel in enumerate(panels) for score in panel]
    rows = [(n, "", "East", *assignment) for n, assignment in enumerate(assignments)]
    reps_df = spark.range(len(panels)).selectExpr("id AS rep_id", "'East' AS region")
    ranked_rep_ids = []
    original_with_position = rebalancing.with_position

    def record_and_rank(accounts_df, order, within, weight):
        if within == ["rep_id"]:
            ranked_rep_ids.extend({row.rep_id for row in accounts_df.collect()})
        return original_with_position(accounts_df, order, within, weight)

    monkeypatch.setattr(rebalancing, "with_position", record_and_rank)
    hcps_df = create_df(spark, rows, HCPS.clean_schema)
    calls_df = create_df(spark, [], CALLS.clean_schema)
    moved_rows = rebalance(reps_df, hcps_df, calls_df).where("is_moved").collect()

    assert {row.old_rep_id for row in moved_rows} == {0}
    assert ranked_rep_ids.count(6) == 1


def test_plan_includes_all_prescribers_and_reassigns_only_within_region(
    spark, data_dir
):
    region_by_rep = {
        rep.rep_id: rep.region for rep in reference_rows("clean_reps", data_dir)
    }
    rep_by_hcp = {
        hcp.hcp_id: hcp.assigned_rep_id
        for hcp in reference_rows("clean_hcps", data_dir)
    }

    plan_rows = territory_rebalancing(spark, data_dir).collect()

    assert len(plan_rows) == len(rep_by_hcp)
    assert {row.hcp_id: row.old_rep_id for row in plan_rows} == rep_by_hcp
    for row in plan_rows:
        assert row.is_moved == (row.new_rep_id != row.old_rep_id)
        if row.is_moved:
            assert (
                region_by_rep[row.new_rep_id]
                == region_by_rep[row.old_rep_id]
                is not None
            )


def test_reduces_potential_and_workload_imbalance(spark, typical):
    plan_pdf = to_pandas(territory_rebalancing(spark, typical)).dropna(subset="region")
    # Exclude the single pooled account, since no reassignment can balance its calls.
    plan_pdf = plan_pdf[plan_pdf.call_count < plan_pdf.call_count.max()]

    def compute_imbalance(rep_col: str):
        loads = plan_pdf.groupby(["region", rep_col])[
            ["potential_score", "call_count"]
        ].sum()
        return (loads / loads.groupby("region").transform("mean")).std()

    assert (
        compute_imbalance("new_rep_id") < 0.5 * compute_imbalance("old_rep_id")
    ).all()
    assert plan_pdf.is_moved.mean() < 0.25


def test_rebalancing_does_not_depend_on_partitioning(spark, odd):
    expected_df = territory_rebalancing(spark, odd)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_table(territory_rebalancing(spark, odd), expected_df)
