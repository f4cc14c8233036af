"""Test that unowned prescribers are allocated to the smallest panels in their region."""

from collections import Counter
from random import Random

import pytest

from rxfield.schemas import HCPS, REPS
from rxfield.territories.allocation import allocate_unowned
from rxfield.territories.queries import unowned_hcp_allocation
from tests.support import assert_same_table, reference_rows, create_df, settings


def assert_matches_greedy_allocation(allocation: list, reps: list, hcps: list) -> None:
    """Assert that panel sizes match a greedy assignment of prescribers to the smallest panel."""
    region_by_rep = {rep.rep_id: rep.region for rep in reps}
    unowned = [
        (hcp.hcp_id, hcp.region)
        for hcp in hcps
        if hcp.assigned_rep_id not in region_by_rep
    ]
    assert Counter(row[:2] for row in allocation) == Counter(unowned)

    expected = Counter(hcp.assigned_rep_id for hcp in hcps)
    actual = expected + Counter(row.new_rep_id for row in allocation)
    for _, region, new_rep_id in allocation:
        eligible_reps = [
            rep
            for rep in region_by_rep
            if region is not None and region_by_rep[rep] == region
        ]
        assert new_rep_id in (eligible_reps or [None])
        expected[min(eligible_reps, key=lambda rep: expected[rep], default=None)] += 1
    assert Counter(
        (region, actual[rep]) for rep, region in region_by_rep.items()
    ) == Counter((region, expected[rep]) for rep, region in region_by_rep.items())


def test_allocation_matches_greedy_on_exports(spark, data_dir):
    assert_matches_greedy_allocation(
        unowned_hcp_allocation(spark, data_dir).collect(),
        reference_rows("clean_reps", data_dir),
        reference_rows("clean_hcps", data_dir),
    )


@pytest.mark.parametrize("unowned_share", [0.05, 0.5, 1.0])
def test_allocation_matches_greedy_across_region_sizes(spark, unowned_share):
    rng = Random(2)

    def sample_region() -> str | None:
        return rng.choice(["large", None, str(rng.randrange(40))])

    def sample_rep_id() -> int | None:
        return None if rng.random() < unowned_share else int(150 * rng.random() ** 3)

    reps_df = create_df(
        spark, [(n, None, sample_region(), 0) for n in range(140)], REPS.clean_schema
    )
    hcps_df = create_df(
        spark,
        [(n, "", sample_region(), 1, sample_rep_id()) for n in range(2_000)],
        HCPS.clean_schema,
    )
    allocation_df = allocate_unowned(reps_df, hcps_df)
    assert_matches_greedy_allocation(
        allocation_df.collect(), reps_df.collect(), hcps_df.collect()
    )


def test_allocation_does_not_depend_on_partitioning(spark, odd):
    expected_df = unowned_hcp_allocation(spark, odd)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_table(unowned_hcp_allocation(spark, odd), expected_df)
