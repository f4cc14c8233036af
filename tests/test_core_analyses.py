"""Test the four core analyses against hand-calculated results on a synthetic dataset."""

from datetime import date

import pytest

from rxfield.coverage.cadence import call_plan_gap
from rxfield.incentives.payouts import incentive_compensation
from rxfield.lift.channels import channel_lift
from rxfield.schemas import CALLS, HCPS, REPS, RX
from rxfield.segmentation.deciles import segment_hcps
from tests.support import create_df, sorted_rows

# hcp_id -> (potential score, assigned rep). Rep 9 is missing from the reps table.
PRESCRIBERS = {
    1: (90, 1),
    2: (70, 1),
    3: (70, 2),
    4: (40, None),
    5: (20, 9),
    6: (10, 3),
}
# hcp_id -> {month: TRx}. HCP 7 is missing from the hcps table.
VOLUMES = {
    1: {1: 10, 2: 25},
    2: {1: 40, 4: 55},
    3: {2: 90},
    4: {1: 90},
    7: {1: 8, 2: 4},
}
# (hcp_id, month, channel) -> call count.
CONTACTS = {
    (1, 1, "virtual"): 1,
    (1, 2, "in-person"): 10,
    (1, 2, "email"): 1,
    (2, 4, "email"): 11,
    (3, 3, "email"): 6,
    (6, 1, "email"): 2,
    (7, 2, "email"): 1,
}


@pytest.fixture
def hcps(spark):
    rows = [(hcp, "Oncology", "North", *fields) for hcp, fields in PRESCRIBERS.items()]
    return create_df(spark, rows, HCPS.clean_schema)


@pytest.fixture
def rx(spark):
    rows = [
        (0, hcp, "Alpha", date(2025, month, 1), trx, 0)
        for hcp, trx_by_month in VOLUMES.items()
        for month, trx in trx_by_month.items()
    ]
    return create_df(spark, rows, RX.clean_schema)


@pytest.fixture
def calls(spark):
    rows = [
        (0, 1, hcp, date(2025, month, 1 + n), channel)
        for (hcp, month, channel), count in CONTACTS.items()
        for n in range(count)
    ]
    return create_df(spark, rows, CALLS.clean_schema)


def test_both_rankings_break_ties_by_lowest_hcp_id(hcps, rx):
    segments_df = segment_hcps(hcps, rx).drop("specialty", "region", "potential_score")
    assert sorted_rows(segments_df) == [
        (1, 35, 1, 4),
        (2, 95, 2, 1),
        (3, 90, 3, 2),
        (4, 90, 4, 3),
        (5, 0, 5, 5),
        (6, 0, 6, 6),
    ]


def test_hcp_at_exact_call_target_is_not_underserved(hcps, calls):
    gap_df = call_plan_gap(hcps, calls).select("decile", "pct_under_served")
    assert gap_df.collect() == [(1, 0), (2, 100), (3, 0), (4, 100), (5, 100), (6, 0)]


def test_payouts_use_assigned_hcps_and_sort_by_attainment_descending(spark, hcps, rx):
    quotas = {0: 0, 1: 100, 2: 100, 3: 500}
    reps_df = create_df(
        spark,
        [(rep, "", "", quota) for rep, quota in quotas.items()],
        REPS.clean_schema,
    )
    assert incentive_compensation(reps_df, hcps, rx).drop("rep_name").collect() == [
        (1, 100, 130, 130.0, 80_000.0),
        (2, 100, 90, 90.0, 25_000.0),
        (3, 500, 0, 0.0, 0.0),
        (0, 0, 0, None, None),
    ]


def test_lift_skips_missing_months_and_counts_each_month_once_per_channel(calls, rx):
    assert channel_lift(calls, rx).collect() == [("in-person", 15.0), ("email", 8.67)]
