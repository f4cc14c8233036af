"""Test queries against hand-calculated examples and invariants that hold for any input."""

from datetime import date, datetime, timedelta

import pytest

from rxfield import catalog
from rxfield.etl.load import CleanTables
from tests.support import sorted_rows, write_deliveries


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a query runner that fills in line numbers, IDs and defaults for partial rows."""

    def run_query(
        name: str, reps=(), hcps=(), calls=(), rx=(), **extra_deliveries
    ) -> list[tuple]:
        data_dir = write_deliveries(
            tmp_path,
            reps_export=[(rep, rep, "Li", "North", quota) for rep, quota in reps],
            hcps_export=[
                (hcp, hcp, "Oncology", "North", score, rep) for hcp, score, rep in hcps
            ],
            calls_export=[(n, n, *call) for n, call in enumerate(calls)],
            rx_export=[
                (n, n, hcp, "A", f"2025-{month:02}-01", trx, 0)
                for n, (hcp, month, trx) in enumerate(rx)
            ],
            **extra_deliveries,
        )
        return sorted_rows(catalog.get_all_queries()[name](spark, data_dir))

    return run_query


@pytest.mark.parametrize(
    ("name", "credit"),
    [
        ("trx_credit_reconciliation", ["total_trx"]),
        ("call_based_credit", ["called_trx", "uncalled_trx"]),
        ("ownership_dated_credit", ["credited_trx"]),
        ("last_touch_attribution", ["total_trx"]),
    ],
)
def test_credit_sums_to_total_trx(spark, run_of, odd, as_if_large, name, credit):
    (total_trx,) = CleanTables(spark, odd).rx.selectExpr("sum(trx)").first()
    credit_pdf = run_of(name, odd).result.select(credit).to_pandas()
    assert credit_pdf.to_numpy().sum() == pytest.approx(total_trx)


def test_reconciliation_reports_reason_for_uncredited_trx(result_of):
    rows = result_of(
        "trx_credit_reconciliation",
        reps=[(1, 100)],
        hcps=[(1, 50, 1), (2, 50, None), (3, 50, 9)],
        rx=[(1, 1, 10), (2, 1, 20), (3, 1, 30), (4, 1, 40)],
    )
    trx_by_status = {status: trx for _, status, _, _, trx in rows}
    assert trx_by_status == {
        "credited": 10,
        "no_rep": 20,
        "unlisted_rep": 30,
        "unlisted_hcp": 40,
    }


def test_monthly_credit_is_split_by_calls_and_falls_back_to_assigned_rep(result_of):
    calls = [(rep, 1, "2025-01-20", "email") for rep in (7, 7, 8)]
    rx = [(1, 1, 90), (1, 2, 40), (2, 1, 5)]
    rows = result_of("call_based_credit", hcps=[(1, 50, 8)], calls=calls, rx=rx)
    assert rows == [(None, 0, 5), (7, 60, 0), (8, 30, 40)]


def test_credit_goes_to_rep_assigned_at_month_start(result_of):
    changes = [
        (1, datetime(2025, 2, 1), False, 1, None, None, None, 8),
        (2, datetime(2025, 3, 1, 0, 1), True, 1, None, None, None, None),
    ]
    rx = [(1, 1, 1), (1, 2, 20), (1, 3, 300), (1, 4, 4_000)]
    rows = result_of(
        "ownership_dated_credit", hcps=[(1, 50, 7)], rx=rx, hcp_changes=changes
    )
    assert {rep: trx for rep, _, _, trx in rows} == {7: 1, 8: 320, None: 4_000}


def test_attribution_lookback_window_is_one_to_ninety_days(result_of):
    rx_date = date(2025, 6, 1)
    lag_days = (0, 1, 90, 91)
    calls = [(1, lag, str(rx_date - timedelta(lag)), f"day {lag}") for lag in lag_days]
    rows = result_of(
        "last_touch_attribution", calls=calls, rx=[(lag, 6, 10) for lag in lag_days]
    )
    assert [row[1:4] for row in rows] == [
        (None, 2, 20),
        ("day 1", 1, 10),
        ("day 90", 1, 10),
    ]


def test_lift_is_net_of_uncalled_controls_matched_on_score(result_of):
    scores = {1: 50, 2: 50, 3: 50, 4: 60, 5: 70}
    growth = {1: 10, 2: 2, 3: 4, 4: 99, 5: 99}
    rows = result_of(
        "matched_control_lift",
        hcps=[(hcp, score, None) for hcp, score in scores.items()],
        calls=[(1, hcp, "2025-02-10", "email") for hcp in (1, 5)],
        rx=[
            row
            for hcp, delta in growth.items()
            for row in ((hcp, 1, 5), (hcp, 2, 5 + delta))
        ],
    )
    assert rows == [("email", 1, 10, 3, 7)]


def test_lift_standard_error_is_clustered_by_hcp(result_of):
    calls = [
        (1, hcp, f"2025-0{month}-10", "email")
        for hcp, month in ((1, 2), (1, 3), (2, 2))
    ]
    rx = [(1, 1, 0), (1, 2, 2), (1, 3, 6), (2, 1, 0), (2, 2, 9)]
    # The mean change is 5, so residuals sum to -4 for HCP 1 (2 and 4) and +4 for HCP 2 (9).
    expected = ("email", 3, 2, 5, pytest.approx(32**0.5 / 3))
    assert result_of("channel_lift_confidence", calls=calls, rx=rx) == [expected]


def test_rollup_subtotals_count_each_known_hcp_once(result_of):
    rx = [(1, 1, 1), (1, 2, 2), (2, 1, 4), (3, 1, 99)]
    rows = result_of("rx_rollup", hcps=[(1, 50, None), (2, 50, None)], rx=rx)
    assert [row[0] for row in rows] == ["all", "p", "r", "rp", "rs", "rsp", "s", "sp"]
    assert {row[4:] for row in rows} == {(7, 0, 2)}


def test_smaller_quotas_show_higher_attainment(result_of):
    rows = result_of(
        "quota_fairness",
        reps=[(1, 200), (2, 100), (3, 0)],
        hcps=[(1, 50, 1), (2, 50, 2)],
        rx=[(1, 1, 100), (2, 1, 100)],
    )
    assert rows == [(1, 1, 200, 200, 50, 0, 0, 0), (2, 1, 100, 100, 100, 1, 1, 50_000)]


def test_cadence_response_reports_marginal_trx_and_standard_error(result_of):
    rows = result_of(
        "cadence_response",
        hcps=[(hcp, 50, None) for hcp in range(40)],
        calls=[(1, hcp, "2025-01-10", "email") for hcp in (2, 2, 3, 3)],
        rx=[(0, 1, 7), (1, 1, 13), (2, 1, 26), (3, 1, 34)],
    )
    # Top-decile mean TRx is 10 with no calls and 30 with two; the standard errors are 3 and 4.
    assert rows[1] == (1, 12, 2, 2, 30, 10, pytest.approx(2.5))


def test_spelling_variant_maps_to_most_frequent_spelling(result_of):
    calls = [
        (1, 1, None, channel) for channel in ("email", "email", " Email", "virtual")
    ]
    (row,) = result_of("spelling_variants", calls=calls)
    assert row == ("calls", "channel", " Email", 1, "email")
