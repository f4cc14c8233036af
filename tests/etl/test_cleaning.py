"""Tests for the cleaning rules against hand-computed expected results."""

from datetime import date
from math import nan

from rxfield.etl import cleaning
from rxfield.schemas import CALLS, HCPS, REPS, RX
from tests.support import create_df, sorted_rows


def test_median_quota_is_computed_after_deduplication_then_truncated(spark):
    raw = [
        (9, 1, "copy", "South", 90_000.0),
        (1, 1, None, None, None),
        (2, 2, "B", "North", 0.0),
        (3, 3, "C", "North", 4_701.9),
        (4, 4, "D", " north", nan),
    ]
    assert sorted_rows(cleaning.clean_reps(create_df(spark, raw, REPS.raw_schema))) == [
        (1, None, None, 2_350),
        (2, "B", "North", 0),
        (3, "C", "North", 4_701),
        (4, "D", " north", 2_350),
    ]


def test_quotas_are_not_imputed_when_all_are_missing(spark):
    raw = create_df(
        spark, [(1, 1, "A", "North", None), (2, 2, "B", "North", nan)], REPS.raw_schema
    )
    assert [row[-1] for row in sorted_rows(cleaning.clean_reps(raw))] == [None, None]
    imputed = cleaning.fill_quotas_approximately(raw)
    assert sorted_rows(imputed) == [(1, None, False), (2, None, False)]


def test_only_null_specialty_is_replaced(spark):
    raw = [
        (1, 1, None, None, 150.0, None),
        (2, 2, "", "East", -0.5, 77),
        (3, 3, "x", "", None, 1),
    ]
    assert sorted_rows(cleaning.clean_hcps(create_df(spark, raw, HCPS.raw_schema))) == [
        (1, "Unknown", None, 150, None),
        (2, "", "East", 0, 77),
        (3, "x", "", 74, 1),
    ]


RAW_CALLS = [
    (1, 10, 1, 1, "2025-02-30", "email"),
    (2, 10, 1, 1, "2025-02-28", "email"),
    (3, None, 1, 2, "03/01/2025", None),
    (4, None, 1, 2, "2025-03-01", "unknown"),
    (5, None, 1, 3, "2025-03-02", "email"),
    (6, 11, 1, 3, "2025-03-02", "email"),
]


def test_deduplication_groups_null_ids_and_precedes_date_validation(spark):
    assert sorted_rows(
        cleaning.clean_calls(create_df(spark, RAW_CALLS, CALLS.raw_schema))
    ) == [
        (None, 1, 2, date(2025, 3, 1), "unknown"),
        (11, 1, 3, date(2025, 3, 2), "email"),
    ]


def test_calls_with_null_ids_can_be_deduplicated_by_content(spark):
    calls = cleaning.clean_calls_keeping_unkeyed(
        create_df(spark, RAW_CALLS, CALLS.raw_schema)
    )
    assert [row[0] for row in sorted_rows(calls)] == [3, 5, 6]


def test_volumes_are_truncated_toward_zero_and_day_of_month_is_preserved(spark):
    raw = [
        (1, 1, 5, None, "01/15/2025", -1.5, nan),
        (2, 2, 5, "A", "2025-01-01", None, 2.9),
    ]
    assert sorted_rows(cleaning.clean_rx(create_df(spark, raw, RX.raw_schema))) == [
        (1, 5, None, date(2025, 1, 15), -1, 0),
        (2, 5, "A", date(2025, 1, 1), 0, 2),
    ]
