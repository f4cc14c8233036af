"""Tests for loading the call log together with manually entered call sheets."""

from datetime import date

from rxfield.etl.load import CleanTables
from rxfield.etl.queries import call_sheets_load
from rxfield.schemas import CALLS
from tests.support import (
    assert_same_table,
    reference_table,
    sorted_rows,
    write_deliveries,
)


def test_call_log_takes_precedence_and_table_is_overwritten(spark, odd, tmp_path):
    folder = write_deliveries(
        tmp_path,
        calls_export=[
            (8, 1, 1, 5, "1/5/2025", None),
            (9, 2, 1, 5, "junk", "email"),
            (7, 3, 1, 5, "03/04/2025", "email"),
        ],
        calls_manual=[
            (1, 2, 1, 5, "2025-01-02", "email"),
            (2, 4, 2, 6, "15/04/2052", " Virtual"),
            (3, 1, 2, 6, "2025-06-01", "email"),
        ],
    )
    call_sheets_load(spark, odd, folder)

    calls = sorted_rows(call_sheets_load(spark, folder, folder))

    assert calls == [
        (1, 1, 5, date(2025, 1, 5), "unknown", "export", True, True),
        (3, 1, 5, date(2025, 3, 4), "email", "export", False, True),
        (4, 2, 6, date(2052, 4, 15), " Virtual", "manual", True, False),
    ]
    assert sorted_rows(CleanTables(spark, folder).calls) == [call[:5] for call in calls]


def test_logged_calls_needing_no_recovery_match_strict_load(spark, filled_dir):
    calls = call_sheets_load(spark, filled_dir)
    strict_calls = calls.filter("source_name = 'export' AND NOT is_recovered")
    assert_same_table(
        strict_calls.select(CALLS.fields.names),
        reference_table("clean_calls", filled_dir),
    )
