"""Tests for the raw CSV load: every line gets an outcome, and the tables match the loaded lines."""

from datetime import date

import pytest

from rxfield.etl.load import CONTROL_COLUMNS
from rxfield.etl.queries import csv_load_with_quarantine
from rxfield.etl.raw_lines import QUARANTINE_PATH
from rxfield.schemas import EXPORTS
from rxfield.sources.deliveries import DeliveryError
from tests.support import sorted_rows, write_deliveries

# Synthetic lines, many deliberately corrupted, with their expected outcome, id, date and measure.
LINES = [
    ("reps", "1,Ann,North,9000,extra", "malformed", None, None, None),
    ("reps", '1.0,"Li, Bo",North,100', "loaded", 1, None, 100),
    ("reps", "1,Li,North,7000", "repeated_id", 1, None, None),
    ("reps", '2,Kim "K" Rao,South,301', "loaded", 2, None, 301),
    ("reps", "3,Short", "loaded", 3, None, 200),
    ("reps", "4,Power,East,1e3", "malformed", None, None, None),
    ("reps", "rep_id,rep_name,region,quarterly_quota,", "malformed", None, None, None),
    ("hcps", ",Oncology,North,-7.9,1", "loaded", None, None, -7),
    ("hcps", ",,,", "repeated_id", None, None, None),
    ("hcps", '5,"Onco"logy,North,50,1', "malformed", None, None, None),
    ("calls", "7,1,5,2025-02-30,email", "bad_date", 7, None, None),
    ("calls", "7,1,5,2025-02-03,email", "repeated_id", 7, None, None),
    ("calls", '8,1,5,02/03/2025,"two\nlines"', "loaded", 8, date(2025, 2, 3), None),
    ("calls", "9.5,1,5,2025-02-03,email", "malformed", None, None, None),
    ("rx", "1,5,A,2025-03-01", "loaded", 1, date(2025, 3, 1), 0),
    ("rx", "2,5,A,,4,1", "bad_date", 2, None, None),
    ("rx", "2,5,A,junk,4,1", "repeated_id", 2, None, None),
]


def as_table(folder):
    lines = [line[:2] for line in LINES] + [("rx", ""), ("other", "1,2")]
    write_deliveries(folder, export_lines=[(n, *line) for n, line in enumerate(lines)])


def as_files(folder, exports=EXPORTS):
    for export in exports:
        header = ",".join(export.fields.names)
        lines = [text for name, text, *_ in LINES if name == export.name]
        (folder / f"{export.source}.csv").write_text(
            "\n".join([header, *lines, "", header])
        )


@pytest.mark.parametrize("deliver", [as_table, as_files])
def test_each_line_gets_first_matching_outcome(spark, tmp_path, deliver):
    deliver(tmp_path)

    outcomes = sorted_rows(
        csv_load_with_quarantine(spark, str(tmp_path), f"{tmp_path}/tables")
    )

    for export in EXPORTS:
        expected = [line[2:] for line in LINES if line[0] == export.name]
        assert [row[2:] for row in outcomes if row[1] == export.name] == expected
    quarantined = spark.read.parquet(f"{tmp_path}/tables/{QUARANTINE_PATH}").collect()
    assert {row.line_text for row in quarantined} == {
        line[1] for line in LINES if line[2] == "malformed"
    }
    assert all(row.reason for row in quarantined)


def test_tables_match_loaded_lines_after_each_load(
    spark, typical, odd, empty, tmp_path
):
    for folder in (typical, odd, empty):
        loaded = csv_load_with_quarantine(spark, folder, str(tmp_path)).filter(
            "outcome = 'loaded'"
        )
        for export in EXPORTS:
            date_sql = export.date_column or "date(NULL)"
            measure_sql = CONTROL_COLUMNS.get(export.name, "bigint(NULL)")
            table = spark.read.parquet(f"{tmp_path}/{export.name}")
            lines = loaded.filter(loaded.file_name == export.name).select(
                loaded.columns[3:]
            )
            assert sorted_rows(
                table.selectExpr(export.key, date_sql, measure_sql)
            ) == sorted_rows(lines)


def test_missing_file_fails_load_before_writing(spark, tmp_path):
    as_files(tmp_path, EXPORTS[:1])
    with pytest.raises(DeliveryError, match="no hcps_export.csv"):
        csv_load_with_quarantine(spark, str(tmp_path), f"{tmp_path}/tables")
    assert not (tmp_path / "tables").exists()
