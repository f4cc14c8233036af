"""Test reading CSV exports in file order and writing CSV for downstream systems."""

import csv
from random import Random

import pytest

from rxfield.etl.queries import clean_calls, export_calls_csv
from rxfield.schemas import CALLS
from rxfield.sources.csv_files import MalformedCsvError, read_csv, write_csv
from rxfield.sources.deliveries import Deliveries
from tests.odd_rows import make_edge_case_deliveries
from tests.support import reference_rows, create_df, settings, sorted_rows

HEADER = "call_id,rep_id,hcp_id,call_date,channel"


def read_calls(spark, data_dir) -> list[tuple]:
    return sorted_rows(Deliveries(spark, str(data_dir)).read("calls_export"))


def test_resolves_columns_by_name_and_preserves_id_precision(spark, tmp_path):
    (tmp_path / "calls_export.csv").write_bytes(
        b"\xef\xbb\xbfchannel,note,call_date,hcp_id,rep_id,call_id\r\n"
        b'" a ""b"", c\\",x,01/02/2025,3,2,9007199254740993.0\r\n'
        b",,,3,2,\r\n"
    )
    assert read_calls(spark, tmp_path) == [
        (1, 9007199254740993, 2, 3, "01/02/2025", ' a "b", c\\'),
        (2, None, 2, 3, None, None),
    ]


def test_reads_multiline_fields(spark, tmp_path):
    (tmp_path / "calls_export.csv").write_text(
        f'{HEADER}\n1,2,3,,"two\nlines"\n4,5,6,,email\n'
    )
    assert [(row[0], row[-1]) for row in read_calls(spark, tmp_path)] == [
        (1, "two\nlines"),
        (3, "email"),
    ]


def test_line_numbers_are_sequential_across_files_and_splits(spark, tmp_path):
    export_dir = tmp_path / "calls_export.csv"
    export_dir.mkdir()
    for name, ids in {
        "b": range(301, 3_001),
        "a": range(1, 301),
        "c": range(3_001, 3_011),
    }.items():
        (export_dir / f"{name}.csv").write_text(
            "\n".join([HEADER, *(f"{n},1,1,,x" for n in ids)])
        )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        rows = read_calls(spark, tmp_path)

    assert [row[:2] for row in rows] == [(n, n) for n in range(1, 3_011)]


def test_type_mismatch_error_reports_file_and_column(spark, tmp_path):
    (tmp_path / "calls_export.csv").write_text(f"{HEADER}\n1.5,2,3,,email\n")
    with pytest.raises(
        MalformedCsvError, match="calls_export.csv: call_id must be a bigint"
    ):
        read_calls(spark, tmp_path)


def test_splits_file_with_unbalanced_quotes_and_quarantines_malformed_lines(
    spark, tmp_path
):
    # Synthetic lines, some of them intentionally malformed.
    malformed = {
        "2,B,N": "there must be 5 fields",
        '3,1,1,,"open': "the quoting is broken",
    }
    note = "a long note\n" * 400 + '7,7,7,,""quoted""\n'
    lines = [
        HEADER,
        '1,1,1,,5" tube',
        *malformed,
        f'4,1,1,,"{note}"',
        '5,1,1,,9"',
        "",
        HEADER,
    ]
    lines += [f"{n},1,1,,email" for n in range(6, 1_000)]
    (tmp_path / "calls_export.csv").write_text("\n".join(lines))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        calls_df = Deliveries(spark, str(tmp_path), f"{tmp_path}/aside").read(
            "calls_export"
        )

    channels = [row[-1] for row in sorted_rows(calls_df)]
    assert channels == ['5" tube', note.replace('""', '"'), '9"', *["email"] * 994]
    assert len(calls_df.inputFiles()) > 5
    quarantined_df = spark.read.parquet(f"{tmp_path}/aside/calls_export_lines")
    assert dict(quarantined_df.select("line_text", "reason").collect()) == malformed


def test_rejects_mismatched_headers_within_export(spark, tmp_path):
    export_dir = tmp_path / "calls_export.csv"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(f"{HEADER}\n1,2,3,,email")
    (export_dir / "b.csv").write_text(
        "call_id,hcp_id,rep_id,call_date,channel\n1,3,2,,email"
    )
    with pytest.raises(MalformedCsvError, match="the header differs"):
        read_calls(spark, tmp_path)


def test_deduplication_by_csv_line_order_matches_parquet_line_numbers(
    spark, odd, tmp_path
):
    with open(tmp_path / "calls_export.csv", "w", encoding="utf-8", newline="") as file:
        rows = [
            row[1:] for row in sorted(make_edge_case_deliveries(seed=1)["calls_export"])
        ]
        csv.writer(file).writerows([CALLS.fields.names, *rows])
    csv_df, parquet_df = (
        clean_calls(spark, data_dir) for data_dir in (str(tmp_path), odd)
    )
    assert sorted_rows(csv_df.drop("channel")) == sorted_rows(
        parquet_df.drop("channel")
    )


def test_exported_calls_round_trip_through_stdlib_csv_reader(
    spark, odd, tmp_path, as_if_large
):
    export_calls_csv(spark, odd, str(tmp_path))

    rows = []
    for path in tmp_path.glob("calls.csv/*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file, strict=True)
        assert header == CALLS.fields.names
        rows += records
    expected = reference_rows("clean_calls", odd)
    assert sorted(rows) == sorted(
        ["" if v is None else str(v) for v in call] for call in expected
    )


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic text built from the characters that CSV writers and readers treat specially.
    rng = Random(1)
    texts = [
        "".join(rng.choices('",\\\r\n\t #a\0\ufeff', k=n % 5 + 1)) for n in range(4_000)
    ]
    df = create_df(spark, enumerate([*texts, "x" * 100_000]), "id BIGINT, text STRING")
    write_csv(df, f"{tmp_path}/texts")
    assert sorted_rows(read_csv(spark, f"{tmp_path}/texts", df.schema)) == sorted_rows(
        df
    )
