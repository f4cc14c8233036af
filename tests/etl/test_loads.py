"""Tests for the on-disk output and idempotency of the load jobs."""

import re
from collections import Counter
from datetime import datetime

import pytest

from rxfield.etl import queries
from rxfield.etl.load import CleanTables, full_load
from rxfield.etl.master_data import HcpMaster
from rxfield.incentives.queries import payout_true_up
from rxfield.lift.queries import dense_hcp_month_panel
from rxfield.quality.queries import rejected_rows
from rxfield.schemas import DELIVERIES, EXPORTS, HCPS
from rxfield.sources.deliveries import Deliveries, DeliveryError
from tests.support import (
    assert_same_table,
    reference_table,
    executed_plan,
    create_df,
    sorted_rows,
    write_deliveries,
)

INCREMENTED_TABLES = {
    "calls_incremental_load": "calls",
    "rx_corrections_upsert": "rx",
    "hcp_master_merge": "hcp_master",
}


def test_full_load_overwrites_existing_tables_and_increments(
    spark, typical, odd, tmp_path
):
    full_load(spark, typical, str(tmp_path))
    queries.rx_corrections_upsert(spark, typical, str(tmp_path))

    tables = full_load(spark, odd, str(tmp_path))

    for export in EXPORTS:
        expected = reference_table(f"clean_{export.name}", odd)
        assert_same_table(tables.read(export), expected)
        parquet_df = spark.read.parquet(f"{tmp_path}/{export.name}")
        assert_same_table(parquet_df.drop("period", "source_name", "origin"), expected)


def test_missing_export_or_column_fails_load_before_writing(spark, tmp_path):
    for export in EXPORTS[:3]:
        (tmp_path / f"{export.source}.csv").write_text(",".join(export.fields.names))
    with pytest.raises(
        DeliveryError, match="neither rx_export.parquet nor rx_export.csv"
    ):
        full_load(spark, str(tmp_path), f"{tmp_path}/tables")

    (tmp_path / "rx_export.csv").write_text("rx_id,hcp_id,product,month\n")
    with pytest.raises(DeliveryError, match=r"lacks the column\(s\) trx, nrx"):
        full_load(spark, str(tmp_path), f"{tmp_path}/tables")
    assert not (tmp_path / "tables").exists()


@pytest.mark.parametrize(
    "name",
    [
        "calls_incremental_load",
        "rx_corrections_upsert",
        "hcp_master_merge",
        "hcp_territory_history",
        "extract_csv_exports",
        "export_calls_csv",
    ],
)
def test_job_is_idempotent(spark, odd, tmp_path, name):
    job = getattr(queries, name)
    job(spark, odd, str(tmp_path))
    assert_same_table(job(spark, odd, str(tmp_path)), reference_table(name, odd))
    if table := INCREMENTED_TABLES.get(name):
        parquet_df = spark.read.parquet(f"{tmp_path}/{table}").drop("period", "bucket")
        assert_same_table(parquet_df, reference_table(name, odd))


def test_clean_tables_include_upserted_corrections(spark, odd, tmp_path):
    corrected = queries.rx_corrections_upsert(spark, odd, str(tmp_path))
    assert_same_table(CleanTables(spark, str(tmp_path)).rx, corrected.drop("origin"))


def test_true_up_uses_uncorrected_volumes_as_baseline(spark, tmp_path):
    folder = write_deliveries(
        tmp_path,
        reps_export=[(1, 1, "Li", "North", 100.0)],
        hcps_export=[(1, 5, "Oncology", "North", 50.0, 1)],
        rx_export=[(1, 1, 5, "A", "2025-01-01", 90.0, 0.0)],
        rx_corrections=[(1, 1, 5, "A", "2025-02-01", 110.0, 0.0)],
    )
    queries.rx_corrections_upsert(spark, folder, folder)

    # The payout is 25,000 at 90% of quota and 60,000 at 110%.
    assert sorted_rows(payout_true_up(spark, folder)) == [(1, 90, 110, 35_000)]
    (tmp_path / "rx_export.parquet").unlink()
    with pytest.raises(DeliveryError, match="already corrected"):
        payout_true_up(spark, folder)


def test_lenient_date_parsing_is_opt_in_and_month_partitions_are_pruned(
    spark, tmp_path
):
    raw_dates = ["2024-12-31", "1/5/2025", "2025-01-15 10:00:00"]
    calls = [(n, n, 1, 1, raw_date, "email") for n, raw_date in enumerate(raw_dates)]
    exports_dir = write_deliveries(tmp_path, calls_export=calls)
    tables_dir = f"{tmp_path}/tables"

    assert full_load(spark, exports_dir, tables_dir).calls.count() == 1
    lenient_df = full_load(
        spark, exports_dir, tables_dir, lenient_dates=True
    ).calls.select("call_date")

    loaded_dates = [str(call_date) for (call_date,) in sorted_rows(lenient_df)]
    assert loaded_dates == ["2024-12-31", "2025-01-05", "2025-01-15"]
    plan = executed_plan(dense_hcp_month_panel(spark, tables_dir, year=2025))
    assert len(re.findall(r"PartitionFilters: \[period#\d+ IN", plan)) == 2


def test_invalid_messages_are_quarantined_once(spark, tmp_path):
    noon = datetime(2025, 10, 1, 12)
    feed = [
        (1, noon, None, 1, 1, "2025-10-01", "email"),
        (2, noon, 20, 1, 1, None, None),
        (3, noon, 30, 1, 1, "soon", "email"),
        (4, noon, 40, 1, 1, "2025-10-01", "email"),
    ]
    for name, messages in {"first": feed[:2] * 2, "second": feed[1:]}.items():
        batch_dir = write_deliveries(tmp_path / name, calls_feed=messages)
        calls = queries.calls_incremental_load(spark, batch_dir, f"{tmp_path}/tables")

    quarantine = spark.read.parquet(f"{tmp_path}/tables/quarantine/calls_feed")
    reasons = sorted_rows(quarantine.select("msg_id", "reason"))
    assert reasons == [(1, "null_id"), (2, "missing_date"), (3, "bad_date")]
    assert [row.call_id for row in calls.collect()] == [40]


def test_merge_handles_out_of_order_change_log_batches(spark, odd, tmp_path):
    raw = Deliveries(spark, odd)
    master = HcpMaster(spark, str(tmp_path))
    master.load(raw.read("hcps_export"))
    for batch_filter in (
        "month(changed_at) > 8",
        "change_id % 2 = 0",
        "change_id % 2 <> 0",
    ):
        master.merge(raw.read("hcp_changes").filter(batch_filter))
    assert_same_table(master.read(), reference_table("hcp_master_merge", odd))


def test_stale_update_does_not_restore_deleted_prescriber(spark, tmp_path):
    master = HcpMaster(spark, str(tmp_path))
    master.load(
        create_df(spark, [(1, 7, "Oncology", "North", 50.0, 1)], HCPS.raw_schema)
    )
    for change in [(1, datetime(2025, 6, 1), True), (2, datetime(2025, 5, 1), False)]:
        master.merge(
            create_df(
                spark, [(*change, 7, None, None, None, 2)], DELIVERIES["hcp_changes"]
            )
        )
    assert master.read().isEmpty()


def test_extracted_lines_load_and_malformed_lines_are_quarantined_with_reasons(
    spark, tmp_path
):
    # Synthetic lines, deliberately corrupted.
    reasons = {
        '1,"Rao, ""A""",North,100': None,
        '2,"Li,North,100': "broken_quoting",
        "3,Li,North": "wrong_field_count",
        "4.5,Li,North,100": "bad_rep_id",
        "5.0,Li,North,1e3": "bad_quarterly_quota",
    }
    lines = [(line_number, "reps", text) for line_number, text in enumerate(reasons)]
    raw_dir = f"{tmp_path}/raw"

    queries.extract_csv_exports(
        spark, write_deliveries(tmp_path, export_lines=lines), raw_dir
    )

    quarantine = spark.read.parquet(f"{raw_dir}/quarantine/export_lines")
    malformed = {text: reason for text, reason in reasons.items() if reason}
    assert dict(quarantine.select("line_text", "reason").collect()) == malformed
    reps = full_load(spark, raw_dir, f"{tmp_path}/tables").reps
    assert sorted_rows(reps) == [(1, 'Rao, "A"', "North", 100)]


def test_each_raw_row_is_either_loaded_or_quarantined_unchanged(spark, odd, tmp_path):
    rejected_counts = Counter(
        row.table_name for row in rejected_rows(spark, odd, str(tmp_path)).collect()
    )
    for export in EXPORTS:
        raw = Deliveries(spark, odd).read(export.source)
        quarantine = spark.read.parquet(f"{tmp_path}/quarantine/{export.source}")
        loaded_count = reference_table(f"clean_{export.name}", odd).num_rows
        assert quarantine.count() == rejected_counts[export.name]
        assert raw.exceptAll(quarantine.select(*raw.columns)).count() == loaded_count
