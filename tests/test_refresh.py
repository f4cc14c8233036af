"""Test incremental refreshes of the tables and published analyses."""

from unittest.mock import patch

import pytest

from rxfield.etl.load import full_load
from rxfield.reporting.queries import analysis_refresh
from rxfield.reporting.refresh import COMPARISON_METRICS
from rxfield.schemas import CALLS, EXPORTS, HCPS, REPS, RX
from rxfield.sources.tables import PartitionedTable
from tests.support import (
    assert_same_table,
    reference_table,
    reference_rows,
    create_df,
    write_deliveries,
)

ANALYSES = {
    "segmentation": "hcp_segmentation",
    "call_gap": "call_plan_gap",
    "incentive": "incentive_compensation",
    "channel_lift": "channel_lift",
}
UPDATED_TABLES = {
    REPS: "clean_reps",
    HCPS: "hcp_master_merge",
    CALLS: "calls_incremental_load",
    RX: "rx_corrections_upsert",
}


def write_updated_exports(data_dir, output_dir) -> str:
    """Write full exports with the incremental deliveries already applied."""
    exports = {}
    for export, table in UPDATED_TABLES.items():
        columns, date_column = export.fields.names, export.date_column
        exports[export.source] = [
            (
                line_no,
                *(
                    str(row[name]) if name == date_column else row[name]
                    for name in columns
                ),
            )
            for line_no, row in enumerate(reference_rows(table, data_dir))
        ]
    return write_deliveries(output_dir, **exports)


def reference_metrics(data_dir) -> dict:
    return {
        (metric, str(row[label_column])): row[metric]
        for name, (label_column, metrics) in COMPARISON_METRICS.items()
        for row in reference_rows(ANALYSES[name], data_dir)
        for metric in metrics
    }


def assert_refreshed(spark, result_df, data_dir, tmp_path):
    updated_dir = write_updated_exports(data_dir, tmp_path / "updated")
    before = reference_metrics(data_dir)
    after = reference_metrics(updated_dir)
    expected_rows = [(*key, before.get(key), after.get(key)) for key in before | after]
    schema = "metric_name STRING, label STRING, value_before DOUBLE, value_after DOUBLE"
    assert_same_table(result_df, create_df(spark, expected_rows, schema))
    for export in EXPORTS:
        table_df = spark.read.parquet(f"{tmp_path}/{export.name}").select(
            export.fields.names
        )
        assert_same_table(
            table_df, reference_table(f"clean_{export.name}", updated_dir)
        )
    for name, query in ANALYSES.items():
        assert_same_table(
            spark.read.parquet(f"{tmp_path}/results/{name}"),
            reference_table(query, updated_dir),
        )


def test_refresh_matches_full_load_of_updated_exports(spark, typical, tmp_path):
    assert_refreshed(
        spark, analysis_refresh(spark, typical, str(tmp_path)), typical, tmp_path
    )


def test_refresh_is_correct_after_failure_rerun_and_full_reload(
    spark, odd, empty, tmp_path
):
    with patch.object(PartitionedTable, "upsert", side_effect=OSError), pytest.raises(
        OSError
    ):
        analysis_refresh(spark, odd, str(tmp_path))
    for _ in range(2):
        assert_refreshed(
            spark, analysis_refresh(spark, odd, str(tmp_path)), odd, tmp_path
        )

    full_load(spark, empty, str(tmp_path))
    assert analysis_refresh(spark, empty, str(tmp_path)).isEmpty()
