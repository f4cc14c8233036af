"""Test that loads and refreshes tune partitioning to input size and restore the session config."""

import pytest

from rxfield import task_sizes
from rxfield.etl import load
from rxfield.etl.queries import rx_corrections_upsert
from rxfield.reporting import refresh
from rxfield.reporting.queries import analysis_refresh
from rxfield.task_sizes import small_tasks
from tests.support import assert_same_table, settings, stages_run, write_deliveries

SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.shuffle.partitions",
)
COARSE = ("128m", "64m", "8")
FINE = ("4m", "2m", "5000")
DEFAULT_TASK_BYTES = str(task_sizes.TASK_BYTES)


@pytest.mark.parametrize(
    ("own", "size", "expected"),
    [
        (COARSE, 0, (DEFAULT_TASK_BYTES, DEFAULT_TASK_BYTES, "8")),
        (COARSE, 2**30, (DEFAULT_TASK_BYTES, DEFAULT_TASK_BYTES, "128")),
        (COARSE, 2**35, (DEFAULT_TASK_BYTES, DEFAULT_TASK_BYTES, "4096")),
        (COARSE, 2**42, ("128m", "64m", "16000")),
        (FINE, 2**30, FINE),
    ],
)
def test_partition_config_scales_with_input_and_is_restored(
    spark, monkeypatch, own, size, expected
):
    monkeypatch.setattr(task_sizes, "input_bytes", lambda _: size)
    with settings(spark, dict(zip(SETTINGS, own, strict=True))):
        with pytest.raises(OSError), small_tasks(spark.range(1)):
            assert tuple(map(spark.conf.get, SETTINGS)) == expected
            raise OSError
        assert tuple(map(spark.conf.get, SETTINGS)) == own


@pytest.mark.parametrize(
    ("job", "module"), [(analysis_refresh, refresh), (rx_corrections_upsert, load)]
)
def test_large_export_increases_cleaning_parallelism_without_changing_result(
    spark, tmp_path, monkeypatch, as_if_large, job, module
):
    # Synthetic data with duplicate and null IDs, missing values and unparseable months.
    months = ("2025-01-01", "02/01/2025", "soon", None)
    products = ("A", "", None)
    rx_rows = [
        (n, n % 3_001 or None, n % 5, products[n % 3], months[n % 4], n % 7 or None, 0)
        for n in range(4_000)
    ]
    hcp_rows = [(n, n, None, "North", n or None, None) for n in range(5)]
    data_dir = write_deliveries(tmp_path, rx_export=rx_rows, hcps_export=hcp_rows)
    export_bytes = (tmp_path / "rx_export.parquet").stat().st_size

    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        expected_df = job(spark, data_dir)
        monkeypatch.setattr(module, "CLEANING_BYTES", export_bytes // 8)
        with stages_run(spark) as stages:
            result_df = job(spark, data_dir)

    assert [
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() == 3_001
    ] == [16]
    assert_same_table(result_df, expected_df)
