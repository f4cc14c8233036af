"""Test that grain conflict and volume spike detection use small tasks and few shuffles."""

from datetime import date

import pytest

from rxfield.quality import anomalies
from rxfield.schemas import RX
from rxfield.sources.files import input_bytes
from tests.support import create_df, sorted_rows, stages_run


def test_grain_conflict_partition_count_scales_with_input_size(
    spark, tmp_path, monkeypatch
):
    rx_dir = tmp_path / "rx 100%"
    spark.range(5_000).selectExpr(
        "nullif(id, 0) AS rx_id",
        "if(id < 3000, 0, id) AS hcp_id",
        "'A' AS product",
        "date_add(DATE '2025-01-01', int(id % 31)) AS month",
        "id % 3 AS trx",
    ).write.parquet(str(rx_dir))
    rx_df = spark.read.parquet(str(rx_dir))
    task_count = 4 * spark.sparkContext.defaultParallelism
    total_bytes = sum(file.stat().st_size for file in rx_dir.glob("*.parquet"))
    monkeypatch.setattr(anomalies, "_BYTES_PER_TASK", total_bytes // task_count)

    conflicts_df = anomalies.find_grain_conflicts(rx_df)

    assert input_bytes(rx_df) == total_bytes
    assert conflicts_df.rdd.getNumPartitions() >= task_count
    assert sorted_rows(conflicts_df) == [(0, "A", date(2025, 1, 1), 3_000, 3_000, 3)]


def test_non_spike_rows_are_excluded_from_lookup_join(spark, as_if_large):
    rx_df = spark.range(20_000).selectExpr(
        "id AS rx_id",
        "id div 10 AS hcp_id",
        "'A' AS product",
        "DATE '2025-01-01' AS month",
        "if(id = 19, 500, 10 + id % 10) AS trx",
    )

    with stages_run(spark) as stages:
        spikes = sorted_rows(anomalies.find_volume_spikes(rx_df))

    assert spikes == [(19, 1, "A", date(2025, 1, 1), 500, 14.5)]
    # Without broadcast joins, each row is shuffled once for the median and once for the semi-join.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.1 * 20_000


@pytest.mark.parametrize("large", [False, True])
def test_spike_detection_preserves_null_keys_and_duplicates(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    volumes = {
        (None, "A"): [1, 2, 2, 3, 13, 13],
        (1, ""): [2, 2, 2, 2, 10, 11, 0, -90, None],
        (1, None): [1, 1, 1, 1, 1, 99],
        (2, "A"): [1, 1, 1, 1, 99, 0, None],
    }
    rows = [
        (None, *key, None, trx, 0) for key, values in volumes.items() for trx in values
    ]

    assert sorted_rows(
        anomalies.find_volume_spikes(create_df(spark, rows, RX.clean_schema))
    ) == [
        (None, None, "A", None, 13, 2.5),
        (None, None, "A", None, 13, 2.5),
        (None, 1, "", None, 11, 2.0),
    ]
    assert anomalies.find_volume_spikes(create_df(spark, [], RX.clean_schema)).isEmpty()
