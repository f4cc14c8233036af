"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from rxfield import catalog
from rxfield.schemas import DELIVERIES
from rxfield.sources.deliveries import Deliveries, DeliveryError
from rxfield.sources.tables import PERIOD
from rxfield.streaming import queries
from rxfield.streaming.exports import MonthlyChannelLift
from rxfield.streaming.feed import FeedQuality
from tests.odd_rows import make_edge_case_deliveries
from tests.support import (
    create_arrow_table,
    assert_same_table,
    reference_table,
    sorted_rows,
)

STREAMED_DELIVERIES = ("calls_feed", "calls_export", "rx_export")
RESULT_TABLES = {
    "stream_clean_calls": "clean_calls/calls",
    "stream_feed_quality": "feed_quality/feed_quality",
    "stream_weekly_call_activity": "weekly_call_activity/weekly_activity",
    "stream_call_plan_progress": "call_plan_progress/progress",
    "stream_rep_attainment": "rep_attainment/attainment",
    "stream_monthly_channel_lift": "monthly_channel_lift/monthly_lift",
}


class Inbox:
    """A landing directory that simulates incremental file arrivals."""

    def __init__(self, root: Path):
        self.folder = str(root / "inbox")
        self.target = str(root / "tables")
        self.receive(**dict.fromkeys(DELIVERIES, ()))

    def receive(self, **rows: list[tuple]) -> None:
        for name, new_rows in rows.items():
            source_dir = Path(self.folder, f"{name}.parquet")
            source_dir.mkdir(parents=True, exist_ok=True)
            file_index = len(list(source_dir.iterdir()))
            pq.write_table(
                create_arrow_table(new_rows, DELIVERIES[name]),
                source_dir / "_incomplete",
            )
            (source_dir / "_incomplete").rename(source_dir / f"{file_index}.parquet")


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(tmp_path)


@pytest.mark.parametrize("name", catalog.get_area_queries("streaming"))
def test_result_table_is_up_to_date_after_delivery_and_recovery(
    spark, inbox, monkeypatch, name
):
    job = getattr(queries, name)
    rows = make_edge_case_deliveries(seed=2)
    result_path = f"{inbox.target}/{RESULT_TABLES[name]}"
    original_write = DataFrameWriter.parquet

    def fail_on_result_write(writer: DataFrameWriter, path: str, **options) -> None:
        if path == result_path:
            raise OSError("stopped")
        original_write(writer, path, **options)

    def run_and_verify() -> None:
        expected = reference_table(name, inbox.folder)
        assert_same_table(job(spark, inbox.folder, inbox.target), expected)
        assert_same_table(spark.read.parquet(result_path).drop(PERIOD), expected)

    inbox.receive(reps_export=rows["reps_export"], hcps_export=rows["hcps_export"])
    inbox.receive(**{stream: rows[stream][0::3] for stream in STREAMED_DELIVERIES})
    run_and_verify()

    inbox.receive(**{stream: rows[stream][1::3] for stream in STREAMED_DELIVERIES})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(DataFrameWriter, "parquet", fail_on_result_write)
        job(spark, inbox.folder, inbox.target)

    inbox.receive(**{stream: rows[stream][2::3] for stream in STREAMED_DELIVERIES})
    run_and_verify()


def test_micro_batch_does_not_scan_unaffected_month_partitions(spark, inbox):
    inbox.receive(
        reps_export=[(1, 1, "Li", "North", 100.0)],
        hcps_export=[(1, 5, "Oncology", "North", 50.0, 1)],
        rx_export=[
            (1, None, 5, "A", "2025-01-01", 10.0, 0.0),
            (2, 2, 5, "A", "2025-02-01", 20.0, 0.0),
        ],
    )
    queries.stream_rep_attainment(spark, inbox.folder, inbox.target)
    # Corrupt the January partition so that any scan of it fails.
    (january_file,) = Path(inbox.target).glob(
        "rep_attainment/rx/period=202501/*.parquet"
    )
    january_file.write_bytes(b"unreadable")

    late_rows = [
        (3, 3, 5, "A", "2025-02-01", 7.0, 0.0),
        (4, None, 5, "A", "2025-02-01", 99.0, 0.0),
    ]
    inbox.receive(rx_export=late_rows)

    assert (
        queries.stream_rep_attainment(spark, inbox.folder, inbox.target)
        .first()
        .actual_trx
        == 37
    )


def test_late_arriving_earlier_message_retracts_counted_call(spark, inbox):
    inbox.receive(
        calls_feed=[(2, datetime(2025, 10, 9), 7, 1, 1, "2025-10-08", "email")]
    )
    weekly_df = queries.stream_weekly_call_activity(spark, inbox.folder, inbox.target)
    assert sorted_rows(weekly_df) == [(date(2025, 10, 6), None, "email", 1, 1)]

    inbox.receive(calls_feed=[(9, datetime(2025, 1, 1), 7, 1, 1, None, "email")])
    assert queries.stream_weekly_call_activity(
        spark, inbox.folder, inbox.target
    ).isEmpty()


def test_late_prescription_updates_next_month_trx_change(spark, inbox):
    def compute_total_changes() -> list[int]:
        lift_df = queries.stream_monthly_channel_lift(spark, inbox.folder, inbox.target)
        return [row.total_change for row in lift_df.collect()]

    rx_rows = [
        (1, 1, 5, "A", "2025-01-01", 10.0, 0.0),
        (2, 2, 5, "A", "2025-03-01", 30.0, 0.0),
    ]
    inbox.receive(calls_export=[(1, 1, 1, 5, "2025-03-20", "email")], rx_export=rx_rows)
    assert compute_total_changes() == [20]
    inbox.receive(rx_export=[(3, 3, 5, "A", "2025-02-01", 26.0, 0.0)])
    assert compute_total_changes() == [4]


def test_deduplication_logs_only_new_first_occurrences_without_state_store(
    spark, inbox
):
    job = MonthlyChannelLift(spark, inbox.target)
    deliveries = Deliveries(spark, inbox.folder)

    def run_and_read_log(batch_id: int, *rows: tuple) -> list[tuple]:
        inbox.receive(
            rx_export=[(n, rx_id, 5, "A", month, 1.0, 0.0) for n, rx_id, month in rows]
        )
        query = job.start(
            job.interleave(*map(deliveries.read_stream, ("calls_export", "rx_export")))
        )
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
        log_df = spark.read.parquet(f"{inbox.target}/first_copies/{batch_id}")
        return sorted(map(tuple, log_df.select("line_no", "periods").collect()))

    initial_log = run_and_read_log(
        0, (5, 1, "2025-01-01"), (6, None, "2025-01-01"), (7, 1, "2025-03-01")
    )
    assert initial_log == [(5, [202501]), (6, [202501])]
    assert run_and_read_log(1, (8, 1, "2025-04-01"), (2, None, "2025-02-01")) == [
        (2, [202502, 202501])
    ]


def test_running_job_picks_up_new_files(spark, inbox):
    job = FeedQuality(spark, inbox.target)
    feed_rows = make_edge_case_deliveries(seed=3)["calls_feed"]
    stream_df = Deliveries(spark, inbox.folder).read_stream(
        "calls_feed", files_per_batch=1
    )
    query = job.start(stream_df, every="200 milliseconds")
    try:
        for batch_rows in (feed_rows[:900], feed_rows[900:]):
            inbox.receive(calls_feed=batch_rows)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_table(
        job.result(), reference_table("stream_feed_quality", inbox.folder)
    )


def test_job_accepts_empty_directory_but_rejects_missing_column(spark, tmp_path):
    feed_dir = tmp_path / "calls_feed.parquet"
    feed_dir.mkdir()
    assert queries.stream_clean_calls(spark, str(tmp_path)).isEmpty()

    invalid_table = create_arrow_table([], DELIVERIES["calls_feed"]).drop_columns(
        "channel"
    )
    pq.write_table(invalid_table, feed_dir / "0.parquet")
    with pytest.raises(DeliveryError, match="channel"):
        queries.stream_clean_calls(spark, str(tmp_path))
