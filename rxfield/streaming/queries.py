"""Entry points that run streaming jobs over all available files in a delivery directory.

When rerun with the same ``target_dir``, a job resumes from its checkpoint and reads only new files.
Without a ``target_dir``, it starts from the beginning in a new shared scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession

from rxfield.etl.load import CleanTables
from rxfield.sources.deliveries import Deliveries
from rxfield.sources.scratch import new_scratch_path
from rxfield.streaming.exports import (
    CallPlanProgress,
    MonthlyChannelLift,
    RepAttainment,
)
from rxfield.streaming.feed import CleanCalls, FeedQuality, WeeklyCallActivity


def stream_clean_calls(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Incrementally update the clean calls table from device messages."""
    job = CleanCalls(spark, _job_folder(spark, target_dir, "clean_calls"))
    return job.catch_up(Deliveries(spark, data_dir).read_stream("calls_feed"))


def stream_feed_quality(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Count redeliveries, missing values, invalid dates and late-arriving messages per day."""
    job = FeedQuality(spark, _job_folder(spark, target_dir, "feed_quality"))
    return job.catch_up(Deliveries(spark, data_dir).read_stream("calls_feed"))


def stream_weekly_call_activity(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update weekly call counts and reach by region and channel from device messages."""
    job_dir = _job_folder(spark, target_dir, "weekly_call_activity")
    job = WeeklyCallActivity(spark, job_dir, CleanTables(spark, data_dir).hcps)
    return job.catch_up(Deliveries(spark, data_dir).read_stream("calls_feed"))


def stream_call_plan_progress(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Track each prescriber's progress toward their call target as call exports arrive."""
    job_dir = _job_folder(spark, target_dir, "call_plan_progress")
    job = CallPlanProgress(spark, job_dir, CleanTables(spark, data_dir).hcps)
    return job.catch_up(Deliveries(spark, data_dir).read_stream("calls_export"))


def stream_rep_attainment(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update each rep's quota attainment as prescription files arrive."""
    tables = CleanTables(spark, data_dir)
    job_dir = _job_folder(spark, target_dir, "rep_attainment")
    job = RepAttainment(spark, job_dir, tables.reps, tables.hcps)
    return job.catch_up(Deliveries(spark, data_dir).read_stream("rx_export"))


def stream_monthly_channel_lift(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update monthly channel lift as calls and prescriptions arrive independently."""
    deliveries = Deliveries(spark, data_dir)
    job = MonthlyChannelLift(
        spark, _job_folder(spark, target_dir, "monthly_channel_lift")
    )
    stream = job.interleave(
        deliveries.read_stream("calls_export"), deliveries.read_stream("rx_export")
    )
    return job.catch_up(stream)


def _job_folder(spark: SparkSession, target_dir: str | None, job: str) -> str:
    return f"{target_dir or new_scratch_path(spark, 'streams')}/{job}"
