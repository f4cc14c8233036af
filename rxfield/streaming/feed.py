"""Streaming jobs that process call messages from the reps' devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff, isnull, lit, to_date, trunc
from pyspark.sql.types import StructType

from rxfield.etl.cleaning import typed_calls
from rxfield.etl.increments import FEED_ORDER
from rxfield.functions.dates import export_date
from rxfield.operators.joins import union_all
from rxfield.schemas import BIGINT, CALLS, DATE, STRING, TIMESTAMP, build_schema
from rxfield.sources.tables import PERIOD, create_empty_df
from rxfield.streaming.job import (
    DedupRule,
    DedupJob,
    StreamJob,
    upsert_deduplicated_rows,
)


class CleanCalls(DedupJob):
    """Maintain the clean calls table, keeping each call's earliest message if its date is valid."""

    result_name = "calls"
    copy_rule = DedupRule(["call_id"], FEED_ORDER, "call_date")

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        schema = build_schema(CALLS.clean_schema, msg_id=BIGINT, received_at=TIMESTAMP)
        self._calls = self._table(self.result_name, schema)

    def _updates(self, stream: DataFrame) -> DataFrame:
        return typed_calls(stream)

    def _apply(self, updates: DataFrame) -> None:
        upsert_deduplicated_rows(self._calls, updates, "call_id")

    def _publish_unstarted(self, schema: StructType) -> None:
        self._calls.clear()


class FeedQuality(StreamJob):
    """Count deliveries, distinct messages and each type of data quality issue by date received.

    All aggregation uses the state store. The result has one row per day and is fully overwritten.
    """

    result_name = "feed_quality"
    output_mode = "complete"

    def __init__(self, spark: SparkSession, job_dir: str, late_after_days: int = 7):
        super().__init__(spark, job_dir)
        self._counted = {
            "messages": lit(True),
            "null_id_messages": isnull("call_id"),
            "null_channel_messages": isnull("channel"),
            "bad_date_messages": isnull("call_date"),
            "late_messages": datediff("received_day", "call_date") > late_after_days,
        }

    def _updates(self, stream: DataFrame) -> DataFrame:
        parsed = stream.withColumns(
            {
                "received_day": to_date("received_at"),
                "call_date": export_date("call_date"),
            }
        )
        flagged = parsed.withColumns(self._counted).select(
            "msg_id", "received_day", *self._counted
        )
        deliveries = parsed.select("received_day", lit(True).alias("deliveries"))
        return (
            union_all([deliveries, flagged.dropDuplicates(["msg_id"])])
            .groupBy("received_day")
            .agg(
                *(
                    count_if(metric).alias(metric)
                    for metric in ("deliveries", *self._counted)
                )
            )
        )

    def _apply(self, updates: DataFrame) -> None:
        self._publish(updates)

    def _publish_unstarted(self, schema: StructType) -> None:
        self._publish(create_empty_df(self._spark, schema))


class WeeklyCallActivity(DedupJob):
    """Count calls and distinct prescribers reached by week, region and channel.

    Each week is stored in the monthly partition containing its Monday. Prescriber regions are
    snapshotted from ``hcps`` on the job's first run.
    """

    result_name = "weekly_activity"
    copy_rule = DedupRule(["call_id"], FEED_ORDER, "week_start")

    def __init__(self, spark: SparkSession, job_dir: str, hcps: DataFrame):
        super().__init__(spark, job_dir)
        self._regions = self._fixed_at_start(
            "regions", lambda: hcps.select("hcp_id", "region")
        )
        call_schema = build_schema(
            call_id=BIGINT, hcp_id=BIGINT, week_start=DATE, channel=STRING
        )
        self._calls = self._table("calls", call_schema)
        key_schema = build_schema(week_start=DATE, region=STRING, channel=STRING)
        self._weeks = self._table(
            self.result_name,
            build_schema(key_schema, call_count=BIGINT, hcps_called=BIGINT),
        )

    def _updates(self, stream: DataFrame) -> DataFrame:
        calls = typed_calls(stream).withColumn("week_start", trunc("call_date", "week"))
        return calls.select(*self._calls.fields.names, *FEED_ORDER)

    def _apply(self, updates: DataFrame) -> None:
        periods = upsert_deduplicated_rows(self._calls, updates, "call_id")
        weekly_activity = (
            self._calls.read(periods)
            .groupBy(PERIOD, "week_start", "channel", "hcp_id")
            .count()
            .join(self._regions, "hcp_id", "left")
            .groupBy(PERIOD, "week_start", "region", "channel")
            .agg(F.sum("count").alias("call_count"), count("*").alias("hcps_called"))
        )
        self._weeks.overwrite(periods, weekly_activity)

    def _publish_unstarted(self, schema: StructType) -> None:
        self._weeks.clear()
