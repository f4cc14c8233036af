"""Streaming jobs on call and prescription export files, which may arrive out of order.

Each job stores cleaned rows and much smaller aggregates, both partitioned by month. A micro-batch
reads and rewrites only the affected partitions, and the result is rolled up from the aggregates.
"""

from abc import abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.types import ArrayType, StructType

from rxfield.concurrency import run_concurrently
from rxfield.coverage.cadence import call_targets
from rxfield.etl.cleaning import typed_calls, typed_rx
from rxfield.functions.numbers import zero_if_null
from rxfield.incentives.payouts import panel_totals
from rxfield.lift.channels import build_observations
from rxfield.lift.series import change_from_previous
from rxfield.measures import call_months
from rxfield.operators.joins import union_all
from rxfield.plans.call_plan import STANDARD_CALL_PLAN, CallPlan
from rxfield.plans.pay_plan import attainment
from rxfield.schemas import BIGINT, DATE, LINE_NO, STRING, build_schema
from rxfield.sources.tables import PERIOD, period_of
from rxfield.streaming.job import DedupRule, DedupJob, upsert_deduplicated_rows

_CALL_SCHEMA = build_schema(
    call_id=BIGINT, hcp_id=BIGINT, call_date=DATE, channel=STRING
)
_RX_SCHEMA = build_schema(rx_id=BIGINT, hcp_id=BIGINT, month=DATE, trx=BIGINT)


class _RollUpJob(DedupJob):
    """Base class for jobs that roll up monthly aggregates into a result covering all months."""

    @abstractmethod
    def _update_summaries(self, updates: DataFrame) -> None:
        """Upsert the deduplicated updates and recompute aggregates for the affected months."""

    @abstractmethod
    def _roll_up(self) -> DataFrame:
        """Compute the result from the monthly aggregates, without reading detail rows."""

    def _apply(self, updates: DataFrame) -> None:
        self._update_summaries(updates)
        self._publish(self._roll_up())

    def _publish_unstarted(self, schema: StructType) -> None:
        self._publish(self._roll_up())


class CallPlanProgress(_RollUpJob):
    """Track each prescriber's cumulative call count and the date their call target was met.

    Call targets are snapshotted from ``hcps`` on the job's first run.
    """

    result_name = "progress"
    copy_rule = DedupRule(["call_id"], [LINE_NO], "call_date")

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        hcps: DataFrame,
        plan: CallPlan = STANDARD_CALL_PLAN,
    ):
        super().__init__(spark, job_dir)
        self._targets = self._fixed_at_start(
            "targets", lambda: call_targets(hcps, plan).select("hcp_id", "ideal_calls")
        )
        self._calls = self._table("calls", _CALL_SCHEMA)
        days_type = ArrayType(build_schema(call_date=DATE, count=BIGINT))
        self._hcp_months = self._table(
            "hcp_months", build_schema(hcp_id=BIGINT, days=days_type)
        )

    def _updates(self, stream: DataFrame) -> DataFrame:
        return _parse_call_lines(stream)

    def _update_summaries(self, updates: DataFrame) -> None:
        periods = upsert_deduplicated_rows(self._calls, updates, "call_id")
        daily_counts = (
            self._calls.read(periods).groupBy(PERIOD, "hcp_id", "call_date").count()
        )
        days_agg = collect_list(struct("call_date", "count")).alias("days")
        self._hcp_months.overwrite(
            periods, daily_counts.groupBy(PERIOD, "hcp_id").agg(days_agg)
        )

    def _roll_up(self) -> DataFrame:
        days_agg = sort_array(flatten(collect_list("days"))).alias("days")
        progress_sql = """aggregate(
            days,
            struct(0L AS calls, date(NULL) AS met_on),
            (so_far, day) -> struct(
                so_far.calls + day.count AS calls,
                nvl(so_far.met_on, if(so_far.calls + day.count >= ideal_calls, day.call_date, NULL))
                    AS met_on
            )
        )"""
        days_per_hcp = self._hcp_months.read().groupBy("hcp_id").agg(days_agg)
        return (
            self._targets.join(days_per_hcp, "hcp_id", "left")
            .withColumn("end", expr(progress_sql))
            .select(
                "hcp_id",
                "ideal_calls",
                zero_if_null("end.calls").alias("call_count"),
                "end.met_on",
            )
        )


class RepAttainment(_RollUpJob):
    """Track each rep's credited volume, quota attainment and latest booked month.

    Quotas and panels are snapshotted from ``reps`` and ``hcps`` on the job's first run.
    """

    result_name = "attainment"
    copy_rule = DedupRule(["rx_id"], [LINE_NO], "month")

    def __init__(
        self, spark: SparkSession, job_dir: str, reps: DataFrame, hcps: DataFrame
    ):
        super().__init__(spark, job_dir)
        quota_columns = ("rep_id", "quarterly_quota")
        panel_columns = ("hcp_id", "assigned_rep_id")
        self._quotas = self._fixed_at_start(
            "quotas", lambda: reps.select(*quota_columns)
        )
        self._panels = self._fixed_at_start(
            "panels", lambda: hcps.select(*panel_columns).dropna()
        )
        self._rx = self._table("rx", _RX_SCHEMA)
        rep_month_schema = build_schema(rep_id=BIGINT, month=DATE, trx=BIGINT)
        self._rep_months = self._table("rep_months", rep_month_schema)

    def _updates(self, stream: DataFrame) -> DataFrame:
        return _parse_rx_lines(stream)

    def _update_summaries(self, updates: DataFrame) -> None:
        periods = upsert_deduplicated_rows(self._rx, updates, "rx_id")
        rep_totals = panel_totals(
            self._panels, _volumes(self._rx.read(periods)), PERIOD, "month"
        )
        self._rep_months.overwrite(periods, rep_totals)

    def _roll_up(self) -> DataFrame:
        return (
            self._quotas.join(self._rep_months.read(), "rep_id", "left")
            .groupBy("rep_id", "quarterly_quota")
            .agg(
                zero_if_null(F.sum("trx")).alias("actual_trx"),
                F.max("month").alias("latest_month"),
            )
            .withColumn("attainment_pct", attainment("actual_trx").cast("double"))
            .select(
                "rep_id",
                "quarterly_quota",
                "actual_trx",
                "attainment_pct",
                "latest_month",
            )
        )


class MonthlyChannelLift(_RollUpJob):
    """Compute monthly channel lift from the two streams combined by :meth:`interleave`.

    A late-arriving prescription affects the volume change of its month and the next booked month.
    """

    result_name = "monthly_lift"
    copy_rule = DedupRule(
        ["rx_id", "call_id", "is_call"], [LINE_NO], "coalesce(call_date, month)"
    )

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self._calls, self._rx = self._table("calls", _CALL_SCHEMA), self._table(
            "rx", _RX_SCHEMA
        )
        key_schema = build_schema(hcp_id=BIGINT, month=DATE)
        self._call_months = self._table(
            "call_months", build_schema(key_schema, channel=STRING)
        )
        self._volumes = self._table("volumes", build_schema(key_schema, trx=BIGINT))

    @staticmethod
    def interleave(calls: DataFrame, rx: DataFrame) -> DataFrame:
        """Union the two streams so that a single checkpoint tracks the offsets of both."""
        streams = {True: _parse_call_lines(calls), False: _parse_rx_lines(rx)}
        return union_all(
            df.withColumn("is_call", lit(is_call)) for is_call, df in streams.items()
        )

    def _updates(self, stream: DataFrame) -> DataFrame:
        return stream

    def _update_summaries(self, updates: DataFrame) -> None:
        calls = updates.filter("is_call")
        rx = updates.filter("NOT is_call")
        run_concurrently(
            self._spark, [partial(self._add_calls, calls), partial(self._add_rx, rx)]
        )

    def _add_calls(self, calls: DataFrame) -> None:
        periods = upsert_deduplicated_rows(self._calls, calls, "call_id")
        monthly_calls = call_months(self._calls.read(periods)).withColumn(
            PERIOD, period_of("month")
        )
        self._call_months.overwrite(periods, monthly_calls)

    def _add_rx(self, rx: DataFrame) -> None:
        periods = upsert_deduplicated_rows(self._rx, rx, "rx_id")
        self._volumes.overwrite(periods, _volumes(self._rx.read(periods)))

    def _roll_up(self) -> DataFrame:
        changes = (
            self._volumes.read()
            .drop(PERIOD)
            .withColumn("trx_change", change_from_previous("trx"))
        )
        return (
            build_observations(self._call_months.read().drop(PERIOD), changes)
            .groupBy("month", "channel")
            .agg(
                count("*").alias("observations"),
                F.sum("trx_change").alias("total_change"),
            )
            .withColumn("mean_change", try_divide("total_change", "observations"))
        )


def _parse_call_lines(raw_df: DataFrame) -> DataFrame:
    return typed_calls(raw_df).select(LINE_NO, *_CALL_SCHEMA.names)


def _parse_rx_lines(raw_df: DataFrame) -> DataFrame:
    return typed_rx(raw_df).select(LINE_NO, *_RX_SCHEMA.names)


def _volumes(rx: DataFrame) -> DataFrame:
    return rx.groupBy(PERIOD, "hcp_id", "month").agg(F.sum("trx").alias("trx"))
