"""Incremental loads of calls and prescriptions into existing tables.

Each job compares the incoming batch with the stored data and writes only the monthly partitions
that changed. The jobs are idempotent, so retries and accidental reruns are safe.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, lit, struct, when

from rxfield.etl.cleaning import typed_calls, typed_rx
from rxfield.etl.load import get_partitioned_table
from rxfield.functions.dates import date_error_reason
from rxfield.operators.dedup import keep_first, keep_last
from rxfield.operators.joins import null_safe_join
from rxfield.operators.key_filter import bloom_might_contain
from rxfield.schemas import CALLS, LINE_NO, RX, Export
from rxfield.sources import files
from rxfield.sources.scratch import materialise, temporary_steps
from rxfield.sources.tables import PERIOD, PartitionedTable, period_of
from rxfield.task_sizes import small_tasks

# Deduplication order: keep the earliest message for each call.
FEED_ORDER = ("received_at", "msg_id")


def add_new_calls(feed: DataFrame, table_dir: str) -> DataFrame:
    """Append new calls from the device feed to the calls table, leaving existing rows unchanged.

    Returns the table, with ``source_name`` distinguishing 'export' rows from 'feed' rows.
    """
    table = _open(feed.sparkSession, table_dir, CALLS)
    _quarantine_invalid_rows(feed, CALLS, f"{table_dir}/quarantine/calls_feed")
    deduped = keep_first(
        typed_calls(feed.filter("call_id IS NOT NULL")), ["call_id"], FEED_ORDER
    )
    existing = _filter_to_id_range(table.read(), feed, "call_id")
    new = deduped.filter("call_date IS NOT NULL").join(existing, "call_id", "left_anti")
    table.append(
        new.withColumns({"source_name": lit("feed"), PERIOD: period_of("call_date")})
    )
    return table.read().drop(PERIOD)


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Clean the corrections and return the latest valid one for each prescription record."""
    valid = typed_rx(corrections).filter("rx_id IS NOT NULL AND month IS NOT NULL")
    return keep_last(valid, ["rx_id"], [LINE_NO]).drop(LINE_NO)


def apply_rx_corrections(corrections: DataFrame, table_dir: str) -> DataFrame:
    """Upsert corrected and late-arriving records into the prescription table.

    Returns the table, with ``origin`` 'kept', 'updated' or 'inserted' relative to the full load.
    """
    table = _open(corrections.sparkSession, table_dir, RX)
    _quarantine_invalid_rows(corrections, RX, f"{table_dir}/quarantine/rx_corrections")
    ids = corrections.select(col("rx_id").cast("bigint"))
    existing = _filter_to_id_range(table.read(), ids, "rx_id").filter(
        bloom_might_contain(ids, "rx_id")
    )
    origin = expr("if(old IS NULL OR old.origin = 'inserted', 'inserted', 'updated')")
    with temporary_steps(), small_tasks(corrections):
        changed = materialise(
            get_latest_corrections(corrections)
            .join(existing.select("rx_id", struct("*").alias("old")), "rx_id", "left")
            .withColumns({"origin": origin, PERIOD: period_of("month")})
            .filter(~struct(*existing.columns).eqNullSafe(col("old")))
        )
        # A record whose month changes must also be removed from its old partition.
        periods = changed.select(explode(array(PERIOD, f"old.{PERIOD}")).alias(PERIOD))
        table.upsert(changed, "rx_id", changed, table.partitions_of(periods))
    return table.read().drop(PERIOD)


def _open(spark: SparkSession, table_dir: str, export: Export) -> PartitionedTable:
    table = get_partitioned_table(spark, table_dir, export)
    if not table.is_loaded():
        raise ValueError(
            f"{table_dir} holds no table {export.name}; run the full load first"
        )
    table.recover()
    return table


def _filter_to_id_range(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter to the batch's id range.

    Ids mostly increase over time, so Parquet min/max statistics skip most rows for a recent batch.
    """
    return existing.filter(col(key).between(*batch.agg(F.min(key), F.max(key)).first()))


def _quarantine_invalid_rows(batch: DataFrame, export: Export, path: str) -> None:
    """Quarantine rows with a null id or invalid date, skipping those already quarantined."""
    spark = batch.sparkSession
    reason = when(isnull(export.key), "null_id").otherwise(
        date_error_reason(export.date_column)
    )
    invalid = batch.withColumn("reason", reason).filter("reason IS NOT NULL").distinct()
    if files.exists(spark, path):
        existing = spark.read.schema(invalid.schema).parquet(path)
        invalid = null_safe_join(invalid, existing, invalid.columns, "left_anti")
    invalid.write.mode("append").parquet(path)
