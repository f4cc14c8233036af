"""Base classes for streaming jobs: execution, checkpoint recovery and deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, isnull, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rxfield.operators.dedup import keep_first
from rxfield.operators.joins import null_safe_join
from rxfield.sources.scratch import materialise, temporary_steps
from rxfield.sources.tables import (
    PERIOD,
    PartitionedTable,
    is_write_complete,
    period_of,
    write_table,
)

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every state partition preallocates 4 MB of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint, intermediate tables and result in one directory.

    Micro-batch writes are idempotent: they overwrite entire partitions or tables, so replaying a
    batch after a restart does not double-count.
    """

    result_name: str
    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        self._spark = spark
        self._folder = job_dir

    @property
    def result_path(self) -> str:
        """The path of the job's Parquet result table."""
        return f"{self._folder}/{self.result_name}"

    def result(self) -> DataFrame:
        """Read the current result table."""
        return self._spark.read.parquet(self.result_path).drop(PERIOD)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` ('1 minute'), or else ``availableNow``."""
        for setting, value in _STATE_STORE_DEFAULTS.items():
            if self._spark.conf.get(setting, None) is None:
                self._spark.conf.set(setting, value)
        updates = self._updates(stream)
        if not is_write_complete(self._spark, self.result_path):
            self._publish_unstarted(updates.schema)
        return (
            updates.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result table."""
        self.start(stream).awaitTermination()
        return self.result()

    @abstractmethod
    def _updates(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def _apply(self, updates: DataFrame) -> None:
        """Apply one micro-batch of updates to the job's tables."""

    @abstractmethod
    def _publish_unstarted(self, schema: StructType) -> None:
        """Write the initial result table before any input is processed."""

    def _run_batch(self, updates: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            self._apply(self._write_down(updates, batch_id))

    def _write_down(self, updates: DataFrame, batch_id: int) -> DataFrame:
        """Materialise the batch into the caller's session, as the stream's session disables AQE."""
        return materialise(updates, self._spark)

    def _publish(self, result: DataFrame) -> None:
        """Materialise, then publish the result, so the table is unavailable only during the copy."""
        with temporary_steps():
            write_table(materialise(result), self._folder, self.result_name)

    def _table(self, name: str, schema: StructType) -> PartitionedTable:
        return PartitionedTable(self._spark, f"{self._folder}/{name}", schema)

    def _fixed_at_start(
        self, name: str, build_snapshot: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a snapshot table, written on the job's first run and reused on later runs."""
        if is_write_complete(self._spark, f"{self._folder}/{name}"):
            return self._spark.read.parquet(f"{self._folder}/{name}")
        return write_table(build_snapshot(), self._folder, name)


class DedupRule(NamedTuple):
    """Keep the first row per ``keys`` by ascending ``order``. ``day`` is its date expression in SQL."""

    keys: Sequence[str]
    order: Sequence[str]
    day: str


class DedupJob(StreamJob):
    """A streaming job that applies only the rows that become the earliest record for their key.

    Each micro-batch writes these rows to its own deduplication log directory and compares only
    against the logs of previous batches, so a replayed batch produces the same updates.
    """

    copy_rule: DedupRule

    def _write_down(self, updates: DataFrame, batch_id: int) -> DataFrame:
        log_dir = f"{self._folder}/first_copies"
        log_paths = [f"{log_dir}/{previous_id}" for previous_id in range(batch_id)]
        deduped = deduplicate_batch(self._spark, updates, log_paths, self.copy_rule)
        write_table(deduped, log_dir, str(batch_id))
        return self._spark.read.schema(deduped.schema).parquet(f"{log_dir}/{batch_id}")


def deduplicate_batch(
    spark: SparkSession, batch: DataFrame, log_paths: Sequence[str], rule: DedupRule
) -> DataFrame:
    """Return the batch's earliest row per key, if it precedes any duplicates in ``log_paths``.

    Adds ``PERIOD`` from the row's date, and ``periods``, which also includes the superseded row's.
    """
    keys, order_by, date_sql = rule
    tiebreakers = [
        column for column in batch.columns if column not in (*keys, *order_by)
    ]
    deduped = keep_first(batch, keys, [*order_by, *tiebreakers]).withColumn(
        PERIOD, period_of(expr(date_sql))
    )
    if not log_paths:
        return deduped.withColumn("periods", array(PERIOD))
    deduped = materialise(deduped, spark)
    log_df = _filter_by_key_ranges(
        spark.read.schema(deduped.schema).parquet(*log_paths), deduped, keys
    )
    matched = null_safe_join(log_df, deduped.select(*keys), keys, "left_semi")
    existing = keep_first(matched, keys, order_by).select(
        *keys, struct(*order_by).alias("_held_at"), col(PERIOD).alias("_held_in")
    )
    return (
        null_safe_join(deduped, existing, keys, "left")
        .filter(isnull("_held_at") | (struct(*order_by) < col("_held_at")))
        .select(*deduped.columns, array(PERIOD, "_held_in").alias("periods"))
        .sortWithinPartitions(*keys)
    )


def _filter_by_key_ranges(
    log_df: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter the key-sorted log to the batch's key ranges or nulls, for Parquet data skipping."""
    key_ranges = batch.agg(*(struct(F.min(key), F.max(key)) for key in keys)).first()
    for key, (min_value, max_value) in zip(keys, key_ranges, strict=True):
        log_df = log_df.filter(isnull(key) | col(key).between(min_value, max_value))
    return log_df


def upsert_deduplicated_rows(
    table: PartitionedTable, updates: DataFrame, key: str
) -> list[int]:
    """Upsert the output of :func:`deduplicate_batch` and return the rewritten periods.

    A row without a valid date is not inserted, but the row it supersedes is still deleted.
    """
    table.recover()
    periods = table.partitions_of(updates.select(explode("periods").alias(PERIOD)))
    table.upsert(updates.dropna(subset=PERIOD), key, updates, periods)
    return periods
