"""Plain Parquet tables, readable by any client, with full and partition-level overwrites."""

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, month, year
from pyspark.sql.types import StructType

from rxfield.operators.joins import null_safe_join, union_all
from rxfield.operators.key_filter import bloom_might_contain
from rxfield.schemas import BOOLEAN, INT, build_schema
from rxfield.sources import files
from rxfield.sources.writers import partitioned_writer

# Partition column for date-partitioned tables: the month as a yyyyMM integer, such as 202503.
PERIOD = "period"

_log = logging.getLogger(__name__)


def write_table(rows: DataFrame, directory: str, name: str) -> DataFrame:
    """Overwrite the Parquet table ``name`` in ``directory`` and read it back."""
    path = f"{directory}/{name}"
    rows.write.mode("overwrite").parquet(path)
    _log.info("wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
    return files.exists(spark, f"{path}/_SUCCESS")


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as model coefficients."""
    columns = dict(zip(schema.names, zip(*rows, strict=True), strict=True))
    return spark.createDataFrame(pa.table(columns), schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(1).select(*null_columns).limit(0)


def period_of(day: Column | str) -> Column:
    """Return the ``PERIOD`` partition value (yyyyMM) for a date."""
    return (year(day) * 100 + month(day)).alias(PERIOD)


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by an integer ``column``. Concurrent writers are not supported.

    ``fields`` are the non-partition columns. Input rows must include all of them and ``column``.
    """

    spark: SparkSession
    path: str
    fields: StructType
    column: str = PERIOD

    def is_loaded(self) -> bool:
        """Return whether the table's initial full load has completed."""
        return is_write_complete(self.spark, self.path)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all or selected partitions. The result is empty if the table is not loaded yet."""
        if not self.is_loaded():
            return create_empty_df(self.spark, self._schema)
        df = self.spark.read.schema(self._schema).parquet(self.path)
        return (
            df if partitions is None else df.filter(col(self.column).isin(*partitions))
        )

    def replace(self, rows: DataFrame, cluster_by: Collection[str] = ()) -> None:
        """Overwrite the entire table with ``rows``, clustered by the ``cluster_by`` columns."""
        self._write(rows, "overwrite", cluster_by)
        if not any("=" in name for name in files.list_folder(self.spark, self.path)):
            self._write_empty(0)
        _log.info("wrote %s", self.path)

    def clear(self) -> None:
        """Truncate the table, creating it if necessary."""
        self.replace(create_empty_df(self.spark, self._schema))

    def append(self, rows: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._write(rows, "append")

    def overwrite(self, partitions: Collection[int], rows: DataFrame) -> None:
        """Overwrite the given partitions with ``rows``, which may leave some of them empty.

        The rows are written to a staging directory first, since they usually derive from the files
        being overwritten. An interrupted write is completed by :meth:`recover`.
        """
        if not self.is_loaded():
            self.replace(rows)
        elif partitions:
            self._rewrite(partitions, rows, create_empty_df(self.spark, self._schema))

    def upsert(
        self, rows: DataFrame, key: str, keys: DataFrame, partitions: Collection[int]
    ) -> None:
        """In the given partitions, delete rows whose ``key`` is in ``keys`` and insert ``rows``.

        Existing rows that a Bloom filter rules out as matches are copied without a shuffle.
        """
        if not self.is_loaded():
            self.replace(rows)
        elif partitions:
            keys = keys.to(StructType([self.fields[key]]))
            existing = self.read(partitions)
            might_match = bloom_might_contain(keys, key)
            unmatched = null_safe_join(
                existing.filter(might_match), keys, [key], "left_anti"
            )
            merged = unmatched.unionByName(rows.to(self._schema))
            self._rewrite(partitions, merged, existing.filter(~might_match))

    def recover(self) -> None:
        """Commit any pending staged write. Jobs call this before planning a new write."""
        if not is_write_complete(self.spark, self._stage):
            return
        reader = self.spark.read.schema(build_schema(self._schema, _is_row=BOOLEAN))
        staged = reader.parquet(self._stage)
        row_counts = dict(staged.groupBy(self.column).agg(count("_is_row")).collect())
        if not row_counts:
            return
        writer = partitioned_writer(
            staged.filter("_is_row").drop("_is_row"), self.column
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )
        for partition, row_count in row_counts.items():
            if not row_count:
                self._write_empty(partition)
        create_empty_df(self.spark, staged.schema).write.parquet(
            self._stage, mode="overwrite"
        )
        _log.info("rewrote %d partition(s) of %s", len(row_counts), self.path)

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct non-null partition values in ``rows``, sorted."""
        return sorted(
            value for (value,) in rows.select(self.column).dropna().distinct().collect()
        )

    @property
    def _schema(self) -> StructType:
        return build_schema(self.fields, **{self.column: INT})

    @property
    def _stage(self) -> str:
        return f"{self.path}/_staged/rows"

    def _rewrite(
        self, partitions: Collection[int], rows: DataFrame, unchanged: DataFrame
    ) -> None:
        """Stage and commit both DataFrames. ``unchanged`` is already grouped by partition."""
        markers = self.spark.tvf.explode(lit(list(partitions))).toDF(self.column)
        rows, unchanged = (
            df.to(self._schema).withColumn("_is_row", lit(True))
            for df in (rows, unchanged)
        )
        staged = union_all(
            [union_all([rows, markers]).hint("rebalance", self.column), unchanged]
        )
        staged.write.parquet(self._stage, mode="overwrite")
        self.recover()

    def _write(
        self, rows: DataFrame, mode: str, cluster_by: Collection[str] = ()
    ) -> None:
        # Unlike a repartition, a rebalance splits a skewed partition or key across several files.
        cluster_columns = self.column, *cluster_by
        rebalanced = rows.to(self._schema).hint("rebalance", *cluster_columns)
        if cluster_by:
            rebalanced = rebalanced.sortWithinPartitions(*cluster_columns)
        partitioned_writer(rebalanced, self.column).parquet(self.path, mode=mode)

    def _write_empty(self, partition: int) -> None:
        """Overwrite a partition with a zero-row file, so readers can still infer the schema."""
        path = f"{self.path}/{self.column}={partition}"
        create_empty_df(self.spark, self.fields).write.parquet(path, mode="overwrite")
