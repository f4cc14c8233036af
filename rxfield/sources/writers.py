"""Partitioned writes that avoid sorting by the partition column."""

from pyspark.sql import DataFrame, DataFrameWriter

_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Covers five years of monthly partitions. Above this limit, a task sorts its remaining rows.
_MAX_OPEN_FILES = 64


def partitioned_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a writer that keeps a file open per partition and writes rows directly to it.

    By default a task buffers and sorts its rows by ``partition_column``, even if already grouped.
    Concurrent file writers can only be enabled per session, and the setting must not change while
    another thread is writing, so the writer uses a clone of the caller's session.
    """
    spark = df.sparkSession
    session = spark._jsparkSession.cloneSession()
    session.conf().set(
        _MAX_OPEN_FILES_SETTING,
        spark.conf.get(_MAX_OPEN_FILES_SETTING, str(_MAX_OPEN_FILES)),
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    cloned_df = DataFrame(dataset_class.ofRows(session, df._jdf.logicalPlan()), spark)
    return cloned_df.write.partitionBy(partition_column)
