"""Tune partition sizes so that tasks can sort and aggregate in memory."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from rxfield.sources.files import input_bytes

# Spark sizes tasks in compressed bytes, and narrow rows are over ten times larger in memory.
TASK_BYTES = 2**24
# Cleaning sorts all rows of an export at full width, both before and after the shuffle.
CLEANING_BYTES = 2**23
# Rows take about twice as many bytes in a shuffle as in Parquet.
_PARTITIONS_PER_SPLIT = 2
# Shuffle block count is splits times partitions, so above this limit the split size grows instead.
_MAX_SPLITS = 8_000


@contextmanager
def small_tasks(*inputs: DataFrame, split_bytes: int = TASK_BYTES) -> Iterator[None]:
    """Temporarily scale the number of tasks to the size of the largest of ``inputs``.

    Settings that already produce smaller tasks are left unchanged. Overrides apply to the whole
    session, so enter this context before starting any threads.
    """
    spark = inputs[0].sparkSession
    input_size = max(map(input_bytes, inputs))
    split_size = max(split_bytes, input_size // _MAX_SPLITS)
    limits = [
        ("spark.sql.files.maxPartitionBytes", min, split_size),
        (
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            min,
            max(split_size, TASK_BYTES),
        ),
        (
            "spark.sql.shuffle.partitions",
            max,
            _PARTITIONS_PER_SPLIT * input_size // split_size,
        ),
    ]
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    with ExitStack() as restore_stack:
        for setting, clamp, limit in limits:
            current_value = spark.conf.get(setting)
            if clamp(parse_bytes(current_value), limit) != parse_bytes(current_value):
                restore_stack.callback(spark.conf.set, setting, current_value)
                spark.conf.set(setting, limit)
        yield
