"""Store intermediate results in a shared scratch directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rxfield.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_LOCAL_FOLDER_SETTING = "spark.rxfield.localScratch"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's shared scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_scratch_root(spark)}/rxfield-{app_id}/{prefix}-{uuid.uuid4().hex}"


def new_temporary_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, deleted when the enclosing :func:`temporary_steps` or the app exits."""
    path = new_scratch_path(spark, prefix)
    file_system, temp_dir = files.resolve_hadoop_path(spark, path)
    file_system.mkdirs(temp_dir)
    file_system.deleteOnExit(temp_dir)
    if cleanup_stack := _cleanup_stack.get():
        cleanup_stack.callback(file_system.delete, temp_dir, True)
    return f"{path}/data"


def materialise(rows: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back to avoid recomputation.

    Unlike an RDD checkpoint, Parquet allows downstream column pruning and gives the planner
    accurate size statistics. The data is read in ``session``, which defaults to the DataFrame's.
    """
    spark = session or rows.sparkSession
    path = new_temporary_path(spark, "step")
    rows.write.parquet(path, mode="errorifexists")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the temporary directories created in this context when it exits.

    Yields a function that materialises a DataFrame in the outer context, so it survives cleanup.
    """
    materialise_in_outer_context = partial(copy_context().run, materialise)
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup_stack))
        yield materialise_in_outer_context


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    if not spark.conf.get(_LOCAL_FOLDER_SETTING, None):
        spark.conf.set(_LOCAL_FOLDER_SETTING, tempfile.mkdtemp(prefix="rxfield-"))
    return spark.conf.get(_LOCAL_FOLDER_SETTING)
