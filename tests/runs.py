"""Run queries concurrently, since a single small query leaves most cores idle."""

from collections import defaultdict
from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrameWriter, SparkSession

from rxfield import catalog
from tests.support import executed_plan


class QueryRun(NamedTuple):
    """A query's result, with the physical plans of that result and of every intermediate write."""

    result: pa.Table
    plan: str


def run_side_by_side(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Run queries concurrently, returning completed futures with a :class:`QueryRun` or error."""
    sc = spark.sparkContext
    write_plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        write_plans[sc.getLocalProperty("query")].append(executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    def run_query(name: str) -> QueryRun:
        sc.setLocalProperty("query", name)
        result_df = catalog.get_all_queries()[name](spark, data_dir)
        plan = "\n".join([executed_plan(result_df), *write_plans[name]])
        return QueryRun(result_df.toArrow(), plan)

    with patch.object(
        DataFrameWriter, "parquet", record_plan_and_write
    ), ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in names}
    assert None not in write_plans, "every write must be traced to its query"
    return futures
