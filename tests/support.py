"""Shared test helpers for building deliveries and comparing results with the reference SQL."""

import math
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rxfield import catalog
from rxfield.schemas import DELIVERIES


def create_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows via Arrow, so that no Python worker is needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_deliveries(data_dir: Path, **rows: Sequence[tuple]) -> str:
    """Write every delivery type as Parquet, empty if omitted, and return the directory path."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in DELIVERIES.items():
        pq.write_table(
            create_arrow_table(rows.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def reference_table(query_name: str, data_dir: str) -> pa.Table:
    """Run the reference SQL for ``query_name`` in DuckDB on the deliveries in ``data_dir``."""
    with duckdb.connect() as conn:
        for table in DELIVERIES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(files)).create_view(table)
        return conn.sql(catalog.build_sql_definition(query_name)).to_arrow_table()


def reference_pandas_df(query_name: str, data_dir: str) -> pd.DataFrame:
    return reference_table(query_name, data_dir).to_pandas()


def reference_rows(query_name: str, data_dir: str) -> list[Row]:
    return [
        Row(**record) for record in reference_table(query_name, data_dir).to_pylist()
    ]


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns first. Nulls sort first, NaN last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by(
        [(f.name, "ascending") for f in sort_fields], null_placement="at_start"
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance, since summation order can vary.
    """
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    assert actual_table.num_rows == expected_table.num_rows
    for got, want in zip(
        sorted_rows(actual_table), sorted_rows(expected_table), strict=True
    ):
        assert got == want or all(map(_is_close, got, want)), f"{got} should be {want}"


def largest_task_share(rows: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task of the final stage."""
    partition_ids = (
        rows.selectExpr("*", "spark_partition_id() AS task")
        .toArrow()["task"]
        .to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    # Spark evicts skipped stages first when it reaches its stage retention limit.
    retained_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    attempts = map(jvm_sc.statusStore().lastStageAttempt, retained_ids)
    stages += [stage for stage in attempts if stage.numCompleteTasks()]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override session config values, restoring them on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _is_close(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
