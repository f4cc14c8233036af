"""Test Parquet partition overwrites, recovery from interrupted writes, and intermediate results."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from rxfield.schemas import BIGINT, build_schema
from rxfield.sources import files, tables
from rxfield.sources.scratch import SHARED_FOLDER_SETTING, materialise, temporary_steps
from rxfield.sources.tables import PartitionedTable
from tests.support import create_df, settings, sorted_rows, stages_run

ROW_SCHEMA = "key BIGINT, value BIGINT, period INT"
INITIAL_ROWS = [(None, 0, 1), (1, 10, 1), (2, 20, 2), (3, 30, 3)]


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    table = PartitionedTable(
        spark, f"{tmp_path}/things", build_schema(key=BIGINT, value=BIGINT)
    )
    table.replace(create_df(spark, INITIAL_ROWS, ROW_SCHEMA))
    return table


def read_parquet_rows(table: PartitionedTable) -> list[tuple]:
    return sorted_rows(table.spark.read.parquet(table.path))


def test_upsert_moves_rows_empties_partitions_and_skips_unaffected_partitions(
    spark, table
):
    unaffected_files = list(Path(table.path).glob("period=3/*"))
    updates_df = create_df(spark, [(None, 5, 1), (2, 21, 4)], ROW_SCHEMA)

    table.upsert(updates_df, "key", updates_df, [1, 2, 4])

    assert read_parquet_rows(table) == [
        (None, 5, 1),
        (1, 10, 1),
        (2, 21, 4),
        (3, 30, 3),
    ]
    assert list(Path(table.path).glob("period=3/*")) == unaffected_files
    assert spark.read.parquet(f"{table.path}/_staged/rows").isEmpty()


def test_upsert_excludes_most_unchanged_rows_from_join(spark, table, monkeypatch):
    existing_df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS key", "0L AS value", "1 AS period"
    )
    updates_df = existing_df.filter("key IS NULL OR key % 100 = 0").withColumn(
        "value", lit(1)
    )
    table.replace(existing_df)
    join_input_counts = []
    original_join = tables.null_safe_join

    def count_and_join(left, *args):
        join_input_counts.append(left.count())
        return original_join(left, *args)

    monkeypatch.setattr(tables, "null_safe_join", count_and_join)
    table.upsert(updates_df, "key", updates_df.selectExpr("int(key) AS key"), [1])

    assert read_parquet_rows(table) == [
        (n or None, int(n % 100 == 0), 1) for n in range(20_000)
    ]
    assert 200 <= sum(join_input_counts) < 1_000


def test_partitioned_write_does_not_buffer_rows_for_sorting(spark, table):
    df = spark.range(3_000).selectExpr(
        "id AS key", "id AS value", "int(id % 3) AS period"
    )

    with stages_run(spark) as stages:
        table.replace(df)
        table.overwrite([0, 1], table.read([0, 1]).withColumn("value", lit(0)))

    assert {
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    } == {0}
    assert read_parquet_rows(table) == [
        (n, n if n % 3 == 2 else 0, n % 3) for n in range(3_000)
    ]


def test_write_preserves_nulls_and_duplicates_beyond_concurrent_writer_limit(
    spark, table
):
    df = create_df(
        spark,
        2 * [(None, None, None), *((n or None, n, n) for n in range(80))],
        ROW_SCHEMA,
    )
    original_conf = spark.conf.getAll

    table.replace(df)
    table.overwrite(range(80), table.read(range(80)))

    assert read_parquet_rows(table) == sorted_rows(df)
    assert spark.conf.getAll == original_conf


def test_clustered_write_is_sorted_and_respects_session_config(
    spark, table, as_if_large
):
    df = spark.range(2_000).selectExpr("id AS key", "id % 97 AS value", "1 AS period")

    table.replace(df, cluster_by=["value"])

    values_per_file = [
        pq.read_table(f)["value"].to_pylist()
        for f in Path(table.path).glob("*/*.parquet")
    ]
    assert len(values_per_file) > 1 and all(
        values == sorted(values) for values in values_per_file
    )


def test_failure_during_staging_leaves_table_unchanged(table):
    failing_df = table.read([1]).withColumn(
        "value", raise_error("stopped").cast("bigint")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.overwrite([1], failing_df)
    table.recover()
    assert read_parquet_rows(table) == INITIAL_ROWS


def test_recover_completes_write_interrupted_after_partition_drop(table, monkeypatch):
    partition_path = f"{table.path}/period=2"
    with monkeypatch.context() as patch:
        patch.setattr(
            PartitionedTable, "recover", lambda _: shutil.rmtree(partition_path)
        )
        table.overwrite([2], table.read([2]).withColumn("value", lit(22)))
    table.recover()
    assert read_parquet_rows(table) == [*INITIAL_ROWS[:2], (2, 22, 2), INITIAL_ROWS[3]]


def test_temporary_steps_deletes_only_its_own_intermediate_results(spark):
    existing_df = materialise(spark.range(3))
    with temporary_steps() as persist_result:
        intermediate_df = materialise(existing_df)
        result_df = persist_result(intermediate_df)
    assert not files.exists(spark, intermediate_df.inputFiles()[0])
    assert existing_df.count() == result_df.count() == 3


def test_materialise_writes_to_configured_directory(spark):
    paths = materialise(spark.range(3)).inputFiles()
    assert paths and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in paths
    )


def test_materialise_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    allow_core_settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}
    with settings(spark, allow_core_settings), settings(
        spark, {SHARED_FOLDER_SETTING: ""}
    ):
        with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
            materialise(spark.range(3))
