"""Refresh the loaded tables and published analyses from incremental deliveries."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, posexplode

from rxfield.concurrency import run_concurrently
from rxfield.etl import increments, load
from rxfield.etl.cleaning import filled_hcps
from rxfield.etl.master_data import HcpMaster
from rxfield.operators.joins import union_all
from rxfield.reporting.report import core_analyses, publish_analyses
from rxfield.schemas import EXPORTS, HCPS, Export
from rxfield.sources.deliveries import Deliveries
from rxfield.sources.scratch import materialise, temporary_steps
from rxfield.sources.tables import is_write_complete, write_table
from rxfield.task_sizes import CLEANING_BYTES, small_tasks

COMPARISON_TABLE = "before_and_after"

# Maps each analysis to its key column and the metric columns to compare.
COMPARISON_METRICS = {
    "segmentation": ("hcp_id", ("total_trx", "potential_decile", "actual_decile")),
    "call_gap": ("decile", ("pct_under_served",)),
    "incentive": ("rep_id", ("attainment_pct", "payout_inr")),
    "channel_lift": ("channel", ("avg_trx_change_after_call",)),
}


def refresh_analyses(deliveries: Deliveries, table_dir: str) -> DataFrame:
    """Apply new calls, corrections and prescriber changes, then republish the analyses.

    Tables missing from ``table_dir`` are loaded first. Returns each ``metric_name`` and ``label``
    with ``value_before`` (computed from the full exports) and ``value_after``; a value is null if
    the row is missing on that side. Every step is idempotent, so an interrupted run can be retried.
    """
    spark = deliveries.spark
    feed_df = deliveries.read("calls_feed")
    corrections_df = deliveries.read("rx_corrections")
    raw_hcps_df, changes_df = map(deliveries.read, ("hcps_export", "hcp_changes"))
    update_jobs = [
        partial(increments.add_new_calls, feed_df, table_dir),
        partial(increments.apply_rx_corrections, corrections_df, table_dir),
        partial(_merge_hcps, raw_hcps_df, changes_df, table_dir),
    ]

    def clean_export(export: Export) -> DataFrame:
        return load.clean_export(spark, deliveries.folder, export)

    with temporary_steps():
        clean_dfs = run_concurrently(
            spark, [partial(clean_export, export) for export in EXPORTS]
        )
        with small_tasks(*clean_dfs, feed_df, corrections_df, changes_df):
            before_dfs = _analyse_exports(clean_dfs, table_dir)
            run_concurrently(spark, update_jobs)
            after_dfs = publish_analyses(load.CleanTables(spark, table_dir), table_dir)
            comparison_dfs = (
                _compare_metrics(
                    before_dfs[name], after_dfs[name], *COMPARISON_METRICS[name]
                )
                for name in COMPARISON_METRICS
            )
            return write_table(union_all(comparison_dfs), table_dir, COMPARISON_TABLE)


def _analyse_exports(
    clean_dfs: Sequence[DataFrame], table_dir: str
) -> dict[str, DataFrame]:
    """Materialise baseline analyses from the exports alone, before any input table is updated."""
    spark = clean_dfs[0].sparkSession

    def persist_export(export: Export, df: DataFrame) -> tuple[str, DataFrame]:
        if is_write_complete(spark, f"{table_dir}/{export.name}"):
            return export.name, materialise(df)
        load.replace_table(df, table_dir, export)
        return export.name, load.CleanTables(spark, table_dir).read(export)

    def run_analysis(
        name: str, analysis_fn: Callable[[], DataFrame]
    ) -> tuple[str, DataFrame]:
        key, metrics = COMPARISON_METRICS[name]
        return name, materialise(analysis_fn().select(key, *metrics))

    with small_tasks(*clean_dfs, split_bytes=CLEANING_BYTES):
        persist_jobs = [
            partial(persist_export, *item)
            for item in zip(EXPORTS, clean_dfs, strict=True)
        ]
        tables = dict(run_concurrently(spark, persist_jobs))
    analysis_jobs = [
        partial(run_analysis, *item) for item in core_analyses(tables).items()
    ]
    return dict(run_concurrently(spark, analysis_jobs))


def _merge_hcps(raw_hcps: DataFrame, changes: DataFrame, table_dir: str) -> None:
    """Merge changes into the HCP master table, then rebuild the clean HCP table.

    Changes are applied before imputation so that imputed scores never affect the next median.
    """
    master = HcpMaster(changes.sparkSession, table_dir)
    if not master.is_loaded():
        master.load(raw_hcps)
    master.merge(changes)
    load.replace_table(
        filled_hcps(master.read().select(HCPS.fields.names)), table_dir, HCPS
    )


def _compare_metrics(
    before_df: DataFrame, after_df: DataFrame, key: str, metrics: tuple[str, ...]
) -> DataFrame:
    def pack_metrics(df: DataFrame, output_column: str) -> DataFrame:
        values = array(*(col(metric).cast("double") for metric in metrics))
        return df.select(
            col(key).cast("string").alias("label"), values.alias(output_column)
        )

    return (
        pack_metrics(before_df, "value_before")
        .join(pack_metrics(after_df, "value_after"), "label", "full")
        .select("*", posexplode(lit(list(metrics))).alias("place", "metric_name"))
        .selectExpr(
            "metric_name",
            "label",
            "value_before[place] AS value_before",
            "value_after[place] AS value_after",
        )
    )
