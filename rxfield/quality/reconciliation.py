"""Source-to-target load reconciliation. ``raw_dfs`` maps each table name to its raw export."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from rxfield.concurrency import run_concurrently
from rxfield.functions.dates import date_error_reason
from rxfield.functions.numbers import nan_to_null
from rxfield.operators.dedup import keep_first, with_min_per_key
from rxfield.operators.joins import union_all
from rxfield.schemas import DOUBLE, EXPORTS, LINE_NO, Export
from rxfield.sources.tables import write_table

# Columns whose missing values are imputed during cleaning.
_FILLED_COLUMNS = {
    "reps": ("quarterly_quota",),
    "hcps": ("potential_score", "specialty"),
    "calls": ("channel",),
    "rx": ("trx", "nrx"),
}


def reconcile_load(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count each export's input rows, dropped rows by reason, output rows and values to impute."""
    return union_all(
        _reconcile_export(raw_dfs[export.name], export) for export in EXPORTS
    )


def find_rejected_rows(df: DataFrame, export: Export) -> DataFrame:
    """Return the raw rows that cleaning rejects, each with a ``reason``.

    For duplicates, ``first_line_no`` is the line where the key first occurs.
    """
    df = with_min_per_key(df, export.key, LINE_NO, "_first")
    is_duplicate = col(LINE_NO) > col("_first")
    duplicate_reason = when(isnull(export.key), "null_id").otherwise("repeated_id")
    return df.select(
        *export.raw_schema.names,
        when(is_duplicate, duplicate_reason)
        .otherwise(_date_problem(export))
        .alias("reason"),
        when(is_duplicate, col("_first")).alias("first_line_no"),
    ).filter("reason IS NOT NULL")


def quarantine_rejected_rows(
    raw_dfs: Mapping[str, DataFrame], target_dir: str
) -> DataFrame:
    """Overwrite each export's quarantine table with its rejected rows; return a combined report."""

    def quarantine_export(export: Export) -> DataFrame:
        rejected_df = find_rejected_rows(raw_dfs[export.name], export)
        return write_table(
            rejected_df, target_dir, f"quarantine/{export.source}"
        ).select(
            lit(export.name).alias("table_name"),
            LINE_NO,
            col(export.key).alias("record_id"),
            "reason",
            "first_line_no",
        )

    spark = raw_dfs[EXPORTS[0].name].sparkSession
    return union_all(
        run_concurrently(
            spark, [partial(quarantine_export, export) for export in EXPORTS]
        )
    )


def sample_for_audit(
    df: DataFrame, export: Export, sampling_interval: int = 20
) -> DataFrame:
    """Take a systematic sample that an auditor can reproduce manually.

    Rows that share an ID are either all included or all excluded.
    """
    return df.filter(coalesce(export.key, LINE_NO) % sampling_interval == 0)


def _reconcile_export(df: DataFrame, export: Export) -> DataFrame:
    """Count rows before and after deduplication, using the same keep-first rule as the load."""
    missing_count = sum(
        _is_missing(export, name).cast("int") for name in _FILLED_COLUMNS[export.name]
    )
    # The missing-value count is null for rows dropped because of a missing or invalid date.
    row_stats_df = df.select(
        LINE_NO,
        col(export.key).alias("id"),
        when(_date_problem(export).isNull(), missing_count).alias("gaps"),
    )
    raw_counts_df = row_stats_df.selectExpr(
        "count(*) AS rows_in", "count(id) AS keyed_in"
    )
    deduped_counts_df = keep_first(row_stats_df, ["id"], [LINE_NO]).selectExpr(
        "count(*) AS kept",
        "count(id) AS keyed_kept",
        "count(gaps) AS loaded",
        "sum(gaps) AS gaps",
    )
    counts_df = union_all([raw_counts_df, deduped_counts_df])
    return counts_df.selectExpr(
        *(f"sum({name}) AS {name}" for name in counts_df.columns)
    ).selectExpr(
        f"'{export.name}' AS table_name",
        "rows_in",
        "keyed_in - keyed_kept AS repeats_dropped",
        "(rows_in - keyed_in) - (kept - keyed_kept) AS null_ids_dropped",
        "kept - loaded AS bad_dates_dropped",
        "loaded AS rows_out",
        "coalesce(gaps, 0) AS cells_to_fill",
    )


def _is_missing(export: Export, column: str) -> Column:
    return isnull(
        nan_to_null(column) if export.fields[column].dataType == DOUBLE else column
    )


def _date_problem(export: Export) -> Column:
    if not export.date_column:
        return lit(None).cast("string")
    return date_error_reason(export.date_column)
