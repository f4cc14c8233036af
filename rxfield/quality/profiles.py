"""Data profiles of the raw exports. ``raw_dfs`` maps each table name to its raw export."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    lower,
    trim,
    when,
)

from rxfield.functions.dates import export_date
from rxfield.functions.numbers import nan_to_null, zero_if_null, percent
from rxfield.operators.joins import union_all, with_group_aggregates
from rxfield.schemas import CALLS, DOUBLE, EXPORTS, RX, Export

# ID columns where a pooled account or a shared login would skew rankings and payouts.
_SKEW_PRONE_ID_COLUMNS = {"rx": ("hcp_id",), "calls": ("hcp_id", "rep_id")}
# String columns that reports use as grouping keys.
_CATEGORICAL_COLUMNS = {
    "reps": ("region",),
    "hcps": ("specialty", "region"),
    "calls": ("channel",),
    "rx": ("product",),
}


def profile_nulls(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls and NaNs in every column, in a single pass over each export."""

    def profile_export(export: Export) -> DataFrame:
        null_counts = [
            count_if(isnull(name)).alias(name) for name in export.fields.names
        ]
        counts_df = _fields(raw_dfs, export).agg(
            lit(export.name).alias("table_name"),
            count("*").alias("row_count"),
            *null_counts,
        )
        return counts_df.unpivot(
            ["table_name", "row_count"], None, "column_name", "null_count"
        )

    null_pct = percent(col("null_count"), col("row_count")).alias("null_pct")
    return union_all(map(profile_export, EXPORTS)).select(
        "table_name", "column_name", "row_count", "null_count", null_pct
    )


def profile_duplicates(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each export for exact duplicates, duplicate IDs and IDs with conflicting rows."""

    def profile_export(export: Export) -> DataFrame:
        versions_df = _fields(raw_dfs, export).groupBy(*export.fields.names).count()
        id_counts_df = versions_df.groupBy(col(export.key).alias("id")).agg(
            F.sum("count").alias("lines"), count("*").alias("versions")
        )
        return id_counts_df.agg(
            lit(export.name).alias("table_name"),
            zero_if_null(F.sum("lines")).alias("row_count"),
            zero_if_null(F.sum("versions")).alias("distinct_rows"),
            expr("coalesce(sum(lines) FILTER (WHERE id IS NULL), 0) AS null_id_rows"),
            count("id").alias("distinct_ids"),
            expr("count(id) FILTER (WHERE lines > 1) AS repeated_ids"),
            expr("count(id) FILTER (WHERE versions > 1) AS conflicting_ids"),
        )

    return union_all(map(profile_export, EXPORTS))


def profile_date_formats(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Count calls and prescriptions by date format: ISO, US, invalid or missing."""
    date_strings_df = union_all(
        raw_dfs[export.name].select(
            lit(export.name).alias("table_name"), col(export.date_column).alias("text")
        )
        for export in (CALLS, RX)
    )
    date_format = (
        when(isnull("text"), "missing")
        .when(isnull("day"), "bad")
        .when(col("text").contains("/"), "us")
        .otherwise("iso")
    )
    # Aggregate first so that each distinct date string is parsed only once.
    return (
        date_strings_df.groupBy("table_name", "text")
        .count()
        .withColumn("day", export_date("text"))
        .groupBy("table_name", date_format.alias("date_form"))
        .agg(
            F.sum("count").alias("row_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
        )
    )


def spelling_variants(raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Find labels that differ from a more frequent one only in case or surrounding spaces.

    Each variant is returned with its row count. Reports compare strings exactly, so each variant
    forms a separate group until the source data is fixed.
    """
    labels_df = union_all(
        raw_dfs[table]
        .withColumn("table_name", lit(table))
        .unpivot("table_name", list(columns), "column_name", "spelling")
        for table, columns in _CATEGORICAL_COLUMNS.items()
    )
    counts_df = labels_df.groupBy(*labels_df.columns).agg(count("*").alias("row_count"))
    with_canonical_df = with_group_aggregates(
        counts_df.filter("spelling IS NOT NULL").withColumn(
            "folded", lower(trim("spelling"))
        ),
        ["table_name", "column_name", "folded"],
        {"usual_spelling": expr("min_by(spelling, (-row_count, spelling))")},
        spread_by="spelling",
    )
    return with_canonical_df.filter("spelling <> usual_spelling").drop("folded")


def find_dominant_ids(
    raw_dfs: Mapping[str, DataFrame], min_share: float = 0.015
) -> DataFrame:
    """Find prescriber and rep IDs that account for at least ``min_share`` of a fact table's rows.

    A frequent-items sketch, which has no false negatives, yields a few dozen candidates per column.
    A second scan counts only those exactly, which avoids shuffling the full set of IDs.
    """
    return union_all(
        _find_dominant_ids_in_table(raw_dfs[table], table, columns, min_share)
        for table, columns in _SKEW_PRONE_ID_COLUMNS.items()
    )


def _find_dominant_ids_in_table(
    df: DataFrame, table: str, columns: Sequence[str], min_share: float
) -> DataFrame:
    candidates = df.stat.freqItems(list(columns), min_share).first()
    counts_df = union_all(
        df.filter(col(column).isin(candidate_ids))
        .groupBy(
            lit(f"{table}.{column}").alias("column_name"), col(column).alias("id_value")
        )
        .agg(count("*").alias("estimated_rows"))
        for column, candidate_ids in zip(columns, candidates, strict=True)
    )
    return counts_df.withColumn("table_rows", df.agg(count("*")).scalar()).filter(
        col("estimated_rows") >= min_share * col("table_rows")
    )


def _fields(raw_dfs: Mapping[str, DataFrame], export: Export) -> DataFrame:
    """Select an export's columns, excluding the line number, and replace NaN with null."""
    double_columns = [field.name for field in export.fields if field.dataType == DOUBLE]
    df = raw_dfs[export.name].select(*export.fields.names)
    return df.withColumns({name: nan_to_null(name) for name in double_columns})
