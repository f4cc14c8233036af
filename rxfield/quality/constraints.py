"""Checks for key and value constraints that the source does not enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from rxfield.functions.dates import export_date
from rxfield.functions.numbers import nan_to_null
from rxfield.operators.joins import union_all
from rxfield.schemas import (
    CHANNELS,
    EXPORTS,
    FOREIGN_KEYS,
    HCPS,
    LINE_NO,
    MAX_SCORE,
    MIN_SCORE,
    REPS,
    Export,
)


def find_primary_key_violations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find null or duplicate primary keys in the raw exports."""

    def find_violations(export: Export) -> DataFrame:
        return (
            raw_tables[export.name]
            .groupBy(
                lit(export.name).alias("table_name"), col(export.key).alias("record_id")
            )
            .agg(
                count("*").alias("row_count"),
                F.min(LINE_NO).alias("first_line_no"),
                F.max(LINE_NO).alias("last_line_no"),
            )
            .filter("row_count > 1 OR record_id IS NULL")
        )

    return union_all(map(find_violations, EXPORTS))


def find_foreign_key_violations(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Find rep and prescriber ids referenced by clean rows but missing from the parent tables.

    References are counted per id before the anti join, so a hot key contributes only one row.
    """

    def count_references(table: str) -> DataFrame:
        references = [
            struct(
                lit(f"{table}.{column}").alias("reference_name"),
                lit(parent.name).alias("parent"),
            )
            for column, parent in FOREIGN_KEYS[table].items()
        ]
        return (
            clean[table]
            .select(posexplode(array(*FOREIGN_KEYS[table])).alias("pointer", "id"))
            .filter("id IS NOT NULL")
            .groupBy("pointer", "id")
            .count()
            .withColumn("pointer", get(array(*references), "pointer"))
            .select("pointer.*", "id", "count")
        )

    parent_keys = union_all(
        clean[parent.name].select(
            lit(parent.name).alias("parent"), col(parent.key).alias("id")
        )
        for parent in (REPS, HCPS)
    )
    return (
        union_all(map(count_references, FOREIGN_KEYS))
        .join(parent_keys, ["parent", "id"], "left_anti")
        .selectExpr("reference_name", "id AS missing_id", "count AS row_count")
    )


def find_value_rule_violations(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per raw line and violated value rule. Missing values are not violations."""
    rules = _value_rules()

    def find_violations(export: Export) -> DataFrame:
        violated_rules = [
            when(condition, name) for name, condition in rules[export.name].items()
        ]
        return (
            raw_tables[export.name]
            .filter(coalesce(*violated_rules).isNotNull())
            .select(
                explode(array_compact(array(*violated_rules))).alias("rule_name"),
                LINE_NO,
                col(export.key).alias("record_id"),
            )
        )

    return union_all(map(find_violations, EXPORTS))


def _value_rules() -> dict[str, dict[str, Column]]:
    """Return violation conditions keyed by table and rule name."""
    score, trx, nrx = map(nan_to_null, ("potential_score", "trx", "nrx"))
    return {
        "reps": {"quota_not_positive": nan_to_null("quarterly_quota") <= 0},
        "hcps": {"score_out_of_range": ~score.between(MIN_SCORE, MAX_SCORE)},
        "calls": {"unlisted_channel": ~col("channel").isin(*CHANNELS)},
        "rx": {
            "month_not_first_day": dayofmonth(export_date("month")) != 1,
            "negative_volume": (trx < 0) | (nrx < 0),
            "nrx_above_trx": nrx > trx,
        },
    }
