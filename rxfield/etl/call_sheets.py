"""Parse manually entered call sheets, deduplicate them against the call log and load both."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from rxfield.etl.cleaning import UNKNOWN_CHANNEL
from rxfield.functions.dates import export_date, hand_typed_date, is_ambiguous_date
from rxfield.operators.dedup import keep_first, with_min_per_key
from rxfield.operators.joins import union_all
from rxfield.schemas import CALLS, LINE_NO
from rxfield.sources.tables import PERIOD, PartitionedTable, period_of


def standardise_call_dates(raw_calls: DataFrame) -> DataFrame:
    """Convert each line's date to an ISO string and flag ambiguous day/month order."""
    return raw_calls.select(
        LINE_NO,
        hand_typed_date("call_date").cast("string").alias("iso_date"),
        is_ambiguous_date("call_date").alias("is_ambiguous"),
    )


def combine_sources(**sources: DataFrame) -> DataFrame:
    """Union raw call tables, given in precedence order, and flag duplicates of an earlier id."""
    calls = _union_sources(sources).withColumn("_order", struct("_rank", LINE_NO))
    is_duplicate = expr("call_id IS NOT NULL AND _order > _first AS is_repeat")
    return with_min_per_key(calls, "call_id", "_order", "_first").select(
        "source_name", *CALLS.raw_schema.names, is_duplicate
    )


def clean_sources(**sources: DataFrame) -> DataFrame:
    """Union and deduplicate raw call tables, given in precedence order, parsing dates leniently.

    The first row per id is kept in full, then dropped if its date matches no supported format.
    ``is_recovered`` flags calls that the strict load would drop, and ``is_ambiguous`` flags dates
    with ambiguous day/month order.
    """
    return (
        keep_first(_union_sources(sources), ["call_id"], ["_rank", LINE_NO])
        .withColumns(
            {
                "call_date": hand_typed_date("call_date"),
                "is_recovered": export_date("call_date").isNull(),
                "is_ambiguous": is_ambiguous_date("call_date"),
            }
        )
        .filter("call_date IS NOT NULL")
        .fillna({"channel": UNKNOWN_CHANNEL})
        .select(*CALLS.fields.names, "source_name", "is_recovered", "is_ambiguous")
    )


def load_calls(
    call_log: DataFrame, call_sheets: DataFrame, table_dir: str
) -> DataFrame:
    """Overwrite the analytics calls table with the call log and call sheets, and return it."""
    calls = clean_sources(export=call_log, manual=call_sheets)
    table = PartitionedTable(
        calls.sparkSession, f"{table_dir}/{CALLS.name}", calls.schema
    )
    table.replace(calls.select("*", period_of("call_date")))
    return table.read().drop(PERIOD)


def _union_sources(sources: dict[str, DataFrame]) -> DataFrame:
    return union_all(
        raw.withColumns({"source_name": lit(name), "_rank": lit(rank)})
        for rank, (name, raw) in enumerate(sources.items())
    )
