"""Cleaning rules that transform raw exports into clean tables.

Deduplication keeps the first row per id in full and treats all null ids as one key. If that row has
an unparseable date, it is dropped with no fallback to a later duplicate. Missing values are
imputed, and numbers are then truncated toward zero. Strings are never modified.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from rxfield.functions.dates import export_date
from rxfield.functions.numbers import nan_to_null, fill_and_truncate
from rxfield.operators.dedup import keep_first
from rxfield.operators.medians import approximate_median, exact_median
from rxfield.schemas import CALLS, HCPS, LINE_NO, REPS, RX, Export

# Placeholders for a missing specialty and a missing channel.
UNKNOWN_SPECIALTY = "Unknown"
UNKNOWN_CHANNEL = "unknown"


def deduplicate_by_id(raw: DataFrame, export: Export) -> DataFrame:
    """Keep the first row per id by line number, leaving its values unchanged."""
    return keep_first(raw, [export.key], [LINE_NO]).drop(LINE_NO)


def typed_calls(raw: DataFrame) -> DataFrame:
    """Parse call dates and fill missing channels. Unparseable dates become null."""
    return raw.withColumns(
        {
            "call_date": export_date("call_date"),
            "channel": coalesce("channel", lit(UNKNOWN_CHANNEL)),
        }
    )


def typed_rx(raw: DataFrame) -> DataFrame:
    """Parse months, and zero-fill and truncate volumes. Unparseable months become null."""
    volumes = {name: fill_and_truncate(name, lit(0)) for name in ("trx", "nrx")}
    return raw.withColumns({"month": export_date("month"), **volumes})


def filled_reps(reps: DataFrame) -> DataFrame:
    """Impute missing quotas with the median and truncate to integers. Expects one row per rep."""
    return _fill_with_median(reps, "quarterly_quota")


def filled_hcps(hcps: DataFrame) -> DataFrame:
    """Fill missing specialties; median-impute and truncate scores. Expects one row per HCP."""
    return _fill_with_median(hcps, "potential_score").fillna(
        {"specialty": UNKNOWN_SPECIALTY}
    )


# Column-level transformations that preserve all rows and any extra columns.
VALUE_RULES = {
    "reps": filled_reps,
    "hcps": filled_hcps,
    "calls": typed_calls,
    "rx": typed_rx,
}


def clean_reps(raw: DataFrame) -> DataFrame:
    """Deduplicate reps, then impute missing quotas with the median."""
    return filled_reps(deduplicate_by_id(raw, REPS))


def clean_hcps(raw: DataFrame) -> DataFrame:
    """Deduplicate prescribers, then impute missing scores with the median."""
    return filled_hcps(deduplicate_by_id(raw, HCPS))


def clean_calls(raw: DataFrame) -> DataFrame:
    """Deduplicate calls, fill missing channels and drop rows without a valid date."""
    return deduplicate_by_id(typed_calls(raw), CALLS).filter("call_date IS NOT NULL")


def clean_rx(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate prescriptions. ``month`` is not truncated to the first of the month."""
    return deduplicate_by_id(typed_rx(raw), RX).filter("month IS NOT NULL")


CLEANERS = {
    "reps": clean_reps,
    "hcps": clean_hcps,
    "calls": clean_calls,
    "rx": clean_rx,
}


def clean_calls_keeping_unkeyed(raw: DataFrame) -> DataFrame:
    """Clean calls, deduplicating those with a null id by rep, prescriber, date and channel."""
    calls = typed_calls(raw)
    keyed = keep_first(calls.filter("call_id IS NOT NULL"), ["call_id"], [LINE_NO])
    unkeyed = keep_first(
        calls.filter("call_id IS NULL"),
        ["rep_id", "hcp_id", "call_date", "channel"],
        [LINE_NO],
    )
    return keyed.unionByName(unkeyed).filter("call_date IS NOT NULL")


def fill_quotas_approximately(raw: DataFrame) -> DataFrame:
    """Return integer quotas per rep; impute and flag missing ones using the approximate median."""
    reps = deduplicate_by_id(raw, REPS)
    quota = fill_and_truncate(
        "quarterly_quota", approximate_median(reps, "quarterly_quota")
    )
    was_filled = nan_to_null("quarterly_quota").isNull() & quota.isNotNull()
    return reps.select(
        "rep_id", quota.alias("quarterly_quota"), was_filled.alias("was_filled")
    )


def _fill_with_median(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(column, fill_and_truncate(column, exact_median(df, column)))
