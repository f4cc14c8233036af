"""ETL job entry points that run on a directory of raw source data.

Jobs that write tables use a new directory in shared scratch storage unless ``target_dir`` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from rxfield.etl import (
    call_sheets,
    cleaning,
    csv_load,
    increments,
    load,
    master_data,
    raw_lines,
)
from rxfield.etl.load import CleanTables
from rxfield.schemas import CALLS, RX
from rxfield.sources import csv_files
from rxfield.sources.deliveries import Deliveries
from rxfield.sources.scratch import new_scratch_path
from rxfield.sources.tables import write_table


def etl_full_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Clean the four exports, overwrite the target tables and return a load summary."""
    tables = load.full_load(
        spark, data_dir, target_dir or new_scratch_path(spark, "tables")
    )
    return load.load_summary(tables)


def clean_reps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated reps with integer quotas."""
    return CleanTables(spark, data_dir).reps


def clean_hcps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated prescribers with score and specialty populated."""
    return CleanTables(spark, data_dir).hcps


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated calls with a valid date and a channel."""
    return CleanTables(spark, data_dir).calls


def clean_rx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated prescription records with valid dates and integer volumes."""
    return CleanTables(spark, data_dir).rx


def clean_calls_keep_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned call log, retaining valid calls that have no ID."""
    return cleaning.clean_calls_keeping_unkeyed(
        Deliveries(spark, data_dir).read("calls_export")
    )


def approx_quota_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing quotas with a single-pass approximate median."""
    return cleaning.fill_quotas_approximately(
        Deliveries(spark, data_dir).read("reps_export")
    )


def extract_csv_exports(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Parse CSV export lines into raw tables and quarantine malformed lines."""
    lines = Deliveries(spark, data_dir).read("export_lines")
    return raw_lines.extract_exports(
        lines, target_dir or new_scratch_path(spark, "extract")
    )


def csv_load_with_quarantine(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the four tables from raw CSV text and report the outcome of each line."""
    target_dir = target_dir or new_scratch_path(spark, "tables")
    return csv_load.load_lines(Deliveries(spark, data_dir), target_dir)


def export_calls_csv(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write the cleaned call log to CSV and return the data read back from those files."""
    path = f"{target_dir or new_scratch_path(spark, 'export')}/calls.csv"
    csv_files.write_csv(CleanTables(spark, data_dir).calls, path)
    return csv_files.read_csv(spark, path, CALLS.fields)


def standardise_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert manual call sheet dates to ISO format and flag ambiguous dates."""
    return call_sheets.standardise_call_dates(
        Deliveries(spark, data_dir).read("calls_manual")
    )


def combine_call_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the manual call sheets to the call log and flag duplicate calls."""
    raw = Deliveries(spark, data_dir)
    return call_sheets.combine_sources(
        export=raw.read("calls_export"), manual=raw.read("calls_manual")
    )


def call_sheets_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Load the call log and manual call sheets into one table, parsing all known date formats."""
    raw = Deliveries(spark, data_dir)
    target_dir = target_dir or new_scratch_path(spark, "tables")
    return call_sheets.load_calls(
        raw.read("calls_export"), raw.read("calls_manual"), target_dir
    )


def calls_incremental_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Append new calls from the feed to the call table, running its initial load if needed."""
    target_dir = target_dir or new_scratch_path(spark, "tables")
    load.ensure_loaded(spark, data_dir, target_dir, CALLS)
    return increments.add_new_calls(
        Deliveries(spark, data_dir).read("calls_feed"), target_dir
    )


def rx_corrections_upsert(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert corrections into the prescription table, running its initial load if needed."""
    target_dir = target_dir or new_scratch_path(spark, "tables")
    load.ensure_loaded(spark, data_dir, target_dir, RX)
    corrections = Deliveries(spark, data_dir).read("rx_corrections")
    return increments.apply_rx_corrections(corrections, target_dir)


def hcp_master_merge(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the HCP master table, running its initial load if needed."""
    raw = Deliveries(spark, data_dir)
    master = master_data.HcpMaster(
        spark, target_dir or new_scratch_path(spark, "tables")
    )
    if not master.is_loaded():
        master.load(raw.read("hcps_export"))
    master.merge(raw.read("hcp_changes"))
    return master.read()


def hcp_territory_history(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Write and return the effective-dated history of each prescriber's rep assignments."""
    history = master_data.territory_history(
        CleanTables(spark, data_dir).hcps,
        Deliveries(spark, data_dir).read("hcp_changes"),
    )
    return write_table(
        history, target_dir or new_scratch_path(spark, "tables"), "territory_history"
    )
