"""Data quality reports that run on a directory of deliveries."""

from pyspark.sql import DataFrame, SparkSession

from rxfield.etl.load import CleanTables
from rxfield.quality import anomalies, constraints, profiles, reconciliation
from rxfield.schemas import CALLS, EXPORTS, RX
from rxfield.sources.deliveries import Deliveries
from rxfield.sources.scratch import new_scratch_path


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of the four exports."""
    return profiles.profile_nulls(Deliveries(spark, data_dir).read_exports())


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates from syncing, duplicate IDs and IDs with conflicting rows."""
    return profiles.profile_duplicates(Deliveries(spark, data_dir).read_exports())


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count call and prescription dates by format, including invalid and missing dates."""
    return profiles.profile_date_formats(
        Deliveries(spark, data_dir).read_exports([CALLS, RX])
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List region, specialty, channel and product variants with their most common spelling."""
    return profiles.spelling_variants(Deliveries(spark, data_dir).read_exports())


def approx_dominant_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pooled accounts and shared logins that make up a large share of the raw rows."""
    return profiles.find_dominant_ids(
        Deliveries(spark, data_dir).read_exports([CALLS, RX])
    )


def etl_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a load's input and output row counts, and count the values it imputes."""
    return reconciliation.reconcile_load(Deliveries(spark, data_dir).read_exports())


def rejected_rows(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Quarantine and list the raw rows that the load rejects, with the rejection reason."""
    return reconciliation.quarantine_rejected_rows(
        Deliveries(spark, data_dir).read_exports(),
        target_dir or new_scratch_path(spark, "rejected"),
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of the raw calls."""
    return reconciliation.sample_for_audit(
        Deliveries(spark, data_dir).read(CALLS.source), CALLS
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs that violate the declared primary keys of the raw exports."""
    return constraints.find_primary_key_violations(
        Deliveries(spark, data_dir).read_exports()
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reps and prescribers referenced by clean rows but missing from the master data."""
    tables = CleanTables(spark, data_dir)
    return constraints.find_foreign_key_violations(
        {e.name: tables.read(e) for e in EXPORTS}
    )


def value_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values in the raw exports that fall outside their declared range."""
    return constraints.find_value_rule_violations(
        Deliveries(spark, data_dir).read_exports()
    )


def rx_grain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prescriber, product and month combinations that are counted more than once in totals."""
    return anomalies.find_grain_conflicts(CleanTables(spark, data_dir).rx)


def rx_spike_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prescription rows far above the prescriber's typical volume for the product."""
    return anomalies.find_volume_spikes(CleanTables(spark, data_dir).rx)
