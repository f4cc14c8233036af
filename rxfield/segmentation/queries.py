"""Segmentation reports that run on a directory of raw exports or loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from rxfield.etl.load import CleanTables
from rxfield.plans.calendar import PLAN_YEAR, months_in_year
from rxfield.segmentation import deciles, targeting


def hcp_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a potential decile and an actual-volume decile to every prescriber."""
    tables = CleanTables(spark, data_dir)
    return deciles.segment_hcps(tables.hcps, tables.rx)


def regional_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every prescriber's deciles within their region."""
    tables = CleanTables(spark, data_dir)
    return deciles.segment_within_regions(tables.hcps, tables.rx)


def approx_actual_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the volume deciles for a low-cost refresh; equal volumes share a decile."""
    tables = CleanTables(spark, data_dir)
    return deciles.approximate_volume_deciles(tables.hcps, tables.rx)


def growth_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each rep's high-potential, low-volume prescribers."""
    tables = CleanTables(spark, data_dir)
    return targeting.rank_growth_targets(tables.hcps, tables.rx)


def segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate potential and volume deciles to size the segments."""
    tables = CleanTables(spark, data_dir)
    return targeting.build_segment_matrix(tables.hcps, tables.rx)


def segmentation_chart_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the potential vs. volume scatter plot so it scales to any number of prescribers."""
    tables = CleanTables(spark, data_dir)
    return targeting.build_scatter_grid(tables.hcps, tables.rx)


def decile_migration(
    spark: SparkSession, data_dir: str, year: int = PLAN_YEAR
) -> DataFrame:
    """Count volume decile transitions from the first to the second half of the plan year."""
    tables = CleanTables(spark, data_dir, months_in_year(year))
    return targeting.compute_decile_migration(tables.hcps, tables.rx, year)


def trx_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all prescribers by volume and compute the cumulative share of total volume."""
    tables = CleanTables(spark, data_dir)
    return targeting.compute_trx_concentration(tables.hcps, tables.rx)
