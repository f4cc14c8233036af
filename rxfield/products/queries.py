"""Product reports that read a directory of raw exports or loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from rxfield.etl.load import CleanTables
from rxfield.products import volumes


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly volume, prescriber count, portfolio share and growth."""
    return volumes.compute_monthly_trend(CleanTables(spark, data_dir).rx)


def rx_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescription totals by region, specialty and product, with all subtotals."""
    tables = CleanTables(spark, data_dir)
    return volumes.build_volume_cube(tables.hcps, tables.rx)


def prescriber_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prescriber retention per product, with cohorts defined by first prescription month."""
    return volumes.compute_cohort_retention(CleanTables(spark, data_dir).rx)


def approx_trx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prescriber volume percentiles per product and month as targeting benchmarks."""
    return volumes.approximate_percentiles(CleanTables(spark, data_dir).rx)
