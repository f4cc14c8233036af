"""Territory reports that run on a directory of raw exports or loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from rxfield.etl.load import CleanTables
from rxfield.territories import allocation, balance, rebalancing


def territory_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each rep's panel size and market potential with the regional average."""
    tables = CleanTables(spark, data_dir)
    return balance.compute_territory_balance(tables.reps, tables.hcps)


def shared_territory_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of reps with overlapping territories, where single-owner credit is unreliable."""
    return balance.find_shared_territory_groups(CleanTables(spark, data_dir).calls)


def unowned_hcp_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each unowned prescriber to a rep in the same region, filling smallest panels first."""
    tables = CleanTables(spark, data_dir)
    return allocation.allocate_unowned(tables.reps, tables.hcps)


def territory_rebalancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose prescriber moves within each region to balance potential and call workload."""
    tables = CleanTables(spark, data_dir)
    return rebalancing.rebalance(tables.reps, tables.hcps, tables.calls)
