"""Management report queries that run on a directory of raw exports or loaded tables."""

from pyspark.sql import DataFrame, SparkSession

from rxfield.etl.load import CleanTables
from rxfield.reporting import refresh, report
from rxfield.sources.deliveries import Deliveries
from rxfield.sources.scratch import new_scratch_path


def analysis_report(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the four core analyses with their chart data, and summarise them.

    Raw exports are cleaned once and reused across the analyses.
    """
    target_dir = target_dir or new_scratch_path(spark, "report")
    return report.summarise(
        report.publish_analyses(CleanTables(spark, data_dir), target_dir)
    )


def analysis_refresh(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply incremental deliveries, republish the analyses and compare metrics before and after."""
    target_dir = target_dir or new_scratch_path(spark, "tables")
    return refresh.refresh_analyses(Deliveries(spark, data_dir), target_dir)
