"""Run the full load and read the resulting clean tables."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, lit

from rxfield.concurrency import run_concurrently
from rxfield.etl.cleaning import CLEANERS
from rxfield.etl.master_data import HcpMaster
from rxfield.functions.dates import hand_typed_date
from rxfield.operators.joins import union_all
from rxfield.schemas import CALLS, EXPORTS, HCPS, REPS, RX, STRING, Export, build_schema
from rxfield.sources.deliveries import Deliveries, DeliveryError
from rxfield.sources.scratch import materialise, temporary_steps
from rxfield.sources.tables import (
    PartitionedTable,
    is_write_complete,
    period_of,
    write_table,
)
from rxfield.task_sizes import CLEANING_BYTES, small_tasks

# The column summed for each table's control total.
CONTROL_COLUMNS = {"reps": "quarterly_quota", "hcps": "potential_score", "rx": "trx"}
# Each partitioned table's provenance column and its value after a full load.
_PROVENANCE = {CALLS: ("source_name", "export"), RX: ("origin", "kept")}


def get_partitioned_table(
    spark: SparkSession, folder: str, export: Export
) -> PartitionedTable:
    """Return the month-partitioned calls or prescriptions table in ``folder``."""
    schema = build_schema(export.clean_schema, **{_PROVENANCE[export][0]: STRING})
    return PartitionedTable(spark, f"{folder}/{export.name}", schema)


def clean_export(spark: SparkSession, folder: str, export: Export) -> DataFrame:
    """Read and clean a raw export from ``folder``, ignoring any tables already loaded there."""
    return CLEANERS[export.name](Deliveries(spark, folder).read(export.source))


@dataclass(frozen=True)
class CleanTables:
    """Reader for the four clean tables in a directory.

    Loaded tables are read in their current state, including incremental updates. Otherwise the
    raw exports are cleaned at query time. Set ``months`` to prune the partitions of loaded tables
    when a report needs only some months.
    """

    spark: SparkSession
    folder: str
    months: Sequence[date] | None = None

    @cached_property
    def reps(self) -> DataFrame:
        """One row per sales rep."""
        return self.read(REPS)

    @cached_property
    def hcps(self) -> DataFrame:
        """One row per prescriber."""
        return self.read(HCPS)

    @cached_property
    def calls(self) -> DataFrame:
        """One row per call."""
        return self.read(CALLS)

    @cached_property
    def rx(self) -> DataFrame:
        """One row per prescription record."""
        return self.read(RX)

    def read(self, export: Export) -> DataFrame:
        """Return the clean table for an export."""
        if not self._is_loaded(export):
            return clean_export(self.spark, self.folder, export)
        if not export.date_column:
            return self.spark.read.schema(export.clean_schema).parquet(
                self._path(export)
            )
        periods = self.months and [
            100 * month.year + month.month for month in self.months
        ]
        df = get_partitioned_table(self.spark, self.folder, export).read(periods)
        return df.select(export.fields.names)

    def stored(self) -> dict[str, DataFrame]:
        """Return all four tables by name, materialising cleaned exports to avoid recomputation."""

        def prepare(export: Export) -> tuple[str, DataFrame]:
            df = self.read(export)
            return export.name, df if self._is_loaded(export) else materialise(df)

        return dict(
            run_concurrently(
                self.spark, [partial(prepare, export) for export in EXPORTS]
            )
        )

    def uncorrected_rx(self) -> DataFrame:
        """Return the prescriptions as originally exported, without any applied corrections."""
        if (
            get_partitioned_table(self.spark, self.folder, RX)
            .read()
            .filter("origin <> 'kept'")
            .isEmpty()
        ):
            return self.rx
        try:
            return clean_export(self.spark, self.folder, RX)
        except DeliveryError as error:
            raise DeliveryError(
                f"{error}, and its table rx is already corrected"
            ) from error

    def _is_loaded(self, export: Export) -> bool:
        return is_write_complete(self.spark, self._path(export))

    def _path(self, export: Export) -> str:
        return f"{self.folder}/{export.name}"


def full_load(
    spark: SparkSession,
    export_dir: str,
    target_dir: str,
    cluster: bool = False,
    lenient_dates: bool = False,
) -> CleanTables:
    """Clean the four exports and overwrite the reps, hcps, calls and rx tables in ``target_dir``.

    All exports are validated before any write, so a missing file or column leaves existing tables
    unchanged. Malformed CSV lines go to ``quarantine/``. If the load is interrupted, rerun it.

    With ``cluster``, rows are clustered by prescriber within each monthly partition, which lets
    downstream queries pre-aggregate them before shuffling. With ``lenient_dates``, manually entered
    date formats such as 1/5/2025 are also parsed.
    """

    def load(export: Export, raw: DataFrame) -> None:
        if lenient_dates and export.date_column:
            parsed_date = hand_typed_date(export.date_column)
            raw = raw.withColumn(export.date_column, parsed_date.cast("string"))
        replace_table(CLEANERS[export.name](raw), target_dir, export, cluster)

    with temporary_steps():
        exports = Deliveries(
            spark, export_dir, f"{target_dir}/quarantine"
        ).read_exports()
        run_concurrently(
            spark, [partial(load, export, exports[export.name]) for export in EXPORTS]
        )
        HcpMaster(spark, target_dir).reload(exports["hcps"])
    return CleanTables(spark, target_dir)


def ensure_loaded(
    spark: SparkSession, export_dir: str, target_dir: str, export: Export
) -> None:
    """Clean and load an export unless its table is already loaded in ``target_dir``."""
    if not is_write_complete(spark, f"{target_dir}/{export.name}"):
        cleaned = CleanTables(spark, export_dir).read(export)
        with small_tasks(cleaned, split_bytes=CLEANING_BYTES):
            replace_table(cleaned, target_dir, export)


def replace_table(
    cleaned: DataFrame, folder: str, export: Export, cluster: bool = False
) -> None:
    """Overwrite an export's table, partitioning by month if it has a date column."""
    if export.date_column:
        df = cleaned.select("*", period_of(export.date_column))
        column, value = _PROVENANCE[export]
        table = get_partitioned_table(cleaned.sparkSession, folder, export)
        table.replace(df.withColumn(column, lit(value)), ["hcp_id"] if cluster else [])
    else:
        write_table(cleaned, folder, export.name)


def load_summary(tables: CleanTables) -> DataFrame:
    """Return each table's row count, null id count, date range and control total."""
    return union_all(_summarise(tables.read(export), export) for export in EXPORTS)


def _summarise(rows: DataFrame, export: Export) -> DataFrame:
    date_col = export.date_column or lit(None).cast("date")
    measure_col = CONTROL_COLUMNS.get(export.name, lit(None).cast("bigint"))
    return rows.agg(
        lit(export.name).alias("table_name"),
        count("*").alias("row_count"),
        count_if(isnull(export.key)).alias("null_id_rows"),
        F.min(date_col).alias("first_date"),
        F.max(date_col).alias("last_date"),
        F.sum(measure_col).alias("measure_sum"),
    )
