"""Read raw CRM deliveries from a directory using their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rxfield.concurrency import run_concurrently
from rxfield.schemas import DELIVERIES, EXPORTS, LINE_NO, Export
from rxfield.sources import csv_files, files


class DeliveryError(ValueError):
    """Raised when a delivery or one of its required columns is missing."""


@dataclass(frozen=True)
class Deliveries:
    """Reader for deliveries stored as a ``<name>.parquet`` or ``<name>.csv`` file or directory.

    If ``quarantine`` is set, malformed CSV lines are written to ``<quarantine>/<name>_lines``.
    """

    spark: SparkSession
    folder: str
    quarantine: str | None = None

    def read(self, name: str) -> DataFrame:
        """Read the raw rows of a delivery."""
        return self._read(name, self._find(name))

    def read_exports(self, exports: Sequence[Export] = EXPORTS) -> dict[str, DataFrame]:
        """Read raw exports (all four by default) keyed by table name, validating them all first."""
        paths = {export: self._find(export.source) for export in exports}
        tasks = [
            partial(self._read, export.source, path) for export, path in paths.items()
        ]
        return {
            export.name: df
            for export, df in zip(paths, run_concurrently(self.spark, tasks))
        }

    def read_lines(self, export: Export) -> tuple[DataFrame, list[str]]:
        """Read an export's unparsed lines and header from CSV, falling back to ``export_lines``."""
        path = self._path(export.source, "csv")
        if not files.exists(self.spark, path):
            try:
                return self.read("export_lines"), export.fields.names
            except DeliveryError as error:
                raise DeliveryError(
                    f"{error}, and there is no {export.source}.csv"
                ) from error
        header = csv_files.read_header(self.spark, path)
        _require_columns(path, export.fields.names, header)
        records = csv_files.read_records(self.spark, path, header)
        return (
            records.select(LINE_NO, lit(export.name).alias("file_name"), "line_text"),
            header,
        )

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a delivery's existing and newly arriving Parquet files as a stream."""
        path = self._path(name, "parquet")
        if not files.exists(self.spark, path):
            raise DeliveryError(f"{self.folder} holds no {name}.parquet")
        if any(
            file.endswith(".parquet") for file in files.list_folder(self.spark, path)
        ):
            _require_columns(
                path, DELIVERIES[name].names, self.spark.read.parquet(path).columns
            )
        # By default Spark skips files more than a week older than the newest one it has seen.
        reader = self.spark.readStream.schema(DELIVERIES[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A glob pattern lets the source path be either a single file or a directory.
        return reader.parquet(self._path(f"{{{name}}}", "parquet"))

    def _find(self, name: str) -> str:
        """Resolve a delivery's path and validate that it has all required columns."""
        parquet_path = self._path(name, "parquet")
        csv_path = self._path(name, "csv")
        required = DELIVERIES[name].names
        if files.exists(self.spark, parquet_path):
            _require_columns(
                parquet_path, required, self.spark.read.parquet(parquet_path).columns
            )
            return parquet_path
        if files.exists(self.spark, csv_path):
            _require_columns(
                csv_path,
                required,
                [LINE_NO, *csv_files.read_header(self.spark, csv_path)],
            )
            return csv_path
        raise DeliveryError(
            f"{self.folder} holds neither {name}.parquet nor {name}.csv"
        )

    def _read(self, name: str, path: str) -> DataFrame:
        if path.endswith(".csv"):
            quarantine_path = self.quarantine and f"{self.quarantine}/{name}_lines"
            return csv_files.read_numbered_csv(
                self.spark, path, DELIVERIES[name], quarantine_path
            )
        return self.spark.read.schema(DELIVERIES[name]).parquet(path)

    def _path(self, name: str, extension: str) -> str:
        return f"{self.folder}/{name}.{extension}"


def _require_columns(path: str, required: Sequence[str], actual: Sequence[str]) -> None:
    missing = [column for column in required if column not in actual]
    if missing:
        raise DeliveryError(f"{path} lacks the column(s) {', '.join(missing)}")
