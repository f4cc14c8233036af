"""Parse exports delivered as raw CSV lines and quarantine malformed records."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, isnotnull, isnull, lit, size, when

from rxfield.concurrency import run_concurrently
from rxfield.functions.csv_text import split_fields, try_cast_value, unquote
from rxfield.operators.joins import union_all
from rxfield.schemas import EXPORTS, LINE_NO, STRING, Export
from rxfield.sources.scratch import materialise
from rxfield.sources.tables import write_table

QUARANTINE_PATH = "quarantine/export_lines"


def parse_lines(
    lines: DataFrame, export: Export, header: Sequence[str] = (), tolerant: bool = False
) -> DataFrame:
    """Parse one export's data lines into typed columns, setting ``reason`` on malformed lines.

    ``header`` lists the field names in order and defaults to the export's schema. If ``tolerant``
    is set, short lines are padded with nulls and quotes inside unquoted fields are read literally.
    """
    header = list(header) or export.fields.names
    is_data_line = ~col("line_text").isin("", ",".join(header))
    positions = {name: header.index(name) for name in export.fields.names}
    raw_fields = (
        lines.filter((col("file_name") == export.name) & is_data_line)
        .withColumn("_fields", split_fields(col("line_text"), stray_quotes=tolerant))
        .withColumns(
            {f"_{name}": unquote(get("_fields", i)) for name, i in positions.items()}
        )
    )
    typed_fields = raw_fields.withColumns(
        {f.name: try_cast_value(col(f"_{f.name}"), f.dataType) for f in export.fields}
    )
    reason = when(isnull("_fields"), "broken_quoting").when(
        ~size("_fields").between(1 if tolerant else len(header), len(header)),
        "wrong_field_count",
    )
    for field in export.fields:
        if field.dataType != STRING:
            cast_failed = isnotnull(f"_{field.name}") & isnull(field.name)
            reason = reason.when(cast_failed, f"bad_{field.name}")
    return typed_fields.select(
        *lines.columns, *export.fields.names, reason.alias("reason")
    )


def extract_exports(lines: DataFrame, target_dir: str) -> DataFrame:
    """Write valid lines to one raw table per export and quarantine the rest with a reason.

    ``target_dir`` can then be used as the source directory for a full load. Returns one row per
    data line, read back from the written tables.
    """
    parsed = materialise(
        union_all(parse_lines(lines, export) for export in EXPORTS).withColumn(
            "line_text", when(isnotnull("reason"), col("line_text"))
        )
    )

    def write_rejected() -> DataFrame:
        rejected = parsed.filter("reason IS NOT NULL").select(*lines.columns, "reason")
        written = write_table(rejected, target_dir, QUARANTINE_PATH)
        return written.select(LINE_NO, "file_name", lit(False).alias("accepted"))

    def write_accepted(export: Export) -> DataFrame:
        accepted = parsed.filter(isnull("reason") & (col("file_name") == export.name))
        accepted = accepted.select(*export.raw_schema.names)
        written = write_table(accepted, target_dir, f"{export.source}.parquet")
        return written.withColumns(
            {"file_name": lit(export.name), "accepted": lit(True)}
        )

    write_tasks = [
        write_rejected,
        *(partial(write_accepted, export) for export in EXPORTS),
    ]
    return union_all(run_concurrently(lines.sparkSession, write_tasks))
