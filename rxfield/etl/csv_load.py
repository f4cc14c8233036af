"""Load raw CSV text, quarantining malformed lines and recording an outcome for every line."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, lit, when

from rxfield.concurrency import run_concurrently
from rxfield.etl.cleaning import VALUE_RULES
from rxfield.etl.load import CONTROL_COLUMNS, replace_table
from rxfield.etl.master_data import HcpMaster
from rxfield.etl.raw_lines import QUARANTINE_PATH, parse_lines
from rxfield.operators.dedup import keep_first
from rxfield.operators.joins import union_all
from rxfield.schemas import EXPORTS, HCPS, LINE_NO, Export
from rxfield.sources.deliveries import Deliveries
from rxfield.sources.scratch import materialise, temporary_steps
from rxfield.sources.tables import write_table

OUTCOMES_TABLE = "line_outcomes"


def load_lines(deliveries: Deliveries, target_dir: str) -> DataFrame:
    """Overwrite the four clean tables and the quarantine and outcomes tables; return the outcomes.

    A line's ``outcome`` is the first match among 'malformed', 'repeated_id', 'bad_date' and
    'loaded'. Short lines are padded with nulls. Malformed lines are excluded from deduplication
    and medians. All four exports are parsed before any table is written.

    CSV lines are numbered per export, and a multiline record uses its first line number.
    """
    spark = deliveries.spark
    with temporary_steps():
        parsed = run_concurrently(
            spark, [partial(_parse_export, deliveries, export) for export in EXPORTS]
        )
        malformed = union_all(parsed).filter("reason IS NOT NULL")
        malformed = malformed.select(LINE_NO, "file_name", "line_text", "reason")
        write_table(malformed, target_dir, QUARANTINE_PATH)
        loads = [
            partial(_load_export, *pair, target_dir)
            for pair in zip(parsed, EXPORTS, strict=True)
        ]
        return write_table(
            union_all(run_concurrently(spark, loads)), target_dir, OUTCOMES_TABLE
        )


def _parse_export(deliveries: Deliveries, export: Export) -> DataFrame:
    lines, header = deliveries.read_lines(export)
    parsed = parse_lines(lines, export, header, tolerant=True)
    return materialise(
        parsed.withColumn("line_text", expr("nvl2(reason, line_text, NULL)"))
    )


def _load_export(parsed: DataFrame, export: Export, target_dir: str) -> DataFrame:
    """Write one table and derive each line's outcome from the same materialised rows."""
    valid = parsed.filter("reason IS NULL").select(*export.raw_schema.names)
    deduped = materialise(
        VALUE_RULES[export.name](keep_first(valid, [export.key], [LINE_NO]))
    )
    is_loaded = isnotnull(export.date_column) if export.date_column else lit(True)
    replace_table(deduped.filter(is_loaded).drop(LINE_NO), target_dir, export)
    if export == HCPS:
        HcpMaster(parsed.sparkSession, target_dir).reload(valid)

    measure = expr(CONTROL_COLUMNS.get(export.name, "bigint(NULL)"))
    deduped_outcomes = deduped.select(
        LINE_NO,
        when(is_loaded, "loaded").otherwise("bad_date").alias("outcome"),
        expr(export.date_column or "date(NULL)").alias("record_date"),
        when(is_loaded, measure).alias("measure_value"),
    )
    # Line numbers are unique, so duplicate ids cannot skew this join.
    return parsed.join(deduped_outcomes, LINE_NO, "left").selectExpr(
        LINE_NO,
        "file_name",
        "coalesce(outcome, nvl2(reason, 'malformed', 'repeated_id')) AS outcome",
        f"if(reason IS NULL, {export.key}, NULL) AS record_id",
        "record_date",
        "measure_value",
    )
