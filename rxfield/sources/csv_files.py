"""Read and write CSV files with headers and RFC 4180 quoting."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    exists,
    expr,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    rtrim,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructField, StructType

from rxfield.functions import csv_text
from rxfield.operators.ordering import with_position
from rxfield.schemas import BIGINT, LINE_NO, STRING
from rxfield.sources.scratch import materialise

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # The reader defaults this option to NUL, which strips NUL characters from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MalformedCsvError(ValueError):
    """Raised when a CSV file has a malformed line that cannot be quarantined."""


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a directory of CSV files, with dates as ``yyyy-MM-dd`` and nulls as empty fields."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path, lineSep="\n")


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv`. Empty strings are read as null."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, lineSep="\n", multiLine=True, mode="FAILFAST")


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of the first file in a directory."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_records(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """Read each record's ``file``, ``line_no`` and raw ``line_text``, keeping embedded newlines."""
    records_df = _merge_multiline_records(_read_numbered_lines(spark, path, header))
    return records_df.filter(~col("line_text").isin("", ",".join(header)))


def read_numbered_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read a CSV file or directory as ``schema``, with ``line_no`` numbering lines in file order.

    Columns are matched by header name, and files are ordered by name. Files are split across
    tasks even if fields contain newlines. Empty lines and repeated headers are skipped.

    A record with invalid quoting, the wrong number of fields or a value that cannot be cast is
    written to ``quarantine_path`` with the reason. If no path is given, such a record raises
    :class:`MalformedCsvError`.
    """
    header = read_header(spark, path)
    records_df = read_records(spark, path, header).withColumn(
        "_fields", _fields(col("line_text"))
    )
    fields = [field for field in schema if field.name != LINE_NO]
    raw_values = {
        f.name: csv_text.unquote(get("_fields", header.index(f.name))) for f in fields
    }
    typed_values = {
        field.name: _cast_field(raw_values[field.name], field) for field in fields
    }
    reason = when(isnull("_fields"), "the quoting is broken")
    reason = reason.when(
        size("_fields") != len(header), f"there must be {len(header)} fields"
    )
    for field in fields:
        if field.dataType != STRING:
            cast_failed = (
                raw_values[field.name].isNotNull() & typed_values[field.name].isNull()
            )
            type_name = field.dataType.simpleString()
            reason = reason.when(cast_failed, f"{field.name} must be a {type_name}")

    parse_error = when(isnotnull("reason"), struct("file", "line_text", "reason"))
    parsed_df = records_df.withColumns({**typed_values, "reason": reason})
    parsed_df = materialise(
        parsed_df.select(*schema.names, parse_error.alias("problem"))
    )
    malformed_df = parsed_df.filter("problem IS NOT NULL").select(LINE_NO, "problem.*")
    if quarantine_path:
        malformed_df.write.parquet(quarantine_path, mode="overwrite")
    elif bad_record := malformed_df.first():
        raise MalformedCsvError(
            f"{bad_record.file}: {bad_record.reason}, found {bad_record.line_text[:200]!r}"
        )
    return parsed_df.filter("problem IS NULL").drop("problem")


def _read_numbered_lines(
    spark: SparkSession, path: str, header: list[str]
) -> DataFrame:
    """Read the ``file``, ``line_no`` and ``line_text`` of every line after each file's header."""
    lines_df = materialise(
        spark.read.text(path, lineSep="\n").select(
            col("value").alias("line_text"),
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
        )
    )
    blocks_df = lines_df.groupBy("file", "block").agg(
        expr("count(*) - int(block = 0) AS rows"),
        expr("min(place) + int(block = 0) AS first"),
    )
    offsets_df = with_position(blocks_df, ["file", "block"], weight="rows").selectExpr(
        "file", "block", "first", "running_weight - rows - first + 1 AS shift"
    )
    # Materialise the offsets (one row per block) so Spark knows they are small enough to
    # broadcast, which avoids shuffling the lines.
    joined_df = lines_df.join(materialise(offsets_df), ["file", "block"])
    column_names = transform(
        _fields(_strip_carriage_return("line_text")), csv_text.unquote
    )
    header_differs = exists(
        zip_with(column_names, lit(header), lambda a, b: a != b), lambda flag: flag
    )
    if bad_header := joined_df.filter(
        when(expr("place < first"), header_differs)
    ).first():
        raise MalformedCsvError(
            f"{bad_header.file}: the header differs from {','.join(header)}"
        )
    return joined_df.filter("place >= first").selectExpr(
        "file", "place + shift line_no", "line_text"
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of each record that has a newline inside a quoted field.

    Only the first and last lines of such a record have an odd number of quotes, so only those few
    line numbers are sorted. A line that pairs with neither neighbour is left unmerged.
    """
    text = col("line_text")
    file_window = Window.partitionBy("file").orderBy(LINE_NO)
    unbalanced_df = lines_df.filter(
        text.contains('"') & (regexp_count(text, lit('"')) % 2 == 1)
    ).select(
        "file",
        LINE_NO,
        csv_text.ends_inside_quotes(text).alias("opens"),
        csv_text.starts_inside_quotes(text).alias("closes"),
    )
    # A line that could both close one record and open another is treated only as a closing line.
    last_unpaired = F.max(when(~col("pairs"), col("number")).otherwise(0)).over(
        file_window
    )
    line_map_df = materialise(
        unbalanced_df.withColumns(
            {
                "number": row_number().over(file_window),
                "last": lead(LINE_NO).over(file_window),
                "pairs": col("opens") & lead("closes", default=False).over(file_window),
            }
        )
        .withColumn("is_first", (col("number") - last_unpaired) % 2 == 1)
        .filter("is_first")
        .selectExpr("line_no AS record", "explode(sequence(line_no, last)) AS line_no")
    )
    sorted_lines = sort_array(collect_list(struct(LINE_NO, "line_text")))["line_text"]
    merged_df = (
        lines_df.join(line_map_df, LINE_NO)
        .groupBy("file", "record")
        .agg(array_join(sorted_lines, "\n"))
    )
    records_df = lines_df.join(line_map_df, LINE_NO, "left_anti").unionByName(
        merged_df.toDF(*lines_df.columns)
    )
    return records_df.withColumn("line_text", _strip_carriage_return("line_text"))


def _strip_carriage_return(column: str) -> Column:
    return rtrim(column, lit("\r"))


def _fields(line: Column) -> Column:
    return csv_text.split_fields(line, stray_quotes=True)


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if field.dataType == BIGINT:
        return csv_text.try_cast_value(raw_value, BIGINT)
    return raw_value.try_cast(field.dataType)
