"""Strict parsing of CSV lines and numeric fields.

``from_csv`` silently repairs stray quotes and accepts ``1e3`` or ``NaN`` as numbers. These
expressions return null instead, so such lines can be quarantined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import DataType

from rxfield.schemas import BIGINT, DOUBLE

# Possessive quantifiers prevent backtracking, regardless of field length.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^",]*+'
_LENIENT_FIELD = rf'"{_QUOTED_TEXT}"|(?!")[^,]*+'
_WHOLE_NUMBER = r"\A-?\d++(?:\.0++)?\z"
_PLAIN_DECIMAL = r"\A-?\d++(?:\.\d++)?\z"


def split_fields(line: Column, stray_quotes: bool = False) -> Column:
    """Split a CSV line into fields, preserving quotes; return null if the quoting is malformed.

    With ``stray_quotes``, a quote inside an unquoted field (e.g. ``5" tube``) is read literally.
    """
    pattern = _LENIENT_FIELD if stray_quotes else _FIELD
    fields = regexp_extract_all(concat(line, lit(",")), lit(rf"\G({pattern}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        array_join(fields, ",") == line, fields
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a line could start a multiline record, leaving its last quoted field open."""
    return line.rlike(rf'\A(?:(?:{_LENIENT_FIELD}),)*+"{_QUOTED_TEXT}\z')


def starts_inside_quotes(line: Column) -> Column:
    """Check whether a line could end a multiline record, closing a previously opened quote."""
    return line.rlike(rf'\A{_QUOTED_TEXT}"(?:,(?:{_LENIENT_FIELD}))*+\r?\z')


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes; return null for an empty field."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def try_cast_value(text: Column, dtype: DataType) -> Column:
    """Cast a string to ``dtype``, or return null if invalid. The ID ``9041.0`` parses as 9041."""
    if dtype == BIGINT:
        return when(text.rlike(_WHOLE_NUMBER), substring_index(text, ".", 1)).try_cast(
            dtype
        )
    if dtype == DOUBLE:
        return when(text.rlike(_PLAIN_DECIMAL), text).cast(dtype)
    return text
