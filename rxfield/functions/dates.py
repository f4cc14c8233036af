"""Date parsing and calendar arithmetic."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    last_day,
    lit,
    month,
    regexp_extract,
    trunc,
    try_to_date,
    when,
    year,
)

# The two date formats used in CRM exports.
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_US_DATE = r"\A\d\d/\d\d/(?!0000)\d{4}\z"

# Formats for manually entered dates, in priority order. Each entry pairs a regex whose first
# capture group is the date with the format used to parse that group.
_TIME_OF_DAY = r"(?:[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_MONTH_FIRST = (r"(\d\d?/\d\d?/\d{4})", "M/d/yyyy")
_DAY_FIRST = (r"(\d\d?/\d\d?/\d{4})", "d/M/yyyy")
_DATE_FORMATS = (
    (r"(\d{4}-\d\d?-\d\d?)" + _TIME_OF_DAY, "yyyy-M-d"),
    (r"(\d{4}/\d\d?/\d\d?)", "yyyy/M/d"),
    (r"(\d{8})", "yyyyMMdd"),
    _MONTH_FIRST,
    _DAY_FIRST,
    (r"(\d\d? [A-Za-z]{3} \d{4})", "d MMM yyyy"),
    (r"([A-Za-z]{3} \d\d?, \d{4})", "MMM d, yyyy"),
)


def export_date(column: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` or ``MM/dd/yyyy`` format; return null if invalid.

    This runs on every fact row, so dates are validated with a cast, which is much cheaper than
    Spark's format parser. The regexes reject the looser formats that a cast would accept.
    """
    iso_date = (
        f"concat_ws('-', right({column}, 4), left({column}, 2), substr({column}, 4, 2))"
    )
    return expr(f"""
        try_cast(CASE WHEN {column} RLIKE r'{_ISO_DATE}' THEN {column}
                      WHEN {column} RLIKE r'{_US_DATE}' THEN {iso_date} END AS DATE)
    """)


def date_error_reason(column: str) -> Column:
    """Return 'missing_date' or 'bad_date' if :func:`export_date` fails, otherwise null."""
    return when(isnull(column), "missing_date").when(
        export_date(column).isNull(), "bad_date"
    )


def hand_typed_date(column: str) -> Column:
    """Parse a manually entered date with the first valid format, preferring month-first order.

    The two export formats are tried first because they are the most common and cheapest to parse.
    """
    candidates = (
        _parse_with_format(column, *format_spec) for format_spec in _DATE_FORMATS
    )
    return coalesce(export_date(column), *candidates)


def is_ambiguous_date(column: str) -> Column:
    """Check whether month-first and day-first parsing produce two different valid dates."""
    differs = _parse_with_format(column, *_MONTH_FIRST) != _parse_with_format(
        column, *_DAY_FIRST
    )
    return coalesce(differs, lit(False))


def _parse_with_format(column: str, pattern: str, date_format: str) -> Column:
    anchored_pattern = rf"\A *{pattern} *\z"
    parsed_date = try_to_date(regexp_extract(column, anchored_pattern, 1), date_format)
    return when(
        col(column).rlike(anchored_pattern) & (year(parsed_date) > 0), parsed_date
    )


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return trunc(date_col, "month")


def quarter_start(date_col: Column | str) -> Column:
    """Return the first day of the calendar quarter."""
    return trunc(date_col, "quarter")


def month_number(date_col: Column | str) -> Column:
    """Return a month index in which consecutive calendar months differ by 1."""
    return year(date_col) * 12 + month(date_col)


def is_within_months(date_col: str, months: Sequence[date]) -> Column:
    """Check whether a date is in a range of calendar months; allows Parquet predicate pushdown."""
    return col(date_col).between(min(months), last_day(lit(max(months))))
