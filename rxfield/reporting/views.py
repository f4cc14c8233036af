"""SQL views over the clean tables, for ad hoc queries."""

from rxfield.etl.load import CleanTables
from rxfield.schemas import EXPORTS

# SQLite-style date formatting for %Y, %m and %d. Spark inlines this SQL UDF like a built-in.
_STRFTIME = """
    CREATE OR REPLACE TEMPORARY FUNCTION strftime(layout STRING, day DATE) RETURNS STRING
    RETURN replace(replace(replace(layout,
        '%Y', date_format(day, 'yyyy')),
        '%m', date_format(day, 'MM')),
        '%d', date_format(day, 'dd'))
"""


def create_views(tables: CleanTables) -> None:
    """Register reps, hcps, calls and rx as temporary views for ``spark.sql``.

    Also registers ``strftime``, so month arithmetic in reports written for SQLite still works.
    """
    for export in EXPORTS:
        tables.read(export).createOrReplaceTempView(export.name)
    tables.spark.sql(_STRFTIME)
