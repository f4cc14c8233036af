"""Join lookup tables to the corpus, using broadcast or salted joins to handle key skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length, to_json
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from rxfield.operators.joins import null_safe_join, salted_left_join
from rxfield.sources.scratch import materialise

BROADCAST_LIMIT_SETTING = "spark.rxfield.llm.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 2**24


class LookupTable:
    """A table with unique keys, materialised to shared storage and joined according to its size.

    Tables up to ``spark.rxfield.llm.broadcastBytes`` (default 16 MB, uncompressed) are broadcast to
    avoid shuffling the corpus. Larger tables use a salted join. Both strategies are null-safe and
    return the same rows.
    """

    def __init__(self, table: DataFrame, *keys: str) -> None:
        self.table, self.keys = materialise(table), keys
        row_bytes = sum(map(_estimate_field_bytes, table.schema.fields))
        table_bytes = self.table.agg(F.sum(row_bytes)).first()[0] or 0
        broadcast_limit = table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
        )
        self.is_empty = table_bytes == 0
        self._is_small = table_bytes <= int(broadcast_limit)

    def onto(self, df: DataFrame, *, spread_by: str) -> DataFrame:
        """Left-join the table to ``df``. ``spread_by`` sets the salt and should vary within a key."""
        if self._is_small:
            return null_safe_join(df, broadcast(self.table), self.keys, "left")
        return salted_left_join(df, self.table, self.keys, spread_by=spread_by)

    def prefilter(self, df: DataFrame) -> DataFrame:
        """Drop unmatched rows before a join, if the table is small enough for a broadcast semi-join."""
        if self._is_small:
            return null_safe_join(df, broadcast(self.table), self.keys, "left_semi")
        return df


def _estimate_field_bytes(field: StructField) -> Column:
    value = col(field.name)
    if isinstance(field.dataType, (ArrayType, StructType)):
        value = to_json(value)
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return lit(8)
    return 8 + coalesce(octet_length(value), lit(0)).cast("long")
