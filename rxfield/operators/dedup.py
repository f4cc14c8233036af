"""Deduplication by key and explicit sort order, as ``dropDuplicates`` keeps an arbitrary row.

Hot keys and null keys do not cause skew. Spark plans a ``row_number() = 1`` filter as a partial
``WindowGroupLimit`` before the shuffle, so each task emits at most one row per key. This shuffles
about a third fewer bytes than a ``min_by`` aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rxfield.operators.joins import salt_count, with_group_aggregates

# Fraction of rows sampled to detect hot keys. Affects performance only, never results.
_SAMPLE_FRACTION = 0.02
# Minimum support accepted by Spark's frequent-items sketch.
_MIN_SUPPORT = 1e-4


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the first row per key by ``order``. Null keys are equal; ties must be duplicates."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    ranked = df.withColumn("_copy", expr(f"row_number() OVER ({window})"))
    return ranked.filter("_copy = 1").drop("_copy")


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order``. Null keys are equal; ties must be duplicates."""
    return keep_first(df, keys, [f"{column} DESC" for column in order])


def with_min_per_key(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add the minimum ``order`` per integer ``key`` to every row as column ``name``.

    A window without a group limit sends all rows for a key to one task, so only regular keys use
    one. Hot keys and null keys fall back to a slower salted join.
    """
    is_hot = expr(f"coalesce({key} IN ({', '.join(find_hot_keys(df, key))}), true)")
    min_value = F.min(order)
    regular_df = df.filter(~is_hot).withColumn(
        name, min_value.over(Window.partitionBy(key))
    )
    hot_df = with_group_aggregates(
        df.filter(is_hot), [key], {name: min_value}, spread_by=order
    )
    return regular_df.unionByName(hot_df)


def find_hot_keys(df: DataFrame, key: str) -> list[str]:
    """Return a bounded list of hot keys as SQL literals. May include false positives."""
    support = max(1 / salt_count(df), _MIN_SUPPORT)
    frequent_keys = (
        df.sample(_SAMPLE_FRACTION, seed=0).stat.freqItems([key], support).first()[0]
    )
    # A SQL IN list cannot be empty, so always include key 0. Treating it as hot is harmless.
    return [f"{value}L" for value in sorted({0, *frequent_keys} - {None})]
