"""Union and join helpers, including salted joins for skewed keys."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, collect_set, explode, expr, last

_SALT = "_salt"
_SALTS_PER_PARTITION = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins.

    Unless one side is broadcast, both are shuffled specifically for this join. That is the only
    plan shape in which adaptive query execution (AQE) splits a skewed partition of ``left``.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], *, spread_by: str
) -> DataFrame:
    """Null-safe left join to a lookup table that may be too large to broadcast.

    ``lookup`` must be unique on ``keys``. The salt is derived from ``spread_by``, a column that
    varies within each key. Lookup rows are replicated only for the salts present for their key,
    so rare keys are not inflated.
    """
    salted = _with_salt(df, spread_by)
    salted_lookup = null_safe_join(salted.select(*keys, _SALT).distinct(), lookup, keys)
    return null_safe_join(salted, salted_lookup, [*keys, _SALT], "left").drop(_SALT)


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    *,
    spread_by: str,
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window's single task per group.

    The aggregates are joined back with a salted join, as in :func:`salted_left_join`.
    """
    salted = _with_salt(df, spread_by)
    aggregated = salted.groupBy(*keys).agg(
        collect_set(_SALT).alias(_SALT),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    salted_aggregates = aggregated.withColumn(_SALT, explode(_SALT))
    return null_safe_join(salted, salted_aggregates, [*keys, _SALT], "left").drop(_SALT)


def as_of_join(
    df: DataFrame, states: DataFrame, key: str, day: str, state: str
) -> DataFrame:
    """Add the latest ``state`` for each row's key on or before its ``day``, or null if none exists.

    Both inputs must have at most one row per key and day. This bounds each window partition by
    the number of days, regardless of the key's raw row count.
    """
    is_left = col(state).isNull()
    window = (
        Window.partitionBy(key)
        .orderBy(day, is_left)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        union_all([df, states.select(key, day, state)])
        .withColumns(
            {"_is_row": is_left, state: last(state, ignorenulls=True).over(window)}
        )
        .filter("_is_row")
        .drop("_is_row")
    )


def salt_count(df: DataFrame) -> int:
    """Return the number of salt buckets needed to hash a hot key evenly across partitions."""
    return _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    return df.withColumn(_SALT, expr(f"pmod(xxhash64({spread_by}), {salt_count(df)})"))
