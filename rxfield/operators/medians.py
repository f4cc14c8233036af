"""Exact medians computed without collecting a whole column in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, percentile_approx, when, xxhash64

from rxfield.functions.numbers import nan_to_null
from rxfield.operators.dedup import find_hot_keys

# The quantile sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_median(df: DataFrame, column: str) -> Column:
    """Return the median of non-null, non-NaN values as a scalar subquery; null if there are none.

    Spark's ``median`` sends every distinct value to one task. To limit that, a quantile sketch
    first bounds the median and values are clamped to those bounds. This preserves the median and
    reduces the distinct count to less than 0.1% of the values.
    """
    values = df.selectExpr(f"{column} AS value").filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    margin = 3 / SKETCH_ACCURACY
    sketch = f"percentile_approx(value, array({0.5 - margin}, {0.5 + margin}), {SKETCH_ACCURACY})"
    with_bounds = values.withColumn("bracket", values.selectExpr(sketch).scalar())
    return with_bounds.selectExpr(
        "median(least(greatest(value, bracket[0]), bracket[1]))"
    ).scalar()


def approximate_median(df: DataFrame, column: str) -> Column:
    """Return a single-pass approximate median as a scalar subquery, ignoring nulls and NaNs."""
    return df.agg(percentile_approx(nan_to_null(column), 0.5, SKETCH_ACCURACY)).scalar()


def values_with_group_median(
    df: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Return each group's distinct values with its exact ``median`` and ``group_size``.

    Hot groups are pre-aggregated into value counts, a compact histogram for integer values. Other
    groups go directly to the window, as the extra shuffle would save little.
    ``df`` is scanned more than once.
    """
    values = df.select(*keys, column, xxhash64(*keys).alias("_group"))
    is_hot = expr(f"_group IN ({', '.join(find_hot_keys(values, '_group'))})")
    regular_df = values.filter(~is_hot).select(*keys, column, lit(1).alias("count"))
    value_counts = regular_df.unionByName(
        values.filter(is_hot).groupBy(*keys, column).count()
    )

    window = Window.partitionBy(*keys).orderBy(column)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = {
        "_up_to": F.sum("count").over(running),
        "group_size": F.sum("count").over(unbounded),
    }
    running_count = col("_up_to")
    size = col("group_size")
    is_middle = (2 * running_count >= size) & (
        2 * (running_count - col("count")) <= size
    )
    median = avg(when(is_middle, col(column))).over(unbounded)
    return (
        value_counts.withColumns(sums)
        .select(*keys, column, "group_size", median.alias("median"))
        .distinct()
    )
