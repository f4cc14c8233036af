"""Ranks, n-tiles and running aggregates over groups of any size.

A Spark window sorts each group in one task, or the whole table if it is unpartitioned. These
operators instead split rows into balanced range partitions ("slices"), so a large group spans
many slices. Each (group, slice) pair is processed independently, and one summary row per pair
propagates counts and values across slice boundaries.

In every function, ``order`` must be unique within a group, and null keys form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from rxfield.functions.numbers import zero_if_null
from rxfield.operators.joins import union_all
from rxfield.sources.scratch import materialise

SortOrder = Sequence[Column | str]

_GROUP = "_group"
_SLICE = "_slice"
_PLACE = "_place"


def with_position(
    rows: DataFrame,
    order: SortOrder,
    within: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group, and ``group_size``.

    If a non-null ``weight`` column is given, also add ``running_weight``, its cumulative sum
    through the current row, and ``group_weight``.
    """
    sliced = _slice(rows, order, within)
    preceding = _preceding_slices_window()
    group_window = Window.partitionBy(_GROUP)
    row_count = count("*")
    aggregates = {
        "_shift": zero_if_null(F.sum(row_count).over(preceding)) + 1 - F.min(_PLACE),
        "group_size": F.sum(row_count).over(group_window),
    }
    new_cols = [(col(_PLACE) + col("_shift")).alias("position"), "group_size"]
    if weight:
        aggregates["_carried"] = zero_if_null(F.sum(F.sum(weight)).over(preceding))
        aggregates["group_weight"] = F.sum(F.sum(weight)).over(group_window)
        running_weight = col("_carried") + F.sum(weight).over(_running_slice_window())
        new_cols += [running_weight.alias("running_weight"), "group_weight"]
    slice_stats = _aggregate_slices(sliced, aggregates)
    if within or weight:
        return _join_by_slice(sliced, slice_stats).select(*rows.columns, *new_cols)
    # Safe to broadcast: without groups there is at most one summary row per shuffle partition.
    return sliced.join(broadcast(slice_stats), [_GROUP, _SLICE]).select(
        *rows.columns, *new_cols
    )


def with_ntile(
    rows: DataFrame,
    name: str,
    num_buckets: int,
    order: SortOrder,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add SQL's ``ntile(num_buckets)`` as ``name``: near-equal buckets, with larger ones first."""
    size = f"(group_size div {num_buckets})"
    extra = f"(group_size % {num_buckets})"
    bucket = expr(f"""
        1 + CASE WHEN position <= {extra} * ({size} + 1) THEN (position - 1) div ({size} + 1)
                 ELSE (position - 1 - {extra}) div greatest({size}, 1) END
    """)
    return with_position(rows, order, within).select(
        *rows.columns, bucket.cast("int").alias(name)
    )


def interval_lookup(
    points: DataFrame,
    intervals: DataFrame,
    at: str,
    value: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the ``value`` of the latest interval starting at or before each point's ``at``.

    Both inputs are sorted together and the value is forward-filled, avoiding the pairwise
    comparison of each group's points and intervals that a range join would require.
    """
    starts = intervals.select(*within, at, value)
    sliced = _slice(union_all([points, starts]), [at, asc_nulls_last(value)], within)
    last_in_slice = max_by(value, when(isnotnull(value), col(_PLACE)))
    carried_value = last(last_in_slice, ignorenulls=True).over(
        _preceding_slices_window()
    )
    filled = coalesce(
        last(value, ignorenulls=True).over(_running_slice_window()), "_carried"
    )
    return (
        _join_by_slice(sliced, _aggregate_slices(sliced, {"_carried": carried_value}))
        .withColumn("_found", filled)
        .filter(isnull(value))
        .select(*points.columns, col("_found").alias(value))
    )


def build_state_intervals(
    events: DataFrame, key: str, time: str, state: str
) -> DataFrame:
    """Collapse each key's consecutive events with the same state into validity intervals.

    Returns the key, ``valid_from``, ``valid_to`` (exclusive; null if open-ended) and the state.
    Events with a null time sort first. Intervals are built per key and slice. Only the first and
    last can extend into an adjacent slice, so only those are merged in a per-key window.
    """
    window = Window.partitionBy(_GROUP, _SLICE).orderBy(_PLACE)
    sliced = _repartition_by_slice(_slice(events, [time], [key]))
    intervals = _filter_state_changes(sliced, state, window).select(
        key,
        col(time).alias("valid_from"),
        lead(time).over(window).alias("valid_to"),
        state,
        ((row_number().over(window) == 1) | lead(_PLACE).over(window).isNull()).alias(
            "_edge"
        ),
    )
    key_window = Window.partitionBy(key).orderBy("valid_from")
    continues = lag("valid_to").over(key_window).isNull() & _same_as_previous(
        state, key_window
    )
    merged = (
        intervals.filter("_edge")
        .withColumn("_starts", ~continues)
        .withColumn("_until", coalesce("valid_to", lead("valid_from").over(key_window)))
        .withColumn("_stretch", count_if("_starts").over(key_window))
        .groupBy(key, "_stretch", state)
        .agg(
            max_by("valid_from", "_starts").alias("valid_from"),
            max_by("_until", struct("valid_from")).alias("valid_to"),
        )
    )
    return (
        intervals.filter("NOT _edge").drop("_edge").unionByName(merged.drop("_stretch"))
    )


def _filter_state_changes(rows: DataFrame, state: str, window: WindowSpec) -> DataFrame:
    return rows.withColumn("_same", _same_as_previous(state, window)).filter(
        "NOT _same"
    )


def _same_as_previous(column: str, window: WindowSpec) -> Column:
    # Wrap in a struct to distinguish a null value from a missing previous row.
    return lag(struct(column)).over(window).eqNullSafe(struct(column))


def _slice(rows: DataFrame, order: SortOrder, within: Sequence[str]) -> DataFrame:
    """Range-partition, sort and materialise rows, as Spark resamples bounds on every evaluation."""
    sorted_df = rows.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    metadata_cols = {
        _GROUP: struct(*within) if within else lit(0),
        _SLICE: spark_partition_id(),
        _PLACE: monotonically_increasing_id(),
    }
    return materialise(sorted_df.withColumns(metadata_cols))


def _aggregate_slices(sliced: DataFrame, aggregates: dict[str, Column]) -> DataFrame:
    return sliced.groupBy(_GROUP, _SLICE).agg(
        *(aggregate.alias(name) for name, aggregate in aggregates.items())
    )


def _join_by_slice(sliced: DataFrame, slice_stats: DataFrame) -> DataFrame:
    return _repartition_by_slice(sliced).join(
        _repartition_by_slice(slice_stats), [_GROUP, _SLICE]
    )


def _repartition_by_slice(rows: DataFrame) -> DataFrame:
    """Restore one partition per materialised slice; hash partitioning would cause collisions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartitionById(num_partitions, _SLICE)


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _running_slice_window() -> WindowSpec:
    window = Window.partitionBy(_GROUP, _SLICE).orderBy(_PLACE)
    return window.rowsBetween(Window.unboundedPreceding, 0)
