"""Test that range-partitioned rankings match Spark window functions under any partitioning."""

from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit

from rxfield.operators.ordering import (
    interval_lookup,
    build_state_intervals,
    with_ntile,
    with_position,
)
from tests.support import assert_same_table, create_df, largest_task_share, settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_scored_df(spark, row_count: int):
    """Generate rows with many tied and null scores, half in one team and some with a null team."""
    rng = Random(row_count)
    teams = ["hot"] * 5 + [None, "a", "b", "c", "d"]
    scores = [5] * 4 + [None, -1, 0, 9]
    rows = [
        (n, rng.choice(teams), rng.choice(scores), n % 7 - 2) for n in range(row_count)
    ]
    return create_df(spark, rows, "id BIGINT, team STRING, score BIGINT, weight BIGINT")


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_positions_and_running_sums_match_window_functions(spark, within, partitions):
    df = make_scored_df(spark, 300)
    order_by = [desc("score"), "id"]
    window = Window.partitionBy(*within)
    expected_df = df.withColumns(
        {
            "position": F.count("*").over(window.orderBy(*order_by)),
            "group_size": F.count("*").over(window),
            "running_weight": F.sum("weight").over(window.orderBy(*order_by)),
            "group_weight": F.sum("weight").over(window),
        }
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        assert_same_table(with_position(df, order_by, within, "weight"), expected_df)


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize(
    ("count", "buckets"), [(0, 10), (1, 10), (4, 10), (19, 10), (500, 7)]
)
def test_ntile_matches_window_function(spark, within, count, buckets):
    df = make_scored_df(spark, count)
    order_by = [desc("score"), "id"]
    ntile = F.ntile(buckets).over(Window.partitionBy(*within).orderBy(*order_by))
    assert_same_table(
        with_ntile(df, "t", buckets, order_by, within), df.withColumn("t", ntile)
    )


def test_tied_scores_are_distributed_across_partitions(spark):
    df = spark.range(40_000).withColumns({"team": lit("hot"), "score": lit(0)})
    paths = with_position(df, ["score", "id"], ["team"]).inputFiles()
    rows_per_file = (
        spark.read.parquet(*paths).groupBy("_metadata.file_name").count().collect()
    )
    assert max(row["count"] for row in rows_per_file) < 1.5 * 40_000 / 8


@pytest.mark.parametrize("within", [[], ["team"]])
def test_running_sums_use_one_range_partition_per_task(spark, within):
    df = spark.range(40_000).withColumn("team", lit("hot"))
    assert largest_task_share(with_position(df, ["id"], within, weight="id")) < 1.5 / 8


def test_interval_lookup_forward_fills_across_partitions(spark):
    starts = [
        ("a", 10, "first"),
        ("a", 11, "second"),
        ("a", 390, "third"),
        (None, 0, "other"),
    ]
    points = [("a", n) for n in range(400)] + [("b", 50), (None, 0)]

    result_df = interval_lookup(
        create_df(spark, points, "team STRING, mark BIGINT"),
        create_df(spark, starts, "team STRING, mark BIGINT, label STRING"),
        at="mark",
        value="label",
        within=["team"],
    )

    def get_label(team: str | None, mark: int) -> str | None:
        candidates = [
            label for group, start, label in starts if group == team and start <= mark
        ]
        return candidates[-1] if candidates else None

    assert_same_table(
        result_df,
        create_df(spark, [(*p, get_label(*p)) for p in points], result_df.schema),
    )


@pytest.mark.parametrize("change_rate", [0.0, 0.02, 0.9])
def test_state_intervals_merge_across_partitions(spark, change_rate):
    rng, events, expected = Random(4), [], []
    for key, length in [(1, 1), (2, 400), (3, 5), (4, 90)]:
        history, state = [], None
        for time in [None, *range(1, length)]:
            state = (
                rng.choice([None, "x", "y"]) if rng.random() < change_rate else state
            )
            history.append((key, time, state))
        changes = [next(run) for _, run in groupby(history, key=lambda event: event[2])]
        end_times = [time for _, time, _ in changes[1:]] + [None]
        expected += [
            (key, change[1], end, change[2])
            for change, end in zip(changes, end_times, strict=True)
        ]
        events += history

    events_df = create_df(spark, events, "key BIGINT, time BIGINT, state STRING")
    intervals_df = build_state_intervals(events_df, "key", "time", "state")

    assert_same_table(intervals_df, create_df(spark, expected, intervals_df.schema))
