"""Test that skew-resistant joins match standard joins and distribute hot keys across tasks."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from rxfield.operators.dedup import keep_first, with_min_per_key
from rxfield.operators.joins import (
    as_of_join,
    null_safe_join,
    salted_left_join,
    with_group_aggregates,
)
from rxfield.quality.anomalies import find_volume_spikes
from tests.support import (
    assert_same_table,
    executed_plan,
    create_df,
    largest_task_share,
    settings,
    sorted_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame in which half of the rows have key 0 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 5000 END AS key"
    return spark.range(0, 24_000, numPartitions=16).selectExpr("id", key_expr)


def test_salted_left_join_handles_skew(spark, skewed):
    lookup_df = create_df(
        spark, [(0, "a"), (None, "b"), (5, "c"), (6, "unused")], "key BIGINT, n STRING"
    )
    expected_name = expr(
        "CASE WHEN key = 0 THEN 'a' WHEN key IS NULL THEN 'b' WHEN key = 5 THEN 'c' END"
    )

    result_df = salted_left_join(skewed, lookup_df, ["key"], spread_by="id")

    assert_same_table(result_df, skewed.withColumn("n", expected_name))
    assert largest_task_share(result_df) < 0.25


def test_group_aggregates_handle_skew(skewed):
    result_df = with_group_aggregates(
        skewed, ["key"], {"total": F.sum("id")}, spread_by="id"
    )

    expected_total = F.sum("id").over(Window.partitionBy("key"))
    assert_same_table(result_df, skewed.withColumn("total", expected_total))
    assert largest_task_share(result_df) < 0.25


def test_min_per_key_handles_skew(skewed):
    result_df = with_min_per_key(skewed, "key", "id", "first")

    expected_min = F.min("id").over(Window.partitionBy("key"))
    assert_same_table(result_df, skewed.withColumn("first", expected_min))
    assert largest_task_share(result_df) < 0.25


def test_aqe_splits_skewed_partition_in_null_safe_join(spark, skewed):
    lookup_df = keep_first(
        spark.range(5_000).selectExpr("id AS key", "id AS line"), ["key"], ["line"]
    )
    aqe_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, aqe_conf):
        totals_df = null_safe_join(skewed, lookup_df, ["key"], "left").agg(
            count("line"), F.sum("id")
        )
        assert totals_df.collect()[0][0] == 18_000
    assert "skew=true" in executed_plan(totals_df)


def test_spike_detection_distributes_hot_key_across_tasks(spark):
    rx_df = spark.range(24_000, numPartitions=16).selectExpr(
        "id rx_id",
        "1L hcp_id",
        "'A' product",
        "NULL month",
        "if(id % 4 = 0, 99, 9) trx",
    )
    spikes_df = find_volume_spikes(rx_df)
    assert spikes_df.count() == 6_000
    assert largest_task_share(spikes_df) < 0.3


def test_as_of_join_matches_latest_state_on_or_before_day(spark):
    events_df = create_df(
        spark, [(1, 1), (1, 2), (1, 4), (1, 9), (2, 9)], "key INT, day INT"
    )
    states_df = create_df(
        spark, [(1, 2, "a"), (1, 5, "b"), (3, 1, "c")], "key INT, day INT, state STRING"
    )
    assert sorted_rows(as_of_join(events_df, states_df, "key", "day", "state")) == [
        (1, 1, None),
        (1, 2, "a"),
        (1, 4, "a"),
        (1, 9, "b"),
        (2, 9, None),
    ]
