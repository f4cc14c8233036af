"""Tests that only small lookup tables are broadcast and large ones avoid skew on hot keys."""

from rxfield.llm.lookups import LookupTable
from tests.support import (
    assert_same_table,
    executed_plan,
    create_df,
    largest_task_share,
)


def test_broadcast_and_salted_joins_match(spark, as_if_large, request):
    skewed_df = spark.range(9_000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 100) AS key"
    )
    lookup_df = create_df(
        spark, [(None, "hot"), (5, "rare")], "key BIGINT, name STRING"
    )

    broadcast_df = LookupTable(lookup_df, "key").onto(skewed_df, spread_by="id")
    request.getfixturevalue("without_broadcasts")
    salted_df = LookupTable(lookup_df, "key").onto(skewed_df, spread_by="id")

    assert "Broadcast" in executed_plan(
        broadcast_df
    ) and "Broadcast" not in executed_plan(salted_df)
    assert_same_table(broadcast_df, salted_df)
    assert largest_task_share(salted_df) < 0.25
