"""Test that physical plans avoid non-scalable operators and prune unused columns."""

import re

import pytest

from rxfield import catalog


@pytest.fixture
def plan(run_of, odd, as_if_large, name) -> str:
    return run_of(name, odd).plan


def find_child_operators(operator: str, plan: str) -> list[str]:
    return re.findall(rf"{operator}.*\n(?=(.*))", plan)


@pytest.mark.parametrize("name", catalog.get_all_queries())
def test_plan_uses_only_scalable_operators(plan):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    for shuffle_input in find_child_operators("Exchange SinglePartition", plan):
        assert (
            "partial_" in shuffle_input
        ), "only partial aggregates may meet in one task"
    for broadcast in re.findall("BroadcastExchange.*\n.*", plan):
        assert "_slice" in broadcast, "only fixed-size tables may be broadcast"
    assert plan.count("row_number(), 1, Partial") == plan.count("AS _copy")


@pytest.mark.parametrize("name", ["clean_calls", "clean_rx"])
def test_cleaning_uses_one_shuffle_with_map_side_deduplication(plan):
    (shuffle_input,) = find_child_operators("Exchange", plan)
    assert "WindowGroupLimit" in shuffle_input


@pytest.mark.parametrize(
    ("name", "unused"),
    [
        ("hcp_segmentation", {"product", "nrx", "assigned_rep_id"}),
        ("call_plan_gap", {"specialty", "region", "rep_id", "channel"}),
        (
            "incentive_compensation",
            {"product", "nrx", "specialty", "region", "potential_score"},
        ),
        ("channel_lift", {"product", "nrx", "rep_id"}),
    ],
)
def test_unused_columns_are_pruned(plan, unused):
    read_schemas = " ".join(re.findall("ReadSchema: (.*)", plan))
    scanned_columns = set(re.findall(r"(\w+):", read_schemas))
    assert "hcp_id" in scanned_columns and not scanned_columns & unused
