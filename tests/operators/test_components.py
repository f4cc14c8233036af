"""Test connected components against a reference that merges sets one edge at a time."""

from itertools import pairwise
from random import Random

import pytest

from rxfield.operators.components import find_connected_components
from tests.support import create_df

SHUFFLED_NODES = Random(8).sample(range(-300, 300), 600)
GRAPHS = {
    "no edges": [],
    "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
    "hub above its leaves": [(999, leaf) for leaf in range(200)],
    "ordered chain": list(pairwise(range(70))),
    "shuffled chain": list(pairwise(SHUFFLED_NODES)),
    "sparse": list(
        zip(SHUFFLED_NODES[:300], Random(9).choices(SHUFFLED_NODES, k=300), strict=True)
    ),
}


@pytest.mark.parametrize("edges", GRAPHS.values(), ids=GRAPHS)
def test_maps_nodes_to_min_node_in_component(spark, edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]

    roots_df = find_connected_components(create_df(spark, edges, "a BIGINT, b BIGINT"))

    assert sorted(roots_df.collect()) == sorted(expected)
