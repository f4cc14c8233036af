"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The edge count never increases, and the number of iterations is logarithmic in the longest path.
Each iteration is materialised, so losing an executor recomputes at most that iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rxfield.operators.joins import with_group_aggregates
from rxfield.sources.scratch import materialise


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its component. Roots are omitted.

    ``edges`` must have two non-null id columns. Direction, self-loops and duplicates are ignored.
    """
    graph = materialise(
        _select_edges(edges.toDF("a", "b"), "greatest(a, b)", "least(a, b)")
    )
    while not _is_star_forest(graph):
        graph = materialise(_small_star(_large_star(graph)))
    return graph.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _with_min_neighbour(_symmetrize_edges(edges))
    return _select_edges(
        adjacency.filter("neighbour > node"), "neighbour", "least(node, lowest)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    adjacency = _with_min_neighbour(edges)
    return _select_edges(adjacency, "if(neighbour = lowest, node, neighbour)", "lowest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    unconverged = expr("count(*) > 1 AND min(neighbour) < node AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(unconverged)
        .filter("unsettled")
        .isEmpty()
    )


def _select_edges(df: DataFrame, node_expr: str, neighbour_expr: str) -> DataFrame:
    edges = df.selectExpr(f"{node_expr} AS node", f"{neighbour_expr} AS neighbour")
    return edges.filter("node <> neighbour").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    aggregates = {"lowest": F.min("neighbour")}
    return with_group_aggregates(edges, ["node"], aggregates, spread_by="neighbour")
