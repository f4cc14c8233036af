"""K-means whose result depends on the rows alone, not on how they are partitioned.

MLlib draws its one start per partition, so it changes with the cluster and may end in a poor local
optimum. Here many k-means++ starts are drawn from all rows by hash. They run side by side, one
pass over all rows per step, and the tightest result wins.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    max_by,
    struct,
)

from rxfield.operators.matrix_sums import sum_matrices

# A start has converged when a step lowers its summed squared distance by less than this share.
_CONVERGENCE_TOLERANCE = 5e-4


def fit_centres(
    points: DataFrame,
    features: Sequence[str],
    key: str,
    clusters: int,
    starts: int = 48,
    max_steps: int = 300,
) -> np.ndarray:
    """Cluster centres, one per row in ascending order. Raises if ``max_steps`` are too few."""
    centres = _init_centres(points, features, key, clusters, starts)
    costs = np.zeros(starts)
    running = np.arange(starts)
    for _ in range(max_steps):
        before = centres[running]
        shape = len(running), clusters, len(features) + 2
        sums = sum_matrices(
            points.select(*features), partial(_compute_cluster_sums, before), shape
        )
        sizes, costs[running] = sums[..., :1], sums[..., 1].sum(axis=1)
        # Rounding hides the order in which tasks happened to be summed.
        centres[running] = np.where(
            sizes, sums[..., 2:] / np.maximum(sizes, 1), before
        ).round(9)
        gains = (sizes * (centres[running] - before) ** 2).sum(axis=(1, 2))
        running = running[gains > _CONVERGENCE_TOLERANCE * costs[running] + 1e-9]
        if not len(running):
            best = centres[np.argmax(costs <= costs.min() * (1 + 1e-9))]
            return best[np.lexsort(best.T[::-1])]
    raise ArithmeticError(f"k-means did not converge in {max_steps} steps")


def nearest_centre(features: Sequence[str], centres: np.ndarray) -> Column:
    """The index of the centre nearest to a row; the lowest one on a tie."""

    def distance(centre: np.ndarray) -> str:
        gaps = [
            f"({name} - {value}D)" for name, value in zip(features, centre, strict=True)
        ]
        return " + ".join(f"{gap} * {gap}" for gap in gaps)

    distances = expr(f"array({', '.join(map(distance, centres))})")
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def _init_centres(
    points: DataFrame, features: Sequence[str], key: str, clusters: int, starts: int
) -> np.ndarray:
    """Per start, draw each centre with odds in proportion to its squared distance from the others.

    That is the row whose distance is largest after division by an exponential number from its key.
    Only the winners of each batch are shuffled.
    """
    centres = np.zeros((starts, clusters, len(features)))
    point = array(*features).cast("array<double>").alias("point")
    key_type = points.schema[key].dataType.simpleString()
    schema = f"key {key_type}, point ARRAY<DOUBLE>, start BIGINT, odds DOUBLE"
    uniform = "(shiftrightunsigned(xxhash64({}, {}, {}), 12) + 0.5D) / " + str(2**52)
    for cluster in range(clusters):
        draws = ", ".join(
            f"-ln({uniform.format(key, start, cluster)})" for start in range(starts)
        )
        rows = points.select(
            col(key).alias("key"), point, expr(f"array({draws}) AS draws")
        )
        winners = rows.mapInArrow(
            partial(_select_batch_candidates, centres[:, :cluster]), schema
        )
        winner = max_by("point", struct("odds", "key"))
        for start, centre in winners.groupBy("start").agg(winner).collect():
            centres[start, cluster] = centre
    return centres


def _select_batch_candidates(
    drawn: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per batch and start, the row with the highest odds; on a tie, that with the highest key."""
    for batch in filter(len, batches):
        rows = batch.sort_by([("key", "descending")])
        points, draws = (
            rows[name].flatten().to_numpy().reshape(len(rows), -1).T.copy()
            for name in ("point", "draws")
        )
        distances = np.ones_like(draws)
        if drawn.size:
            for start, centres in enumerate(drawn):
                distances[start] = (
                    ((points - centres[..., None]) ** 2).sum(axis=1).min(axis=0)
                )
        odds = distances / draws
        best = rows.take(odds.argmax(axis=1))
        columns = best["key"], best["point"], np.arange(len(drawn)), odds.max(axis=1)
        yield pa.record_batch(list(columns), names=["key", "point", "start", "odds"])


def _compute_cluster_sums(centres: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
    """Per start and cluster: the number of rows, their squared distances and their features."""
    points = np.column_stack([column.to_numpy() for column in batch.columns])
    lengths = (centres**2).sum(axis=2, keepdims=True) + (points**2).sum(axis=1)
    distances = np.maximum(lengths - 2 * centres @ points.T, 0)
    is_member = (
        distances.argmin(axis=1)[:, None] == np.arange(centres.shape[1])[:, None]
    )
    sizes = is_member.sum(axis=2)
    costs = (is_member * distances).sum(axis=2)
    return np.dstack([sizes, costs, is_member @ points])
