"""Distributed summation of fixed-shape NumPy statistics over a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small enough for a statistic's intermediate arrays to fit in the CPU cache.
_ROWS_PER_CHUNK = 128


def sum_matrices(
    df: DataFrame,
    statistic: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``statistic`` over all rows, first within each partition and then across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for offset in range(0, batch.num_rows, _ROWS_PER_CHUNK):
                total += statistic(batch.slice(offset, _ROWS_PER_CHUNK))
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.ravel()[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(math.prod(shape))
    result[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return result.reshape(shape)
