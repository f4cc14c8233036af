"""Bloom filter for pruning rows without a shuffle when a key set is too large to broadcast."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    floor,
    pandas_udf,
    pmod,
    xxhash64,
)

_BITS_PER_KEY = 32
# Size of a Spark bitmap in bits, and the bucket count that caps the filter at 64 MB.
_BUCKET_BITS = 2**15
_MAX_BUCKETS = 2**14


def bloom_might_contain(df: DataFrame, key: str) -> Column:
    """Return a null-safe predicate that tests whether a row's ``key`` might be in ``df``.

    The key must have the same type on both sides. This is a size-capped, single-hash Bloom filter
    with a false positive rate of about 3%. The rate rises beyond 16 million keys, but there are
    never false negatives.
    """
    num_buckets = min(1 + df.count() * _BITS_PER_KEY // _BUCKET_BITS, _MAX_BUCKETS)
    bit = pmod(xxhash64(key), num_buckets * _BUCKET_BITS)
    bitmaps = (
        df.select(
            floor(bit / _BUCKET_BITS).alias("bucket"), (bit % _BUCKET_BITS).alias("bit")
        )
        # Repartition first, or each task would build and shuffle a bitmap for every bucket.
        .repartition("bucket")
        .groupBy("bucket")
        .agg(bitmap_construct_agg("bit"))
    )
    bitset = np.zeros((num_buckets, _BUCKET_BITS // 8), np.uint8)
    for bucket, bitmap in bitmaps.collect():
        bitset[bucket] = np.frombuffer(bitmap, np.uint8)
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset.ravel())

    @pandas_udf("boolean")
    def is_bit_set(bit_indices: pd.Series) -> pd.Series:
        byte_index, bit_offset = np.divmod(bit_indices.to_numpy(), 8)
        return pd.Series((broadcast_bitset.value[byte_index] >> bit_offset) % 2 == 1)

    return is_bit_set(bit)
