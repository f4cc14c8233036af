"""Word shingling, MinHash signatures and exact intersection sizes of shingle sets."""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rxfield.llm.batches import lengths_to_offsets, split_words, is_run_start, to_numpy

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_CHUNK_SIZE = 2048


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted 64-bit hashes of each text's distinct shingles of ``width`` words.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer
    than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = to_numpy(words.vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero-pad each text so shingles never cross text boundaries and short texts fill a shingle.
    lengths = words.sum_per_text()
    offsets = lengths_to_offsets(lengths + width)
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(words.codes)) + words.owners * width] = word_hashes[
        words.codes
    ]
    shingles = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        shingles += padded[position : position + len(shingles)]
        shingles *= _HASH_MULTIPLIER
        shingles ^= shingles >> 29

    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    for start, count in zip(offsets.tolist(), shingle_counts.tolist()):
        sorted_shingles = np.sort(shingles[start : start + count])
        yield sorted_shingles[is_run_start(sorted_shingles)]


def permutation_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd multipliers, each defining a permutation of the 32-bit integers."""
    multipliers = [
        xxhash.xxh32_intdigest(f"{seed}:{i}".encode()) | 1 for i in range(count)
    ]
    return np.array(multipliers, np.uint32)


def minhash_signature(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute the minimum shingle hash under each permutation.

    Two signatures agree at a position with probability equal to the sets' Jaccard similarity.
    """
    hashes = (shingles >> 32).astype(np.uint32)
    signature = np.full(len(multipliers), 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_CHUNK_SIZE):
        permuted = np.multiply.outer(
            multipliers, hashes[start : start + _SHINGLE_CHUNK_SIZE]
        )
        np.minimum(signature, permuted.min(axis=1), out=signature)
    return signature


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return a matrix whose off-diagonal entries are the pairwise intersection sizes."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    set_indices = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))[
        order
    ]
    columns = np.cumsum(is_run_start(shingles[order])) - 1
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    chunk_starts = np.flatnonzero(is_run_start(columns // _SHINGLE_CHUNK_SIZE))
    for start, stop in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros((len(sets), _SHINGLE_CHUNK_SIZE), np.float32)
        incidence[
            set_indices[start:stop], columns[start:stop] % _SHINGLE_CHUNK_SIZE
        ] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
